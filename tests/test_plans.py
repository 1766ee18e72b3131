"""Physical plans: filters reach the scan, no Python in the row path, bounded windows."""

import pytest

from sluice.__main__ import available_jobs
from sluice.jobs import ordering, scans

JOBS = available_jobs()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf_small, name):
    plan = plan_of(JOBS[name](spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job,pushed", [
    (scans.range_scan, "LessThanOrEqual(incr_pk,"),
    (scans.filtered_scan, "EqualTo(status,CANCELLED)"),
    (scans.projected_scan, "GreaterThanOrEqual(created_at,"),
    (scans.cutpoint_scan, "LessThan(incr_pk,1000000000000)"),
])
def test_filters_reach_the_scan(spark, sf_small, job, pushed):
    plan = plan_of(job(spark, sf_small))
    assert "PushedFilters: [" in plan and pushed in plan


def test_projection_prunes_columns(spark, sf_small):
    plan = plan_of(scans.projected_scan(spark, sf_small))
    assert "ReadSchema: struct<incr_pk:bigint,order_no:string,amount:decimal(12,2),status:string,created_at" in plan
    assert "remark" not in plan


def test_kth_limits_each_file_before_the_shuffle(spark, sf_small):
    plan = plan_of(ordering.kth_from_end(spark, sf_small))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    assert plan.rfind("Exchange") < plan.rfind("Partial")
