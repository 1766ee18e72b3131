from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sluice.sources import slicing


def keys_in(plan, spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    rows = df.where(plan.in_range(F.col("k"))).select("k", plan.slice_no(F.col("k")).alias("s")).collect()
    out = {}
    for r in rows:
        out.setdefault(r.s, []).append(r.k)
    return {s: sorted(v) for s, v in out.items()}


def test_short_range_is_one_slice(spark):
    assert keys_in(slicing.StepPlan(1, 20, 10), spark, range(0, 30)) == {0: list(range(1, 21))}


def test_tail_slice(spark):
    got = keys_in(slicing.StepPlan(1, 21, 10), spark, range(0, 30))
    assert got == {0: list(range(1, 11)), 1: list(range(11, 21)), 2: [21]}
    got = keys_in(slicing.StepPlan(1, 25, 10), spark, range(0, 30))
    assert got == {0: list(range(1, 11)), 1: list(range(11, 21)), 2: list(range(21, 26))}


def test_reversed_bounds_read_nothing(spark):
    assert keys_in(slicing.StepPlan(16, 15, 10), spark, range(0, 30)) == {}


@settings(max_examples=40, deadline=None)
@given(lo=st.integers(-50, 50), width=st.integers(-5, 200), step=st.integers(1, 30))
def test_slice_bounds_partition_the_range(lo, width, step):
    plan = slicing.StepPlan(lo, lo + width, step)
    if plan.empty:
        return
    covered = []
    for i in range(plan.last_slice + 1):
        a, b = plan.bounds(i)
        covered.extend(range(a, b + 1))
    assert covered == list(range(plan.lo, plan.hi + 1))


def test_predicates_cover_once_even_when_merged():
    plan = slicing.StepPlan(0, 1000, 1)
    preds = plan.predicates("k", max_parts=7)
    assert len(preds) <= 7
    hits = [sum(1 for p in preds if _matches(p, k)) for k in range(-1, 1002)]
    assert hits == [0] + [1] * 1001 + [0]


def _matches(pred, k):
    lo = int(pred.split(">= ")[1].split(" ")[0])
    hi = int(pred.split("<= ")[1])
    return lo <= k <= hi


def test_count_split_widths(spark):
    keep, slice_no = slicing.count_split(F.col("k"), 100, 4)
    assert slicing.count_split_predicates("k", 100, 4) == [
        "k >= 0 AND k < 26", "k >= 26 AND k < 52", "k >= 52 AND k < 78", "k >= 78 AND k < 104"
    ]
    df = spark.createDataFrame([(k,) for k in (0, 25, 26, 103, 104)], "k bigint")
    got = [(r.k, r.s) for r in df.where(keep).select("k", slice_no.alias("s")).orderBy("k").collect()]
    assert got == [(0, 0), (25, 0), (26, 1), (103, 3)]


def test_cutpoints_leave_out_last(spark):
    keep, slice_no = slicing.cutpoint_slices(F.col("k"), [0, 10, 50])
    df = spark.createDataFrame([(k,) for k in (-1, 0, 9, 10, 49, 50)], "k bigint")
    got = [(r.k, r.s) for r in df.where(keep).select("k", slice_no.alias("s")).orderBy("k").collect()]
    assert got == [(0, 0), (9, 0), (10, 1), (49, 1)]


def test_strides_cover_whole_table(spark):
    df = spark.createDataFrame([(k,) for k in [None, -5, 0, 999, 1000, 2500, 4999, 5000, 10**9]], "k bigint")
    preds = slicing.stride_predicates("k", 1000, 5000, 8)
    assert len(preds) == 8
    total = sum(df.where(p).count() for p in preds)
    assert total == df.count()


def test_date_filter_reaches_the_scan(spark, sf_small):
    from sluice.jobs import scans

    plan = scans.date_split_scan(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_slice_table_types(spark):
    for plan in (slicing.StepPlan(1, 20, 10), slicing.StepPlan(1, 25, 10)):
        assert [f.dataType.simpleString() for f in plan.slices(spark).schema.fields] == ["bigint"] * 3
