"""Jobs compared with SQL run by DuckDB over the same tables."""

import pytest

from sluice.jobs import extraction, ordering, related, scans, sinks, text
from tests.oracle import assert_same

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (scans.table_scan, scans.ORDERS_SQL),
    (scans.predicate_scan, scans.PREDICATE_SCAN_SQL),
    (scans.strided_scan, scans.ORDERS_SQL),
    (scans.source_query, scans.PAID_BY_ACCOUNT_SQL),
    (scans.range_scan, scans.RANGE_SCAN_SQL),
    (scans.auto_range_scan, scans.AUTO_RANGE_SCAN_SQL),
    (scans.count_split_scan, scans.COUNT_SPLIT_SQL),
    (scans.cutpoint_scan, scans.CUTPOINT_SQL),
    (scans.date_split_scan, scans.DATE_SPLIT_SQL),
    (scans.slice_plan, scans.SLICE_PLAN_SQL),
    (scans.filtered_scan, scans.FILTERED_SCAN_SQL),
    (scans.projected_scan, scans.PROJECTED_SCAN_SQL),
    (scans.changed_rows, scans.CHANGED_ACCOUNTS_SQL),
    (scans.key_bounds, scans.KEY_BOUNDS_SQL),
    (related.changed_rows_with_related, related.ORDERS_OF_CHANGED_ACCOUNTS_SQL),
    (related.related_rows, related.ACCOUNTS_OF_CHANGED_ORDERS_SQL),
    (related.related_rows_prefixed, related.ORDERS_OF_ACTIVE_COURIERS_SQL),
    (related.common_values, related.UPDATE_REMOVAL_PAIRS_SQL),
    (related.intersect, related.UPDATE_REMOVAL_COMMON_SQL),
    (related.courier_code_repair, related.COURIER_CODE_REPAIR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    import os

    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}"
    assert_same(job(spark, root), root, sql)


SINK_CASES = [
    (sinks.upsert, sinks.UPSERT_SQL),
    (sinks.update_by_key, sinks.UPDATE_BY_KEY_SQL),
    (sinks.insert_if_absent, sinks.INSERT_IF_ABSENT_SQL),
    (sinks.delete_by_key, sinks.DELETE_BY_KEY_SQL),
    (sinks.delete_where, sinks.DELETE_WHERE_SQL),
    (sinks.checked_save, sinks.COURIERS_SQL),
    (sinks.verify_schema, sinks.SCHEMA_REPORT_SQL),
    (sinks.latest_per_key, sinks.LATEST_CURSOR_SQL),
    (sinks.latest_account_changes, sinks.LATEST_CHANGES_SQL),
    (extraction.full_extract, extraction.FULL_EXTRACT_SQL),
    (extraction.incremental_extract, extraction.INCREMENTAL_EXTRACT_SQL),
    (extraction.cursor_log_extract, extraction.CURSOR_LOG_EXTRACT_SQL),
    (extraction.watermark_capture, extraction.WATERMARK_CAPTURE_SQL),
    (extraction.snapshot_views, extraction.SNAPSHOT_VIEWS_SQL),
    (extraction.incremental_views, extraction.INCREMENTAL_VIEWS_SQL),
    (extraction.late_committed_keys, extraction.LATE_COMMITTED_SQL),
    (extraction.snapshot_deletes, extraction.SNAPSHOT_DELETES_SQL),
    (ordering.merge_sorted, ordering.MERGE_SORTED_SQL),
    (ordering.sort_rows, ordering.SORT_ROWS_SQL),
    (ordering.reverse_order, ordering.REVERSE_ORDER_SQL),
    (ordering.kth_from_end, ordering.KTH_FROM_END_SQL),
    (ordering.level_order, ordering.LEVEL_ORDER_SQL),
    (ordering.unreached_nodes, ordering.UNREACHED_SQL),
]


@pytest.mark.parametrize("job,sql", SINK_CASES, ids=[c[0].__name__ for c in SINK_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sink_job_matches_sql(spark, job, sql, folder):
    import os

    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}"
    assert_same(job(spark, root), root, sql)
