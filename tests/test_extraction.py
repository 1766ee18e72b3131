import datetime as dt

import pytest

from sluice.plans import extract
from sluice.plans.warehouse import Warehouse
from sluice.plans.watermarks import WATERMARK_SCHEMA, CURSOR_SCHEMA

KEYS = "incr_pk bigint, v string"
ORDER_SCHEMA = "incr_pk bigint, account_id bigint"


def _wh(spark, marks=(), log=()):
    wh = Warehouse(spark)
    wh.write(spark.createDataFrame(list(marks), WATERMARK_SCHEMA), extract.MARKS, "overwrite")
    wh.write(spark.createDataFrame(list(log), CURSOR_SCHEMA), extract.CURSOR_LOG, "overwrite")
    return wh


def _table(spark, keys):
    return spark.createDataFrame([(k, f"r{k}") for k in keys], KEYS)


def _keys(df):
    return sorted(r.incr_pk for r in df.collect())


def _incremental(spark, wh, accounts, orders, fail=False):
    src = extract.Source("db", "t", accounts, "incr_pk")
    rel = extract.Source("db", "o", orders, "incr_pk")
    if not wh.exists("t_target"):
        wh.write_ranged(accounts.limit(0), "t_target", "incr_pk", width=4)
        wh.create_if_missing("o_target", orders.schema)
    return extract.incremental_extract(wh, src, rel, "account_id", "t_target", "o_target", fail)


def test_snapshot_and_increment_partition_the_table(spark):
    accounts = _table(spark, range(10))
    wh = _wh(spark, [("db", "t", 0, 6)])
    snap = extract.full_extract(wh, extract.Source("db", "t", accounts, "incr_pk"), "snap")
    assert _keys(snap) == list(range(7))
    wh2 = _wh(spark, [("db", "t", 0, 6)])
    inc = _incremental(spark, wh2, accounts, spark.createDataFrame([], ORDER_SCHEMA))
    assert _keys(inc) == [7, 8, 9]


def test_no_watermark_reads_everything_including_key_zero(spark):
    wh = _wh(spark)
    inc = _incremental(spark, wh, _table(spark, range(10)), spark.createDataFrame([], ORDER_SCHEMA))
    assert _keys(inc) == list(range(10))
    mark = wh.read(extract.MARKS).collect()
    assert [(r.min_incr_pk, r.max_incr_pk) for r in mark] == [(0, 9)]


def test_failure_before_commit_then_rerun_equals_clean_run(spark):
    accounts = _table(spark, range(10))
    orders = spark.createDataFrame([(100, 8), (101, 3), (102, 9), (103, None)], ORDER_SCHEMA)
    clean = _wh(spark, [("db", "t", 0, 6), ("other", "t", 0, 2)])
    _incremental(spark, clean, accounts, orders)
    failed = _wh(spark, [("db", "t", 0, 6), ("other", "t", 0, 2)])
    with pytest.raises(extract.CommitSkipped):
        _incremental(spark, failed, accounts, orders, fail=True)
    assert [r.max_incr_pk for r in failed.read(extract.MARKS).where("db_name = 'db'").collect()] == [6]
    _incremental(spark, failed, accounts, orders)
    for name in ("t_target", "o_target", extract.MARKS):
        a = sorted(map(tuple, clean.read(name).collect()), key=str)
        b = sorted(map(tuple, failed.read(name).collect()), key=str)
        assert a == b
    assert _keys(failed.read_plain("t_target")) == [7, 8, 9]
    assert _keys(failed.read("o_target")) == [100, 102]


def test_rows_after_the_bound_go_to_the_next_run(spark):
    wh = _wh(spark, [("db", "t", 0, 6)])
    orders = spark.createDataFrame([], ORDER_SCHEMA)
    _incremental(spark, wh, _table(spark, range(10)), orders)
    later = _incremental(spark, wh, _table(spark, range(11)), orders)
    assert _keys(later) == [10]
    assert _keys(wh.read_plain("t_target")) == [7, 8, 9, 10]
    parts = sorted(r.key_range for r in wh.read("t_target").select("key_range").distinct().collect())
    assert parts == [1, 2]


def test_cursor_log_uses_newest_entry_not_largest(spark):
    log = [("db", "t", 8, "2026-01-01 00:00:00"), ("db", "t", 5, "2026-01-02 00:00:00"),
           ("db", "t", 2, None), ("db", "x", 1, "2026-01-03 00:00:00")]
    wh = _wh(spark, log=log)
    got = extract.cursor_log_extract(wh, extract.Source("db", "t", _table(spark, range(10)), "incr_pk"), "out",
                                     now=dt.datetime(2026, 2, 1, 12, 0, 0))
    assert _keys(got) == [5, 6, 7, 8, 9]
    appended = wh.read(extract.CURSOR_LOG).where("data_createtime = '2026-02-01 12:00:00'").collect()
    assert [(r.tbl_name, r.incr_pk) for r in appended] == [("t", 10)]
    assert wh.read(extract.CURSOR_LOG).count() == 5


def test_capture_is_idempotent_and_keyed_on_database(spark):
    wh = _wh(spark, [("db", "t", 0, 1), ("bak", "t", 7, 7)])
    src = [extract.Source("db", "t", _table(spark, [3, 4]), "incr_pk"),
           extract.Source("db", "empty", _table(spark, []), "incr_pk")]
    once = sorted(map(tuple, extract.capture_watermarks(wh, src).collect()), key=str)
    twice = sorted(map(tuple, extract.capture_watermarks(wh, src).collect()), key=str)
    assert once == twice == sorted([("db", "t", 3, 4), ("bak", "t", 7, 7), ("db", "empty", None, None)], key=str)


def test_late_committed_rows_are_reported(spark):
    schema = "incr_pk bigint, create_time timestamp_ntz"
    rows = [(1, dt.datetime(2026, 1, 1)), (2, dt.datetime(2026, 1, 5)), (3, dt.datetime(2026, 1, 2)),
            (4, dt.datetime(2026, 1, 3)), (5, dt.datetime(2026, 1, 1))]
    accounts = spark.createDataFrame(rows, schema)
    marks = spark.createDataFrame([("db", "t", 1, 4), ("db", "u", 1, 1)], WATERMARK_SCHEMA)
    late = extract.late_committed(extract.Source("db", "t", accounts, "incr_pk"), marks, "create_time").collect()
    assert [(r.incr_pk, r.watermark_key) for r in late] == [(2, 4)]
    none = spark.createDataFrame([], WATERMARK_SCHEMA)
    assert extract.late_committed(extract.Source("db", "t", accounts, "incr_pk"), none, "create_time").count() == 0


def test_cursor_append_adds_next_keys_and_keeps_history(spark):
    log = [("db", "t", 3, "2026-01-01 00:00:00")]
    wh = _wh(spark, log=log)
    sources = [extract.Source("db", "t", _table(spark, [1, 5, 9]), "incr_pk"),
               extract.Source("db", "u", _table(spark, [2]), "incr_pk")]
    first = extract.append_cursors(wh, sources, now=dt.datetime(2026, 3, 1, 8, 0, 0))
    assert sorted((r.tbl_name, r.incr_pk, r.data_createtime) for r in first.collect()) == [
        ("t", 10, "2026-03-01 08:00:00"), ("u", 3, "2026-03-01 08:00:00")]
    extract.append_cursors(wh, sources, now=dt.datetime(2026, 3, 1, 9, 0, 0))
    history = sorted((r.tbl_name, r.incr_pk, r.data_createtime) for r in wh.read(extract.CURSOR_LOG).collect())
    assert history[0] == ("t", 3, "2026-01-01 00:00:00") and len(history) == 5


def test_cursor_append_job_matches_table_maxima(spark, sf_mid):
    import duckdb

    from sluice.jobs import extraction

    got = {(r.tbl_name, r.incr_pk) for r in extraction.cursor_log_append(spark, sf_mid).collect()}
    con = duckdb.connect()
    want = {(t, con.execute(f"SELECT max(incr_pk) + 1 FROM '{sf_mid}/{t}.parquet'").fetchall()[0][0])
            for t in ("accounts", "member_orders")}
    assert got == want


def test_fresh_warehouse_reads_everything_then_continues(spark):
    wh = Warehouse(spark)
    accounts = _table(spark, range(5))
    orders = spark.createDataFrame([], ORDER_SCHEMA)
    first = _incremental(spark, wh, accounts, orders)
    assert _keys(first) == [0, 1, 2, 3, 4]
    again = _incremental(spark, wh, _table(spark, range(8)), orders)
    assert _keys(again) == [5, 6, 7]
