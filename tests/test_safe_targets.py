"""Targets, streams and key arithmetic on inputs at the edges; all rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from sluice.jobs.scans import filtered_scan
from sluice.operators import merge
from sluice.plans.views import view_names
from sluice.plans.warehouse import Warehouse, key_range_of
from sluice.plans.watermarks import latest_cursor_entries
from sluice.plans.workspace import new_run_dir
from sluice.sources.handles import ParquetSource
from sluice.sources.slicing import StepPlan
from sluice.sources.tables import read_table, stream_table

LARGE = 10**18 - 1


def keys(df):
    return sorted(r[0] for r in df.select("k").collect())


def test_deleting_a_whole_key_range_removes_it(spark):
    wh = Warehouse(spark)
    wh.write_ranged(spark.createDataFrame([(k, "x") for k in (1, 2, 15, LARGE)], "k bigint, v string"), "t", "k", 10)
    gone = spark.createDataFrame([(15,), (LARGE,), (1,)], "k bigint")
    wh.merge_ranged("t", gone, "k", lambda now, out: now.join(out, "k", "left_anti"))
    assert keys(wh.read_plain("t")) == [2]


def test_changes_without_key_are_refused(spark):
    wh = Warehouse(spark)
    wh.write_ranged(spark.createDataFrame([(1, "x")], "k bigint, v string"), "t", "k", 10)
    changes = spark.createDataFrame([(None, "y")], "k bigint, v string")
    with pytest.raises(ValueError, match="without k"):
        wh.merge_ranged("t", changes, "k", lambda now, new: merge.upsert(now, new, "k", ["v"]))
    assert keys(wh.read_plain("t")) == [1]


def test_failed_rewrite_leaves_the_old_table(spark):
    wh = Warehouse(spark)
    rows = spark.createDataFrame([(1, "x")], "k bigint, v string")
    wh.write_ranged(rows, "t", "k", 10)
    with pytest.raises(Exception, match="broken"):
        wh.write_ranged(rows.withColumn("v", F.raise_error(F.lit("broken")).cast("string")), "t", "k", 10)
    assert keys(wh.read_plain("t")) == [1]


def test_rewrite_replaces_the_old_table_and_can_be_merged_into(spark):
    spark = spark.newSession()  # a session's list of tables holds its temporary views too, also those of other tests
    wh = Warehouse(spark)
    for rows in ([(1, "x"), (25, "x")], [(2, "y"), (31, "y")]):
        wh.write_ranged(spark.createDataFrame(rows, "k bigint, v string"), "t", "k", 10)
    wh.merge_ranged("t", spark.createDataFrame([(2, "z"), (77, "z")], "k bigint, v string"), "k",
                    lambda now, new: merge.upsert(now, new, "k", ["v"]))
    assert {tuple(r) for r in wh.read_plain("t").collect()} == {(2, "z"), (31, "y"), (77, "z")}
    assert [t.name for t in spark.catalog.listTables(wh.db)] == ["t"]


def test_failed_swap_leaves_the_old_table(spark, monkeypatch):
    wh = Warehouse(spark)
    wh.write_ranged(spark.createDataFrame([(1, "x")], "k bigint, v string"), "t", "k", 10)

    class Breaking:
        """A session that can't give a new table its name."""

        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text):
            if "RENAME" in text and text.endswith("`t`") and "_replaced" not in text:
                raise RuntimeError("broken")
            return spark.sql(text)

    monkeypatch.setattr(wh, "spark", Breaking())
    with pytest.raises(RuntimeError, match="broken"):
        wh.write_ranged(spark.createDataFrame([(5, "y")], "k bigint, v string"), "t", "k", 10)
    assert keys(wh.read_plain("t")) == [1]


def test_keyed_merges_refuse_repeated_and_missing_keys(spark):
    target = spark.createDataFrame([(1, "x"), (2, "x")], "k bigint, v string")
    twice, keyless = (spark.createDataFrame(c, "k bigint, v string") for c in ([(2, "a"), (2, "b")], [(None, "a")]))
    for changes in (twice, keyless):
        with pytest.raises(Exception, match="several rows for one"):
            merge.insert_if_absent(target, changes, "k")[0].collect()
    with pytest.raises(Exception, match="several rows for one"):
        merge.update_by_key(target, twice, "k", ["v"])[0].collect()
    updated, misses = merge.update_by_key(target, keyless, "k", ["v"])
    assert updated.where("v = 'x'").count() == 2 and misses.count() == 1


def test_views_never_share_a_name():
    tables = [("a-b", "t"), ("a_b", "t"), ("A", "x"), ("a", "X"), ("crm_src", "accounts")]
    names = view_names("snapshot", tables)
    assert len({n.lower() for n in names.values()}) == 5 and names["crm_src", "accounts"] == "snapshot_crm_src_accounts"


def test_source_queries_leave_session_views_alone(spark, sf_small):
    spark.range(3).createOrReplaceTempView("couriers")
    found = ParquetSource(spark, sf_small).query("SELECT count(*) FROM couriers", ["couriers"]).first()[0]
    assert found == read_table(spark, sf_small, "couriers").count() and spark.table("couriers").count() == 3
    spark.catalog.dropTempView("couriers")


def test_large_and_negative_keys_get_exact_ranges(spark):
    values = [LARGE, -LARGE, -1, 0, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(v,) for v in values], "k bigint")
    assert [r[0] for r in rows.select(key_range_of("k", 1000)).collect()] == [v // 1000 for v in values]
    plan = StepPlan(LARGE - 5000, LARGE + 5000, 10)
    near = spark.createDataFrame([(LARGE + i,) for i in range(-5000, 5001, 7)], "k bigint")
    found = near.select("k", plan.slice_no(F.col("k"))).collect()
    assert all(n == min((k - plan.lo) // 10, plan.last_slice) for k, n in found)


def test_cursor_times_do_not_depend_on_the_time_zone(spark):
    # 02:30 does not exist on this day in Los Angeles
    log = spark.createDataFrame([("d", "t", 1, "2026-03-08 02:30:00"), ("d", "t", 2, "2026-03-08 03:10:00"),
                                 ("d", "t", 9, "soon")],
                                "db_name string, tbl_name string, incr_pk bigint, data_createtime string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert latest_cursor_entries(log).collect()[0].incr_pk == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_no_condition_returns_every_row(spark, sf_small):
    total = read_table(spark, sf_small, "member_orders").count()
    assert filtered_scan(spark, sf_small, None).count() == filtered_scan(spark, sf_small, " ").count() == total


def test_folder_tables_stream_all_parts_also_old_ones(spark):
    root = new_run_dir(spark, "stream")
    spark.range(100).repartition(4).write.parquet(f"{root}/t.parquet")
    local = root.removeprefix("file:")
    part = next(f for f in sorted(os.listdir(f"{local}/t.parquet")) if f.startswith("part-"))
    os.utime(f"{local}/t.parquet/{part}", (0, 0))
    query = (stream_table(spark, root, "t", maxFilesPerTrigger=1).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{root}/state").format("parquet").start(f"{root}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == 100
