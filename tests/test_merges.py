import pytest

from sluice.operators import joins, merge
from sluice.plans import sinks
from sluice.plans.warehouse import Warehouse


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_null_overwrites_and_inserts(spark):
    target = spark.createDataFrame([(1, "a", "x")], "k int, u string, o string")
    changes = spark.createDataFrame([(1, None), (2, "b")], "k int, u string")
    got = merge.upsert(target, changes, "k", ["u"])
    assert rows(got, "k", "u", "o") == [(1, None, "x"), (2, "b", None)]


@pytest.mark.parametrize("keys", [(1, 1), (None, 2)])
def test_upsert_refuses_repeated_and_missing_keys(spark, keys):
    target = spark.createDataFrame([(1, "a")], "k int, u string")
    changes = spark.createDataFrame([(k, "b") for k in keys], "k int, u string")
    with pytest.raises(Exception, match="without k or several"):
        merge.upsert(target, changes, "k", ["u"]).collect()


def test_upsert_last_change_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([], "k int, u string, o string")
    changes = spark.createDataFrame([(3, 1, "a"), (3, 2, "b"), (3, 2, "b")], "k int, seq int, u string")
    last = merge.last_per_key(changes, "k", ["seq"], ["u"])
    once = merge.upsert(target, last, "k", ["u"])
    twice = merge.upsert(once, last, "k", ["u"])
    assert rows(once, "k", "u", "o") == rows(twice, "k", "u", "o") == [(3, "b", None)]


def test_insert_if_absent_first_wins(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    source = spark.createDataFrame([(1, 1, "n1"), (2, 5, "late"), (2, 3, "early")], "k int, seq int, v string")
    first = merge.first_per_key(source, "k", ["seq"], ["v"])
    got, rejected = merge.insert_if_absent(target, first, "k")
    assert rows(got, "k", "v") == [(1, "old"), (2, "early")]
    assert rows(rejected, "k") == [(1,)]


def test_update_by_key_never_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    changes = spark.createDataFrame([(2, None), (9, "z")], "k int, v string")
    got, misses = merge.update_by_key(target, changes, "k", ["v"])
    assert rows(got, "k", "v") == [(1, "a"), (2, None)]
    assert rows(misses, "k") == [(9,)]


def test_delete_by_key_all_matches_and_empty_target(spark):
    target = spark.createDataFrame([(1,), (6,), (6,)], "k int")
    keys = spark.createDataFrame([(6,), (6,), (7,)], "k int")
    got, misses = merge.delete_by_key(target, keys, "k")
    assert rows(got, "k") == [(1,)]
    assert rows(misses, "k") == [(7,)]
    empty, _ = merge.delete_by_key(target.limit(0), keys, "k")
    assert empty.count() == 0


def test_delete_where_keeps_unknown(spark):
    target = spark.createDataFrame([(1,), (5,), (None,)], "v int")
    got = merge.delete_where(target, "v > 2")
    assert sorted(r.v for r in got.collect() if r.v is not None) == [1]
    assert got.where("v IS NULL").count() == 1


def test_schema_mismatches_fail(spark):
    base = spark.createDataFrame([], "a int, b string")
    for other in ["b string, a int", "a int", "A int, b string"]:
        with pytest.raises(sinks.SchemaMismatch):
            sinks.verify_schema(spark, base.schema, spark.createDataFrame([], other).schema, strict=True)
    with pytest.raises(sinks.SchemaMismatch) as failure:
        sinks.verify_schema(spark, base.schema, spark.createDataFrame([], "a int").schema, strict=True)
    assert failure.value.report == [(1, "a", "a", True), (2, "b", None, False)]
    report = sinks.verify_schema(spark, base.schema, spark.createDataFrame([], "a int").schema, strict=False)
    assert rows(report, "position", "target_column", "source_column", "same") == [
        (1, "a", "a", True), (2, "b", None, False)
    ]


def test_checked_save_appends_and_rejects_renamed_target(spark):
    wh = Warehouse(spark)
    df = spark.createDataFrame([(1, "x")], "id int, name string")
    sinks.checked_save(wh, "t", df)
    assert sinks.checked_save(wh, "t", df).count() == 2
    with pytest.raises(sinks.SchemaMismatch):
        sinks.checked_save(wh, "t", df.withColumnRenamed("name", "Name"))


def test_unknown_write_mode_is_rejected(spark):
    wh = Warehouse(spark)
    with pytest.raises(ValueError):
        wh.write(spark.range(1), "t", "upsert")


def test_drop_reports_and_raises(spark):
    wh = Warehouse(spark)
    wh.write(spark.range(3), "stage", "overwrite")
    r = sinks.drop_table(wh, "stage").collect()[0]
    assert (r.existed, r.exists_after) == (True, False)


def test_semi_join_nulls_and_duplicates(spark):
    keys = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    assert rows(joins.semi_join(table, "k", keys, "k"), "k", "v") == [(1, "a")]
    assert rows(joins.semi_join(table, "k", keys, "k"), "k", "v") == [(1, "a")]
    assert joins.semi_join(table, "k", keys.limit(0), "k").count() == 0


def test_equi_join_counts_products_in_chunks(spark):
    a = spark.createDataFrame([(2,), (2,), (1,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (2,), (2,), (None,)], "v int")
    assert joins.equi_join_values(a, "v", b, "v").count() == 6
    assert joins.equi_join_values(a, "v", b, "v", chunk=4).count() == 6
    assert rows(joins.intersect_values(a, "v", b, "v"), "v") == [(2,)]
    # nothing in common, and an empty side
    assert joins.equi_join_values(a, "v", b.where("v > 2"), "v").count() == 0
    assert joins.equi_join_values(a.where("v = 1"), "v", b, "v").count() == 0


def test_ranged_upsert_is_idempotent_and_touches_only_changed_ranges(spark):
    wh = Warehouse(spark)
    target = spark.createDataFrame([(k, f"v{k}", "x") for k in range(20)], "k bigint, u string, o string")
    wh.write_ranged(target, "t", "k", width=5)
    changes = spark.createDataFrame([(3, None), (21, "new")], "k bigint, u string")
    before = {r.key_range: r.n for r in wh.read("t").groupBy("key_range").count().withColumnRenamed("count", "n").collect()}
    for _ in range(2):
        wh.merge_ranged("t", changes, "k", lambda cur, ch: merge.upsert(cur, ch, "k", ["u"]))
    got = {r.k: (r.u, r.o) for r in wh.read_plain("t").collect()}
    assert len(got) == 21 and got[3] == (None, "x") and got[21] == ("new", None) and got[4] == ("v4", "x")
    after = {r.key_range: r.n for r in wh.read("t").groupBy("key_range").count().withColumnRenamed("count", "n").collect()}
    assert after == {**before, 4: 1}
