"""Jobs on members' events against SQL, and looking back over slices against brute force."""

import os
import random

import pytest
from pyspark.sql import functions as F

from sluice.jobs import members, planning, streams, text, units
from sluice.operators.merge import latest_events, replay_events
from sluice.operators.timeline import in_slices, last_before
from sluice.plans.warehouse import Warehouse
from sluice.plans.workspace import new_run_dir
from sluice.streaming.balances import balances, keep_balances, ledger_entries, malformed_records
from tests.oracle import assert_same, rows_of

CASES = [
    (members.orders_with_member_state, members.ORDERS_WITH_STATE_SQL),
    (members.account_history, members.ACCOUNT_HISTORY_SQL),
    (members.activity_sessions, members.ACTIVITY_SESSIONS_SQL),
    (members.mirror_accounts, members.MIRROR_ACCOUNTS_SQL),
    (members.duplicate_accounts, members.DUPLICATE_ACCOUNTS_SQL),
    (units.unit_turnover, units.UNIT_TURNOVER_SQL),
    (streams.points_balance, streams.POINTS_BALANCE_SQL),
    (text.file_word_weights, text.FILE_WORD_WEIGHTS_SQL),
]


def folder(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{name}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, data):
    assert_same(job(spark, folder(data)), folder(data), sql)


def test_last_before_matches_a_walk_in_order(spark):
    rng = random.Random(4)
    # key 1 holds half of all rows, so that it lies in several slices; 2 has no values at all
    keys = [1] * 300 + [2] * 80 + [None] * 20 + [rng.randrange(3, 60) for _ in range(200)]
    rows = [(k, rng.randrange(40), i, None if k == 2 or rng.random() < 0.8 else i) for i, k in enumerate(keys)]
    table = spark.createDataFrame(rows, "key bigint, time int, id int, value int")
    # so few rows would otherwise share one task
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = in_slices(table, "key", ["time", "id"], new_run_dir(spark, "slices"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert placed.where("key = 1").select("__slice").distinct().count() > 2
    held = F.when(F.col("value").isNotNull(), F.struct("value"))
    found = last_before(last_before(placed, "key", held, "before"), "key", held, "upto", with_own=True)
    last, expected = {}, {}
    for key, _, own, value in sorted((r for r in rows if r[0] is not None), key=lambda r: r[:3]):
        before = last.get(key)
        last[key] = before if value is None else value
        expected[own] = (before, last[key])
    got = {r["id"]: (r["before"] and r["before"]["value"], r["upto"] and r["upto"]["value"]) for r in found.collect()}
    assert got == {i: expected.get(i, (None, None)) for i in range(len(rows))}


def test_events_apply_in_time_order(spark):
    target = spark.createDataFrame([(k, "old", "kept") for k in range(1, 8)], "id bigint, name string, note string")
    changes = spark.createDataFrame(
        [(2, 5, 1, "late"), (2, 5, 2, "later"), (2, 3, 9, "early"), (3, 5, 3, "gone"), (4, 6, 4, "back"),
         (5, 5, 5, None), (8, 5, 6, "new"), (8, 5, 6, "new"), (9, 1, 7, "short")],
        "id bigint, time int, no int, name string")
    removals = spark.createDataFrame([(3, 5), (4, 5), (4, 2), (6, 1), (6, 1), (9, 2), (10, 1)], "id bigint, time int")
    events = latest_events(changes, removals, "id", ["name"], ["time", "no"], "time")
    once = replay_events(target, events, "id", ["name"])
    expected = {(1, "old", "kept"), (2, "later", "kept"), (4, "back", None), (5, None, "kept"), (7, "old", "kept"),
                (8, "new", None)}
    assert set(map(tuple, once.collect())) == expected
    assert set(map(tuple, replay_events(once, events, "id", ["name"]).collect())) == expected


def test_mirror_stays_the_same_when_events_are_applied_again(spark, sf_small):
    warehouse = Warehouse(spark)
    first = rows_of(members.mirror_accounts(spark, sf_small, warehouse))
    assert rows_of(members.mirror_accounts(spark, sf_small, warehouse)) == first


def test_ledger_goes_on_after_a_restart(spark):
    run = new_run_dir(spark, "ledger")
    schema = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key string, value string"
    # made-up ledger: retries, copies, entries that come late, and values that are none
    parts = [[(0, 1, 10, "7|5|gift"), (0, 1, 10, "7|5|gift"), (0, 2, 10, "7|5|gift"), (1, 1, 10, "7|5|gift"),
              (0, 3, 11, "broken"), (0, 3, 11, "broken"), (0, 4, 11, None), (0, 5, 11, "7|2147483648|")],
             [(0, 6, 10, "7|5|gift"), (0, 7, 9, "-8|-3|a|b"), (0, 8, 12, "broken"), (0, 9, 12, "7|1")]]
    for number, rows in enumerate(parts):
        frame = spark.createDataFrame([("t", p, o, None, "k", v) for p, o, _, v in rows], schema)
        times = {o: t for _, o, t, _ in rows}
        time = F.create_map(*[F.lit(x) for pair in times.items() for x in pair])[F.col("offset").cast("int")]
        frame = frame.withColumn("timestamp", F.timestamp_seconds(time).cast("timestamp_ntz"))
        frame.coalesce(1).write.mode("append").parquet(f"{run}/in")
        keep_balances(spark.readStream.schema(schema).parquet(f"{run}/in"), f"{run}/out")
        if number == 0:
            assert set(map(tuple, balances(spark, f"{run}/out").collect())) == {(7, 2, 10)}
    assert set(map(tuple, balances(spark, f"{run}/out").collect())) == {(7, 2, 10), (-8, 1, -3)}
    assert sorted(r["offset"] for r in malformed_records(spark, f"{run}/out").collect()) == [3, 5, 8, 9]


def test_ledger_values(spark):
    cases = {"1|2|": (1, 2), "-1|-2|x|y": (-1, -2), "1|2": None, "+1|2|": None, " 1|2|": None, "1|2147483648|": None,
             "9223372036854775808|1|": None, "٣|1|": None, "": None, "||": None, "1|2|\n": (1, 2)}
    found = ledger_entries(spark.createDataFrame([(v,) for v in [*cases, None]], "value string")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {v: own or (None, None) for v, own in cases.items()}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_read_plan_is_balanced_and_complete(spark, data):
    plan = planning.balanced_read_plan(spark, folder(data)).collect()
    for name in planning.PLANNED:
        rows = spark.read.parquet(f"{folder(data)}/{name}.parquet").select("incr_pk")
        own = sorted((r for r in plan if r.tbl_name == name), key=lambda r: r.part_no)
        assert [r.part_no for r in own] == list(range(16))
        total = rows.count()
        assert [rows.where(r.condition).count() for r in own] == [r.n_rows for r in own]
        assert sum(r.n_rows for r in own) == total and max(r.n_rows for r in own) <= 1.1 * total / 16 + 1
        edges = spark.createDataFrame([(-(1 << 63),), (-1,), (0,), ((1 << 63) - 1,)], "incr_pk bigint")
        assert sum(edges.where(r.condition).count() for r in own) == 4


def test_read_plan_of_few_rows(spark, tmp_path):
    for name, count in (("accounts", 0), ("member_orders", 5)):
        spark.range(count).selectExpr("id * id * 1000 AS incr_pk").write.parquet(f"{tmp_path}/{name}.parquet")
    plan = planning.balanced_read_plan(spark, str(tmp_path)).collect()
    assert len(plan) == 32 and sum(r.n_rows for r in plan) == 5 and max(r.n_rows for r in plan) == 1


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_profile_counts_every_column(spark, data):
    found = planning.load_profile(spark, folder(data)).drop("column_type")
    queries = []
    for table in planning.PROFILED:
        for i, (name, kind) in enumerate(spark.read.parquet(f"{folder(data)}/{table}.parquet").dtypes, 1):
            length = f"max(length({name}))" if kind == "string" else "NULL"
            queries.append(f"SELECT '{table}', {i}, '{name}', count(*), count(*) - count({name}), "
                           f"count(DISTINCT {name}), {length} FROM {table}")
    assert_same(found, folder(data), " UNION ALL ".join(queries))


def test_profile_of_odd_values(spark):
    rows = spark.createDataFrame([(0.0, "é", None), (-0.0, "E", None), (float("nan"), "e ", None),
                                  (float("nan"), "", None)], "amount double, name string, note string")
    found = {r.column_name: r for r in planning.profile(rows, "t").collect()}
    assert [found[c].n_distinct for c in ("amount", "name", "note")] == [2, 4, 0]
    assert found["name"].column_type == "varchar(2)" and found["note"].max_length is None
    assert planning.profile(rows.limit(0), "t").count() == 3
