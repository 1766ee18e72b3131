"""Feeds, reports and live views against SQL, brute force and restarts."""

import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.functions.json import json_value, text_field
from sluice.jobs import feeds, reports, streams
from sluice.operators.anonymity import finest_groups
from sluice.operators.compare import differences
from sluice.operators.timeline import in_slices, numbered
from sluice.plans.publish import sink_rows
from sluice.plans.workspace import new_run_dir
from sluice.streaming import activity, statuses
from tests.oracle import assert_same, rows_of
from tests.test_messages import java_hash

CASES = [
    (reports.turnover_report, reports.TURNOVER_SQL),
    (streams.order_status_now, streams.ORDER_STATUS_SQL),
    (streams.live_activity, streams.LIVE_ACTIVITY_SQL),
]


def folder(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{name}"


class Sink:
    """Keeps the rows a broker would get, with the task that sends them."""

    def publish(self, records, order=None):
        self.sent = sink_rows(records, order).withColumn("task", F.spark_partition_id()).collect()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, data):
    assert_same(job(spark, folder(data)), folder(data), sql)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_topics_are_spread_by_key_in_time_order(spark, data):
    sink = Sink()
    found = feeds.repartition_topic(spark, folder(data), sink)
    records = {tuple(r) for r in spark.read.parquet(f"{folder(data)}/topic_records.parquet").drop("timestamp_type").collect()}
    targets = defaultdict(list)
    for topic, partition, offset, time, key, value in records:
        targets[topic, 1 if key is None else java_hash(key) % 16].append((time, partition, offset, key, value))
    expected = {(topic, p, o, new, i, key, value) for (topic, new), own in targets.items()
                for i, (_, p, o, key, value) in enumerate(sorted(own, key=lambda r: r[:3]))}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    sent = defaultdict(list)
    for r in sink.sent:
        sent[r.topic, r.partition].append((r.task, r.key, r.value))
    for target, own in targets.items():
        assert [r[1:] for r in sent[target]] == [r[3:] for r in sorted(own, key=lambda r: r[:3])]
        assert len({r[0] for r in sent[target]}) == 1


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_account_feed(spark, data):
    sink = Sink()
    found = feeds.publish_account_feed(spark, folder(data), sink)
    assert_same(found.drop("value"), folder(data), feeds.ACCOUNT_FEED_ORDER_SQL)
    changes = {r.change_id: r.asDict() for r in spark.read.parquet(f"{folder(data)}/account_updates.parquet").collect()}
    for r in found.collect():
        if r.change_id is None:
            assert r.value is None
            continue
        row = dict(changes[r.change_id])
        row["update_time"] = row["update_time"].isoformat(timespec="microseconds")
        own = {k: None if isinstance(v, float) and (v != v or abs(v) == float("inf")) else v for k, v in row.items()}
        assert json.loads(r.value) == own
    assert len(sink.sent) == found.count()


def test_rows_of_a_busy_key_are_numbered_over_slices(spark):
    rng = random.Random(2)
    rows = [(1 if i % 3 else rng.randrange(2, 30), rng.randrange(50), i) for i in range(900)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = in_slices(spark.createDataFrame(rows, "key int, time int, id int"), "key", ["time", "id"],
                           new_run_dir(spark, "numbered"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert placed.where("key = 1").select("__slice").distinct().count() > 2
    seen, expected = defaultdict(int), {}
    for key, _, own in sorted(rows):
        expected[own] = seen[key]
        seen[key] += 1
    assert {r.id: r.place for r in numbered(placed, "key", "place").collect()} == expected


def test_text_is_one_json_value_or_none(spark):
    good = {'{"a":"x"}': "x", ' \n{"a":"x","b":[1,{}]}\t': "x", '{"a":5}': None, '{"b":"x"}': None, '{"a":null}': None,
            '["a"]': None, '{"a":"]"}': "]"}
    bad = ['{"a":"x"}{"a":"x"}', '{"a":"x"},{}', '{"a":"x"}]', '{"a":"x"}] {}', '{"a":"x"},0] }', '{"a":"x"} x', '{"a":"x"', '', ' ',
           "{'a':'x'}", '{"a":"x"},']
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string").withColumn("v", json_value(F.col("t")))
    found = {r.t: (r.held, r.a) for r in rows.select("t", F.col("v").isNotNull().alias("held"),
                                                     text_field(F.col("v"), "a").alias("a")).collect()}
    assert found == {t: (True, a) for t, a in good.items()} | {t: (False, None) for t in [*bad, None]}


def test_live_views_go_on_after_a_restart(spark):
    run = new_run_dir(spark, "live")
    schema = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value binary"
    # made-up messages: copies, late ones, and values that tell no status
    def message(offset, minute, key, status, order="o1", amount="1.50"):
        value = status if status is None or status == "broken" else json.dumps(
            {"order_no": order, "status": status, "amount": amount})
        return ("order-status", 0, offset, minute, key, value)
    parts = [[message(1, 5, "a", "PAID"), message(1, 5, "a", "PAID"), message(2, 70, "b", "DONE"), message(3, 71, None, None)],
             [message(4, 6, "b", "LATE"), message(2, 70, "b", "DONE"), message(5, 8, "a", "broken"), message(5, 8, "a", "broken"),
              message(6, 9, "a", "PAID", amount="1.5"), message(7, 9, "a", "PAID", order="")]]
    for rows in parts:
        frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, minute int, key string, value string")
        frame = frame.select("topic", "partition", "offset", F.timestamp_seconds(F.col("minute") * 60).cast("timestamp_ntz").alias("timestamp"),
                             F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        frame.coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = lambda: spark.readStream.schema(schema).parquet(f"{run}/in")
        statuses.keep_statuses(stream(), f"{run}/statuses")
        activity.follow_activity(stream(), f"{run}/activity")
    assert [(r.order_no, r.status, str(r.amount)) for r in statuses.statuses(spark, f"{run}/statuses").collect()] == [("o1", "DONE", "1.50")]
    assert sorted(r.offset for r in statuses.broken_messages(spark, f"{run}/statuses").collect()) == [5, 6, 7]
    hours = {r.hour_start.hour: (r.n_records, r.n_members) for r in activity.activity(spark, f"{run}/activity").collect()}
    assert hours == {0: (5, 2), 1: (2, 1)}


def test_differences_of_two_tables(spark):
    nan = float("nan")
    schema = "id int, name string, amount double"
    a = spark.createDataFrame([(1, "a", 0.0), (2, None, nan), (3, "x", 1.0), (4, "x ", None), (6, None, None)], schema)
    b = spark.createDataFrame([(1, "a", -0.0), (2, None, nan), (3, "X", 2.0), (4, "x", None), (5, None, None)], schema)
    expected = {(3, "changed", ("name", "amount")), (4, "changed", ("name",)), (6, "missing", ()), (5, "extra", ())}
    found = lambda x, y: {(r[0], r[1], tuple(r[2])) for r in differences(x, y.select("amount", "id", "name"), "id").collect()}
    assert found(a, b) == expected and found(a, a) == set()
    swap = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert found(b, a) == {(k, swap[kind], cols) for k, kind, cols in expected}
    with pytest.raises(ValueError):
        differences(a, b.drop("name"), "id")


def test_report_without_orders_has_a_total(spark, tmp_path):
    for name in ("member_orders", "accounts"):
        spark.read.parquet(f"{folder('odd')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    total, = reports.turnover_report(spark, str(tmp_path)).collect()
    assert tuple(total)[:8] == (False, False, False, None, None, None, 0, 0) and (total.qty, total.amount) == (0, 0)
    assert reports.anonymous_statistics(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_published_groups_are_large_and_cannot_be_cut(spark, data):
    groups = [tuple(r) for r in reports.anonymous_statistics(spark, folder(data)).collect()]
    people = [(r.birth_date.year if r.birth_date else 0, -1 if r.region_code is None else r.region_code,
               -1 if r.grade is None else r.grade, bool(r.is_vip))
              for r in spark.read.parquet(f"{folder(data)}/accounts.parquet").collect()]
    held = 0
    for y0, y1, r0, r1, g0, g1, members, vips in groups:
        own = [p for p in people if y0 <= p[0] <= y1 and r0 <= p[1] <= r1 and g0 <= p[2] <= g1]
        held += len(own)
        assert len(own) == members >= 10 and sum(p[3] for p in own) == vips
        for axis, (low, high) in enumerate(((y0, y1), (r0, r1), (g0, g1))):
            values = [p[axis] for p in own]
            assert (min(values), max(values)) == (low, high)
            assert not any(min(sum(v <= cut for v in values), sum(v > cut for v in values)) >= 10 for cut in set(values))
    assert held == len(people)


def test_few_people_give_no_groups(spark):
    cells = spark.createDataFrame([(1, 4), (2, 5)], "age int, n int")
    assert finest_groups(cells, ["age"], "n", 10, new_run_dir(spark, "few")).count() == 0
    assert rows_of(finest_groups(cells, ["age"], "n", 4, new_run_dir(spark, "two"))) == {(1, 4, "0"): 1, (2, 5, "1"): 1}
