import os

import pytest
from hypothesis import given, settings, strategies as st

from pyspark.sql import functions as F

from sluice.functions.routing import java_string_hash, route_by_key
from sluice.jobs import messages as jobs
from tests.oracle import assert_same


def java_hash(s: str) -> int:
    """String.hashCode computed in Python over UTF-16 code units."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_java_hash_matches(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.h for r in df.select(java_string_hash(F.col("s")).alias("h")).collect()]
    assert got == [java_hash(t) for t in texts]


def test_route_null_and_negative(spark):
    df = spark.createDataFrame([(None,), ("polygenelubricants",), ("1",)], "k string")
    got = [r.r for r in df.select(route_by_key(F.col("k"), 4).alias("r")).collect()]
    assert got == [1, java_hash("polygenelubricants") % 4, java_hash("1") % 4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.dedupe_topic_archive, jobs.DEDUPE_SQL),
    (jobs.partition_offsets, jobs.PARTITION_OFFSETS_SQL),
    (jobs.replay_from_offsets, jobs.REPLAY_SQL),
    (jobs.external_table, jobs.DAY_COUNTS_SQL),
    (jobs.publish_records, jobs.PUBLISHED_COPY_SQL),
    (jobs.replay_backlog, jobs.REPLAY_BACKLOG_SQL),
], ids=["dedupe", "offsets", "replay", "external", "publish", "backlog"])
def test_message_jobs(spark, job, sql, folder):
    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_route_partitions_law(spark, sf_mid):
    routes = jobs.route_partitions(spark, sf_mid)
    recs = jobs.dedupe_topic_archive(spark, sf_mid).where(F.col("topic") == jobs.ROUTE_TOPIC)
    assert routes.count() == recs.count()
    assert routes.where((F.col("route") < 0) | (F.col("route") > 3)).count() == 0
    joined = routes.join(recs, ["topic", "partition", "offset"]).groupBy("key").agg(F.count_distinct("route").alias("c"))
    assert joined.where("c > 1").count() == 0


def test_delivery_report_places_every_record(spark, sf_mid):
    rep = jobs.delivery_report(spark, sf_mid)
    n = jobs.dedupe_topic_archive(spark, sf_mid).where(F.col("topic") == jobs.KEYLESS_SOURCE).count()
    assert rep.count() == n
    assert rep.where(F.col("error").isNotNull()).count() == 0
    assert rep.select("partition", "offset").distinct().count() == n


def test_catalog_lists_databases(spark, sf_small):
    rows = {r.namespace: r.n_tables for r in jobs.catalog_query(spark, sf_small).collect()}
    assert "default" in rows and max(rows.values()) >= 6


def test_kafka_options_and_decoding(spark):
    import datetime as dt
    import json

    from sluice.operators import messages

    # broker addresses and security settings are made up for the test
    opts = messages.kafka_source_options("b1:9092,b2:9092", ["a", "b"], "earliest",
                                         security={"security.protocol": "SASL_PLAINTEXT"})
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "startingOffsets": "earliest",
                    "subscribe": "a,b", "kafka.security.protocol": "SASL_PLAINTEXT"}
    starts = messages.starting_offsets_json([("a", 0, 5), ("a", 1, 7)])
    assert json.loads(starts) == {"a": {"0": 5, "1": 7}}
    assign = messages.kafka_source_options("b1:9092", assign=json.dumps({"a": [0, 1]}), starting=starts)
    assert "subscribe" not in assign and assign["startingOffsets"] == starts
    assert messages.kafka_sink_options("b1:9092", "t")["kafka.acks"] == "all"
    raw = spark.createDataFrame(
        [(bytearray(b"k"), bytearray("vé".encode()), "t", 0, 4, dt.datetime(2026, 1, 1), 0),
         (None, None, "t", 0, 5, dt.datetime(2026, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    rows = sorted(messages.decode(raw).collect(), key=lambda r: r.offset)
    assert (rows[0].key, rows[0].value, rows[1].key, rows[1].value) == ("k", "vé", None, None)


def test_offsets_next_offset_and_replay(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from sluice.operators import messages

    schema = "topic string, partition int, offset bigint, timestamp timestamp_ntz"
    recs = spark.createDataFrame([("t", 0, o, dt.datetime(2026, 1, 1 + o)) for o in range(5)], schema)
    off = messages.partition_offsets(recs).collect()[0]
    assert (off.last_offset, off.next_offset, off.n_records) == (4, 5, 5)
    starts = messages.stored_offsets(recs, F.lit("2026-01-03 00:00:00").cast("timestamp_ntz"))
    assert sorted(r.offset for r in messages.replay_from(recs, starts).collect()) == [2, 3, 4]
