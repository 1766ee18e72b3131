"""Jobs fed by a database or a broker, with stand-ins that record what they are asked for."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.jobs import scans, streams
from sluice.operators.messages import kafka_sink_options
from sluice.plans.jdbc import JdbcTarget
from sluice.plans.publish import sink_rows
from sluice.plans.sinks import SchemaMismatch
from sluice.plans.workspace import new_run_dir
from sluice.sources import kafka
from sluice.sources.handles import JdbcSource, ParquetSource
from sluice.sources.tables import stream_table
from tests.oracle import assert_same, rows_of

ODD = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"


class TablesAsDatabase(JdbcSource):
    """Answers like a database: every predicate is a query of its own, and its rows are one part."""

    def table(self, name):
        return ParquetSource(self.spark, ODD).table(name)

    def partitioned(self, name, predicates):
        self.properties["asked"] = predicates
        parts = [self.table(name).where(p) for p in predicates]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows


@pytest.mark.parametrize("job,sql,parts", [
    (scans.count_split_scan, scans.COUNT_SPLIT_SQL, 16),
    (scans.cutpoint_scan, scans.CUTPOINT_SQL, 4),
    (scans.date_split_scan, scans.DATE_SPLIT_SQL, 6),
], ids=["count", "cutpoints", "dates"])
def test_database_reads_use_one_query_per_slice(spark, job, sql, parts):
    source = TablesAsDatabase(spark, "jdbc:none", {})
    assert_same(job(spark, "/no/such/folder", source=source), ODD, sql)
    assert len(source.properties["asked"]) == parts


class RecordingTarget(JdbcTarget):
    """A database with one table; keeps what would be written."""

    def __init__(self, spark, existing):
        super().__init__(spark, "jdbc:none")
        self.existing, self.written = existing, []

    @property
    def source(self):
        return self

    def table(self, name):
        return self.existing

    def create_if_missing(self, df, table, widths=None):
        self.existing = df.limit(0) if self.existing is None else self.existing

    def write(self, df, table, mode="append", column_types_ddl=None):
        self.written.append((df, mode))


def test_database_insert_checks_names_and_order(spark):
    table = spark.createDataFrame([], "id bigint, name string")
    rows = spark.createDataFrame([(1, "a")], "id bigint, name string")
    for existing in (table, None):
        target = RecordingTarget(spark, existing)
        target.checked_save(rows, "people")
        assert [(r.count(), mode) for r, mode in target.written] == [(1, "append")]
    target = RecordingTarget(spark, table)
    for wrong in (rows.select("name", "id"), rows.withColumnRenamed("name", "label"), rows.select("id"),
                  rows.withColumn("more", F.lit(1))):
        with pytest.raises(SchemaMismatch):
            target.checked_save(wrong, "people")
    assert not target.written


def broker_stream(spark):
    """The archived messages as a broker's connector delivers them, each offset once."""
    run = new_run_dir(spark, "broker")
    once = spark.read.parquet(f"{ODD}/topic_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    once.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
                "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
                F.col("timestamp_type").alias("timestampType")).write.parquet(f"{run}/topic_records.parquet")
    return stream_table(spark, run, "topic_records")


@pytest.mark.parametrize("job,sql", [
    (streams.topic_values, streams.TOPIC_VALUES_SQL),
    (streams.consume_and_commit, streams.CONSUMED_SQL),
    (streams.archive_topic_records, streams.ARCHIVED_BY_DAY_SQL),
], ids=["values", "consume", "archive"])
def test_stream_jobs_read_a_broker(spark, job, sql):
    assert_same(job(spark, "/no/such/folder", broker=broker_stream(spark)), ODD, sql)


def test_broker_options(spark):
    asked = {}

    class Reader:
        def format(self, name):
            asked["format"] = name
            return self

        def options(self, **given):
            asked.update(given)
            return self

        def load(self):
            return asked

    class Session:
        readStream = Reader()

    kafka.subscribe(Session(), "host:9092", ["a", "b"], {"security.protocol": "SASL_SSL"}, maxOffsetsPerTrigger="9")
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "startingOffsets": "earliest",
                     "subscribe": "a,b", "kafka.security.protocol": "SASL_SSL", "maxOffsetsPerTrigger": "9"}
    asked.clear()
    starts = spark.createDataFrame([("a", 1, 7), ("a", 0, 3)], "topic string, partition int, next_offset bigint")
    kafka.replay(Session(), "host:9092", starts)
    assert asked["assign"] == '{"a": [0, 1]}' and json.loads(asked["startingOffsets"]) == {"a": {"0": 3, "1": 7}}
    assert "subscribe" not in asked


def test_sink_rows_carry_the_chosen_partition(spark):
    rows = [("t", i % 3, f"k{i % 3}", str(i), 100 - i) for i in range(60)]
    records = spark.createDataFrame(rows, "topic string, partition int, key string, value string, seq int").repartition(7)
    sent = sink_rows(records, ["seq"])
    assert sent.columns == ["topic", "partition", "key", "value"]
    assert rows_of(sent) == rows_of(records.drop("seq"))
    for columns in (["partition", "value", "seq"], ["key", "value", "seq"]):
        group = columns[0]
        placed = sink_rows(records.select(*columns), ["seq"]).withColumn("task", F.spark_partition_id()).collect()
        for own in {r[group] for r in placed}:
            part = [r for r in placed if r[group] == own]
            assert len({r.task for r in part}) == 1 and [int(r.value) for r in part] == sorted(
                (int(r.value) for r in part), reverse=True)
    assert "topic" not in kafka_sink_options("host:9092") and kafka_sink_options("host:9092", "t")["topic"] == "t"
