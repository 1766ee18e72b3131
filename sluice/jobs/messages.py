"""Jobs over the message archive ``topic_records`` (three topics).

The archive holds Kafka records as strings. Rows archived twice are
copies of one record; producer retries are different records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.functions.routing import route_by_key
from sluice.operators import messages
from sluice.plans.publish import TopicArchive
from sluice.plans.warehouse import Warehouse
from sluice.sources.slicing import ntz
from sluice.sources.tables import read_table, table_path
from sluice.streaming.records import day_text

REPLAY_BEFORE = "2026-04-01 00:00:00"
ROUTE_TOPIC = "member-signin"
ROUTE_PARTITIONS = 4
NULL_KEY_ROUTE = 1
COPY_SOURCE, COPY_TARGET = "order-status", "order-status-copy"
KEYLESS_SOURCE, KEYLESS_TARGET = "points-ledger", "points-ledger-keyless"

DEDUPE_SQL = "SELECT DISTINCT * FROM topic_records"

PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") AS last_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS n_records
FROM topic_records GROUP BY topic, "partition"
"""

REPLAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
s AS (SELECT topic, "partition", max("offset") + 1 AS nxt FROM r
      WHERE "timestamp" < TIMESTAMP '2026-04-01 00:00:00' GROUP BY topic, "partition")
SELECT r.* FROM r LEFT JOIN s ON s.topic = r.topic AND s."partition" = r."partition"
WHERE s.nxt IS NULL OR r."offset" >= s.nxt
"""

# Replay start, last offset and records to read per partition.
REPLAY_BACKLOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
s AS (SELECT topic, "partition", max("offset") + 1 AS nxt FROM r
      WHERE "timestamp" < TIMESTAMP '2026-04-01 00:00:00' GROUP BY topic, "partition")
SELECT r.topic, r."partition", coalesce(max(s.nxt), min(r."offset")) AS start_offset, max(r."offset") AS last_offset,
       count(*) FILTER (WHERE s.nxt IS NULL OR r."offset" >= s.nxt) AS n_backlog
FROM r LEFT JOIN s ON s.topic = r.topic AND s."partition" = r."partition"
GROUP BY r.topic, r."partition"
"""

DAY_COUNTS_SQL = """
SELECT strftime("timestamp", '%Y-%m-%d') AS day, count(*) AS n_rows FROM topic_records GROUP BY 1
"""

PUBLISHED_COPY_SQL = """
SELECT 'order-status-copy' AS topic, key, value FROM (SELECT DISTINCT * FROM topic_records)
WHERE topic = 'order-status'
"""


def _records(spark: SparkSession, root: str) -> DataFrame:
    return messages.dedupe(read_table(spark, root, "topic_records"))


def dedupe_topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: copies archived twice collapse, retries stay."""
    return _records(spark, root)


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Last offset, next offset and record count of each topic partition."""
    return messages.partition_offsets(read_table(spark, root, "topic_records"))


def replay_from_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Records from each partition's stored offset on.

    The stored offset is one past the last record produced before the cut;
    partitions without one start at their earliest offset.
    """
    archive = read_table(spark, root, "topic_records")
    starts = messages.stored_offsets(archive, ntz(REPLAY_BEFORE))
    # copies collapse last, among the records that are left
    return messages.dedupe(messages.replay_from(archive, starts))


def replay_backlog(spark: SparkSession, root: str) -> DataFrame:
    """How much a replay from the stored offsets would read, per topic partition."""
    records = read_table(spark, root, "topic_records")
    return messages.replay_backlog(records, messages.stored_offsets(records, ntz(REPLAY_BEFORE)))


def route_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Target partition of every member-signin record from its key's string hash."""
    records = _records(spark, root).where(F.col("topic") == ROUTE_TOPIC)
    return records.select(
        "topic", "partition", "offset", route_by_key(F.col("key"), ROUTE_PARTITIONS, NULL_KEY_ROUTE).alias("route")
    )


def external_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day read through an external table over a day-partitioned archive.

    Every archive row, copies included, is written as Parquet partitioned by
    the text date of its timestamp; a commented external table with a string
    partition column is declared over the folder and its partitions are
    registered before reading.
    """
    wh = Warehouse(spark)
    location = f"{wh.location}/topic_archive_by_day"
    rows = read_table(spark, root, "topic_records")
    # rebalance: adaptive execution sizes the files of each day folder
    by_day = rows.withColumn("day", day_text(F.col("timestamp"))).hint("rebalance", "day")
    by_day.write.partitionBy("day").parquet(location)
    name = wh.fq("topic_archive")
    spark.sql(
        f"CREATE TABLE {name} (topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP_NTZ, "
        f"timestamp_type INT, key STRING, value STRING, day STRING) USING parquet PARTITIONED BY (day) "
        f"COMMENT 'message archive, one folder per day' LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name).groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))


def catalog_query(spark: SparkSession, root: str) -> DataFrame:
    """Databases of the session catalog, with the tables and rows registered by this run.

    The source tables are first registered as external tables in a database
    of their own and then counted by name with SQL. Other databases have
    zero for both counts.
    """
    wh = Warehouse(spark)
    names = ("accounts", "member_orders", "couriers", "topic_records", "text_lines", "org_units")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.fq(name)} USING parquet LOCATION '{table_path(root, name)}'")
    counts = spark.sql(" UNION ALL ".join(
        f"SELECT '{wh.db}' AS namespace, '{name}' AS table_name, count(*) AS n_rows FROM {wh.fq(name)}" for name in names))
    counts = counts.groupBy("namespace").agg(F.count("table_name").alias("n_tables"), F.sum("n_rows").alias("n_rows"))
    return spark.sql("SHOW DATABASES").join(counts, "namespace", "left").na.fill(0)


def publish_records(spark: SparkSession, root: str) -> DataFrame:
    """Copy every order-status record to order-status-copy and read the topic back."""
    wh = Warehouse(spark)
    topic = TopicArchive(spark, f"{wh.location}/topics/{COPY_TARGET}", COPY_TARGET)
    records = _records(spark, root).where(F.col("topic") == COPY_SOURCE).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key", "value"
    )
    route = route_by_key(F.col("key"), topic.partitions, NULL_KEY_ROUTE)
    topic.publish(records, route, ["src_partition", "src_offset"], dt.datetime.now())
    return topic.read().select("topic", "key", "value")


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish points-ledger values without keys and report each record's placement.

    The report lists, per source record, the topic, partition, offset and
    time assigned, found by reading the topic back; a record that cannot be
    found there carries an error instead.
    """
    wh = Warehouse(spark)
    topic = TopicArchive(spark, f"{wh.location}/topics/{KEYLESS_TARGET}", KEYLESS_TARGET)
    sent = _records(spark, root).where(F.col("topic") == KEYLESS_SOURCE).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "value"
    )
    route = F.pmod(F.xxhash64("src_partition", "src_offset"), F.lit(topic.partitions))
    placed = topic.publish(sent, route, ["src_partition", "src_offset"], dt.datetime.now())
    received = topic.read().select(
        "topic", F.col("partition").alias("r_partition"), F.col("offset").alias("r_offset"),
        F.col("timestamp").alias("r_timestamp"),
    )
    joined = placed.join(
        received,
        (placed["partition"] == received["r_partition"]) & (placed["offset"] == received["r_offset"]),
        "left",
    )
    return joined.select(
        "src_partition", "src_offset",
        F.coalesce("topic", F.lit(None).cast("string")).alias("topic"),
        F.col("r_partition").alias("partition"), F.col("r_offset").alias("offset"),
        F.col("r_timestamp").alias("timestamp"),
        F.when(F.col("r_offset").isNull(), F.lit("not found in topic after send")).alias("error"),
    )
