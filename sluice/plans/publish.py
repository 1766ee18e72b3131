"""Publishing records to a topic: a Kafka topic, or a topic archive.

``KafkaTopic`` hands the frame to Spark's Kafka sink with every replica
acknowledging each record; a failed send fails the write task and the job.
``TopicArchive`` appends to a topic archive in the same layout as the
message archive (topic, partition, offset, timestamp, key, value),
assigning each new record a partition and the next offsets of that
partition, so a published batch can be read back and checked record by
record.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.operators.messages import RECORD_COLUMNS, kafka_sink_options
from sluice.operators.ordering import rank_within_groups
from sluice.plans.workspace import path_exists

RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, "
                 "timestamp_type int, key string, value string")


def sink_rows(records: DataFrame, order: list[str] | None = None) -> DataFrame:
    """What Spark's Kafka sink takes of ``records``: ``value`` and, where there are any, ``key``, ``topic``, ``partition``.

    A ``partition`` is the one that a record goes to; without it the broker's
    client chooses by key. ``order`` fixes the order in which the records of a
    partition (or of a key) are sent: one task then sends all of them, sorted
    on disk where they don't fit its memory.
    """
    columns = [c for c in ("topic", "partition", "key", "value") if c in records.columns]
    if order:
        together = [c for c in columns if c in ("topic", "partition")] if "partition" in columns else ["key"]
        records = records.repartition(*together).sortWithinPartitions(*together, *order)
    return records.select(*columns)


@dataclass
class KafkaTopic:
    """A topic to publish to; without a name, every record's ``topic`` column names its own."""

    servers: str
    topic: str | None = None
    security: dict = field(default_factory=dict)

    def publish(self, records: DataFrame, order: list[str] | None = None) -> None:
        """Send the ``sink_rows`` of ``records``, waiting for every replica."""
        opts = kafka_sink_options(self.servers, self.topic, "all", self.security)
        sink_rows(records, order).write.format("kafka").options(**opts).save()


@dataclass
class TopicArchive:
    spark: SparkSession
    path: str
    topic: str
    partitions: int = 3

    def read(self) -> DataFrame:
        """The topic's records so far (none before the first publish)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def publish(self, records: DataFrame, route: Column, order: list[str], when: dt.datetime) -> DataFrame:
        """Append records routed by ``route``; offsets continue each partition.

        ``order`` fixes the order of offsets within a partition. Returns the
        appended rows with the columns of ``records`` plus the assigned
        ``partition``, ``offset`` and ``timestamp``.
        """
        routed = records.withColumn("__partition", route.cast("int"))
        ranked = rank_within_groups(routed, ["__partition"], order, "__seq")
        tops = self.read().groupBy(F.col("partition").alias("__partition")).agg(F.max("offset").alias("__top"))
        stamp = F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        # one row per partition of this topic, so at most ``partitions`` rows are broadcast
        placed = ranked.join(F.broadcast(tops), "__partition", "left").select(
            *records.columns,
            F.col("__partition").alias("partition"),
            (F.coalesce(F.col("__top"), F.lit(-1)) + F.col("__seq")).alias("offset"),
            stamp.alias("timestamp"),
        )
        placed = placed.checkpoint(eager=True)
        placed.select(
            F.lit(self.topic).alias("topic"), "partition", "offset", "timestamp",
            F.lit(0).alias("timestamp_type"),
            (F.col("key") if "key" in records.columns else F.lit(None).cast("string")).alias("key"),
            F.col("value"),
        ).select(*RECORD_COLUMNS).write.mode("append").parquet(self.path)
        return placed
