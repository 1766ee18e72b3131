"""Streaming consumption of message records into archives.

Records are written by Spark's file sink, which commits each micro-batch
in its own log only after the files are written; together with the
source offsets in the checkpoint this gives each record exactly once in
the archive across restarts. Copies of a record (same topic, partition
and offset) are dropped with streaming de-duplication, whose state is kept
in the checkpoint; with a broker as the source each offset arrives once
and ``dedupe`` can be turned off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.messages import RECORD_COLUMNS, RECORD_ID
from sluice.streaming.common import drain, use_state_store, with_trigger


# Files written per day folder and micro-batch, at most.
FILES_PER_DAY = 1


def day_text(ts) -> "F.Column":
    """Calendar date of a timestamp as ``yyyy-MM-dd`` text, taken as written."""
    return F.to_date(ts).cast("string")


def cluster_by_day(rows: DataFrame, files_per_day: int = FILES_PER_DAY) -> DataFrame:
    """Group a micro-batch's rows by day before a day-partitioned write.

    Without it every task writes a file into every day folder it touches.
    ``files_per_day`` salt buckets spread a busy day over that many tasks;
    a micro-batch is bounded by its trigger, so one bucket is the default.
    """
    if files_per_day <= 1:
        return rows.repartition(F.col("day"))
    salt = F.pmod(F.xxhash64(*RECORD_ID), F.lit(files_per_day))
    return rows.repartition(F.col("day"), salt)


def _prepared(records: DataFrame, dedupe: bool) -> DataFrame:
    return records.dropDuplicates(RECORD_ID) if dedupe else records


def archive_records(records: DataFrame, path: str, checkpoint: str, by_day: bool = False,
                    dedupe: bool = True, trigger: dict | None = None, run: bool = True,
                    state_store: str | None = "rocksdb") -> StreamingQuery:
    """Append every record once to a Parquet folder, optionally partitioned by day.

    ``day`` is the calendar date of ``timestamp`` as ``yyyy-MM-dd`` text,
    taken as written (no time-zone shift); late records go to their own day.
    """
    rows = _prepared(records, dedupe).select(*RECORD_COLUMNS)
    if by_day:
        rows = cluster_by_day(rows.withColumn("day", day_text(F.col("timestamp"))))
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if by_day:
        writer = writer.partitionBy("day")
    with use_state_store(records.sparkSession, state_store):
        query = with_trigger(writer.outputMode("append"), trigger).start()
    if run:
        drain(query, trigger)
    return query


def topic_values(records: DataFrame, topics: list[str], path: str, checkpoint: str,
                 dedupe: bool = True, trigger: dict | None = None, run: bool = True,
                 state_store: str | None = "rocksdb") -> StreamingQuery:
    """Values of the subscribed topics as text, with their record identity."""
    rows = _prepared(records.where(F.col("topic").isin(topics)), dedupe).select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value")
    )
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    with use_state_store(records.sparkSession, state_store):
        query = with_trigger(writer.outputMode("append"), trigger).start()
    if run:
        drain(query, trigger)
    return query
