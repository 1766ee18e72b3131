"""Messages and active members per topic and hour, corrected when late messages come in.

The stream remembers every record, and every member of a topic and hour, in
its state store, spread by their hash, so that a busy hour is no burden. What
is new in a micro-batch is added to the counts of its hours. The counts are
exact however late, often or in what order records arrive, and a batch costs
as much as it holds, however many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.messages import RECORD_ID
from sluice.plans.workspace import path_exists
from sluice.streaming.common import drain, use_state_store, with_trigger

HOURS = "topic string, hour_start timestamp_ntz, n_records bigint, n_members bigint, batch bigint"


def records_and_members(records: DataFrame) -> DataFrame:
    """Two rows for a record: itself, by partition and offset, and its key as a ``member`` of the ``hour``.

    Records without a key have no second row. ``hour_start`` is in both.
    """
    # taken as written, whatever the session's time zone
    hour = F.to_date("timestamp").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("timestamp"))
    rows = records.select(*RECORD_ID, hour.alias("hour_start"), F.col("key").cast("string").alias("key"))
    no = lambda kind, name: F.lit(None).cast(kind).alias(name)
    record = F.struct("partition", "offset", no("timestamp_ntz", "hour"), no("string", "member"))
    member = F.struct(no("int", "partition"), no("bigint", "offset"), F.col("hour_start").alias("hour"),
                      F.col("key").alias("member"))
    both = rows.select("topic", "hour_start", F.inline(F.array(record, member)))
    return both.where("offset IS NOT NULL OR member IS NOT NULL")


def follow_activity(records: DataFrame, folder: str, trigger: dict | None = None, run: bool = True,
                    state_store: str | None = "rocksdb") -> StreamingQuery:
    """Count a stream of records under ``folder``; a restart on the same folder goes on where it stopped."""
    spark = records.sparkSession
    new = records_and_members(records).dropDuplicates(["topic", "partition", "offset", "hour", "member"])

    def count(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("topic", "hour_start").agg(
            F.count("offset").alias("n_records"), F.count("member").alias("n_members"))
        if path_exists(spark, f"{folder}/hours"):
            # a batch that runs again adds to what was there the first time
            before = activity(spark, folder, batch_id).withColumnsRenamed({"n_records": "records", "n_members": "members"})
            total = lambda now, then: (F.col(now) + F.coalesce(then, F.lit(0))).alias(now)
            hours = hours.join(before, ["topic", "hour_start"], "left").select(
                "topic", "hour_start", total("n_records", "records"), total("n_members", "members"))
        hours.write.mode("overwrite").parquet(f"{folder}/hours/batch={batch_id}")

    writer = new.writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/checkpoint")
    with use_state_store(spark, state_store):
        query = with_trigger(writer, trigger).start()
    if run:
        drain(query, trigger)
    return query


def activity(spark: SparkSession, folder: str, before_batch: int | None = None) -> DataFrame:
    """The newest counts of every topic and hour, or those that a micro-batch found."""
    hours = spark.read.schema(HOURS).parquet(f"{folder}/hours")
    if before_batch is not None:
        hours = hours.where(F.col("batch") < before_batch)
    counts = F.max_by(F.struct("n_records", "n_members"), "batch").alias("counts")
    return hours.groupBy("topic", "hour_start").agg(counts).select("topic", "hour_start", "counts.*")
