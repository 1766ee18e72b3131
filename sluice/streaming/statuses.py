"""The current status of every order from a stream of JSON status messages.

Each micro-batch leaves the newest message of its orders, and the newest of
those is an order's status. Late, repeated and replayed messages therefore
change nothing, and no state has to be kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.json import json_value, text_field
from sluice.operators.merge import last_per_key
from sluice.operators.messages import RECORD_ID
from sluice.streaming.common import drain, with_trigger

AMOUNT = r"\A[0-9]{1,10}\.[0-9]{2}\z"
NEWEST = ["changed_at", "partition", "offset"]
STATUSES = ("order_no string, status string, amount decimal(12,2), changed_at timestamp_ntz, "
            "partition int, offset bigint, batch bigint")
BROKEN = "topic string, partition int, offset bigint, batch bigint"


def status_messages(records: DataFrame) -> DataFrame:
    """Order number, status and amount of each record's value (text or bytes).

    All three are null unless the value is one JSON object with ``order_no`` and
    ``status`` as non-empty strings and ``amount`` as a string with two
    decimals. Records without a value are left out.
    """
    rows = records.where("value IS NOT NULL").withColumn("parsed", json_value(F.col("value").cast("string")))
    rows = rows.withColumns({c: text_field(F.col("parsed"), c) for c in ("order_no", "status", "amount")})
    valid = (F.col("order_no") != "") & (F.col("status") != "") & F.col("amount").rlike(AMOUNT)
    return rows.select("topic", "partition", "offset", F.col("timestamp").alias("changed_at"),
                       *(F.when(valid, F.col(c)).alias(c) for c in ("order_no", "status")),
                       F.when(valid, F.col("amount")).cast("decimal(12,2)").alias("amount"))


def keep_statuses(records: DataFrame, folder: str, trigger: dict | None = None, run: bool = True) -> StreamingQuery:
    """Follow status messages under ``folder``; a restart on the same folder goes on where it stopped."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = status_messages(batch).persist()
        newest = last_per_key(rows.where("order_no IS NOT NULL").drop("topic"), "order_no", NEWEST)
        newest.write.mode("overwrite").parquet(f"{folder}/statuses/batch={batch_id}")
        rows.where("order_no IS NULL").select(*RECORD_ID).write.mode("overwrite").parquet(f"{folder}/broken/batch={batch_id}")
        rows.unpersist()

    query = with_trigger(records.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/checkpoint"),
                         trigger).start()
    if run:
        drain(query, trigger)
    return query


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Status, amount and time of the last change of every order so far."""
    kept = spark.read.schema(STATUSES).parquet(f"{folder}/statuses").drop("batch")
    return last_per_key(kept, "order_no", NEWEST).select("order_no", "status", "amount", "changed_at")


def broken_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic, partition and offset of the messages that tell no status, each once."""
    return spark.read.schema(BROKEN).parquet(f"{folder}/broken").select(*RECORD_ID).distinct()
