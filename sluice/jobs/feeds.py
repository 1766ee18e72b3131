"""Messages for other systems: topics spread anew by key, and account changes as a feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.functions.routing import route_by_key
from sluice.operators.messages import RECORD_ID
from sluice.operators.timeline import in_slices, numbered
from sluice.plans.publish import KafkaTopic
from sluice.plans.workspace import materialize, new_run_dir
from sluice.sources.tables import read_table

#: Partitions of the topics written, and the one for records without a key.
PARTITIONS, KEYLESS_PARTITION = 16, 1

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

ACCOUNT_FEED_ORDER_SQL = """
WITH events AS (
  SELECT DISTINCT incr_pk, update_time AS happened, 0 AS kind, change_id FROM account_updates
  UNION SELECT DISTINCT incr_pk, removed_at, 1, NULL FROM account_removals)
SELECT incr_pk::VARCHAR AS key, row_number() OVER (PARTITION BY incr_pk ORDER BY happened, kind, change_id) - 1 AS seq, change_id
FROM events
"""


def repartition_topic(spark: SparkSession, root: str, sink: KafkaTopic | None = None) -> DataFrame:
    """Every record with its partition and offset in a copy of its topic that has 16 partitions, chosen by key.

    Records of a key so stay together, in the order of their time. A ``sink``
    gets them in that order, each with its partition.
    """
    run = new_run_dir(spark, "repartition_topic")
    records = read_table(spark, root, "topic_records").dropDuplicates(RECORD_ID)
    target = F.struct("topic", route_by_key(F.col("key"), PARTITIONS, KEYLESS_PARTITION).alias("partition"))
    records = records.withColumn("target", target)
    placed = in_slices(records, "target", ["timestamp", "partition", "offset"], f"{run}/records")
    copies = numbered(placed, "target", "new_offset").select(
        "topic", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
        F.col("target.partition").alias("new_partition"), "new_offset", "key", "value")
    if sink is not None:
        copies = materialize(copies, f"{run}/copies")
        sink.publish(copies.withColumnRenamed("new_partition", "partition"), ["new_offset"])
    return copies


def _finite(name: str, kind: str) -> Column:
    """A column as JSON can hold it: numbers that are none become null."""
    value = F.col(name)
    if kind not in ("float", "double"):
        return value
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value).alias(name)


def publish_account_feed(spark: SparkSession, root: str, sink: KafkaTopic | None = None) -> DataFrame:
    """One message per account change or removal, from which a copy of the accounts can be kept.

    The key is the account's number, the value a JSON object with every column
    of the change, or null for a removal. ``seq`` numbers the messages of an
    account in the order of their time, in which a ``sink`` gets them.
    """
    changes = read_table(spark, root, "account_updates").dropDuplicates(["change_id"])
    row = F.struct(*(_finite(*column) for column in changes.dtypes))
    value = F.to_json(row, {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT})
    changes = changes.select("incr_pk", F.col("update_time").alias("at"), F.lit(0).alias("kind"), "change_id",
                             value.alias("value"))
    removals = read_table(spark, root, "account_removals").select(
        "incr_pk", F.col("removed_at").alias("at"), F.lit(1).alias("kind")).distinct()
    run = new_run_dir(spark, "account_feed")
    placed = in_slices(changes.unionByName(removals, allowMissingColumns=True), "incr_pk", ["at", "kind", "change_id"],
                       f"{run}/events")
    feed = numbered(placed, "incr_pk", "seq").select(F.col("incr_pk").cast("string").alias("key"), "seq", "change_id", "value")
    if sink is not None:
        feed = materialize(feed, f"{run}/feed")
        sink.publish(feed, ["seq"])
    return feed
