"""Turnover of the organisation's units, each with all units below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators.rollup import subtree_totals
from sluice.plans.workspace import materialize, new_run_dir
from sluice.sources.tables import read_table

#: A courier's number behind its prefix, and the status of orders that count; ASCII case doesn't matter.
COURIER_CODE, DELIVERED = r"^(?i:crr)-([0-9]+)\z", r"^(?i:delivered)\z"

UNIT_TURNOVER_SQL = """
WITH RECURSIVE own AS (
  SELECT c.org_id AS node_id, count(*) AS n, sum(o.amount) AS amount
  FROM member_orders o JOIN couriers c
    ON c.courier_id = try_cast(regexp_extract(trim(o.courier_code, ' '), '^(?i:crr)-([0-9]+)\\z', 1) AS BIGINT)
  WHERE regexp_matches(o.status, '^(?i:delivered)\\z') GROUP BY 1),
up AS (
  SELECT node_id AS below, node_id AS unit FROM org_units
  UNION
  SELECT up.below, u.parent_id FROM up JOIN org_units u ON u.node_id = up.unit JOIN org_units p ON p.node_id = u.parent_id),
totals AS (SELECT up.unit, sum(own.n) AS n, sum(own.amount) AS amount FROM up JOIN own ON own.node_id = up.below GROUP BY 1)
SELECT u.node_id, coalesce(own.n, 0) AS own_orders, coalesce(own.amount, 0) AS own_amount,
       coalesce(t.n, 0) AS all_orders, coalesce(t.amount, 0) AS all_amount
FROM org_units u LEFT JOIN own ON own.node_id = u.node_id LEFT JOIN totals t ON t.unit = u.node_id
"""


def unit_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Number and amount of delivered orders per unit: of its own couriers, and with all units below it."""
    courier = F.regexp_extract(F.trim("courier_code"), COURIER_CODE, 1).try_cast("bigint")
    orders = read_table(spark, root, "member_orders").where(F.col("status").rlike(DELIVERED))
    # one row per courier before anything is joined, as some couriers handle very many orders
    orders = orders.groupBy(courier.alias("courier_id")).agg(
        F.count("*").alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
    couriers = read_table(spark, root, "couriers").select("courier_id", F.col("org_id").alias("node_id"))
    own = orders.join(couriers, "courier_id").groupBy("node_id").agg(
        F.sum("orders").alias("own_orders"), F.sum("amount").cast("decimal(22,2)").alias("own_amount"))
    run = new_run_dir(spark, "unit_turnover")
    units = read_table(spark, root, "org_units").select("node_id", "parent_id").join(own, "node_id", "left")
    units = units.fillna(0, ["own_orders"]).withColumn("own_amount", F.coalesce("own_amount", F.lit(0)).cast("decimal(22,2)"))
    units = materialize(units, f"{run}/units")
    totals = subtree_totals(units, ["own_orders", "own_amount"], f"{run}/totals")
    totals = totals.withColumnsRenamed({"own_orders": "all_orders", "own_amount": "all_amount"})
    return units.join(totals, "node_id").select("node_id", "own_orders", "own_amount", "all_orders", "all_amount")
