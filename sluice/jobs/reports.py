"""Reports on members and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.jobs.units import DELIVERED
from sluice.operators.anonymity import finest_groups
from sluice.plans.workspace import materialize, new_run_dir
from sluice.sources.tables import read_table

#: Accounts that a published group holds at least, and the ranges that describe it.
LEAST_MEMBERS, TRAITS = 10, ["birth_year", "region", "grade"]
DIMENSIONS = {"month": "month", "region": "region_code", "product": "product_code"}

TURNOVER_SQL = r"""
WITH o AS (
  SELECT strftime(o.created_at, '%Y-%m') AS month, a.region_code, o.product_code, o.account_id, o.qty, o.amount
  FROM member_orders o LEFT JOIN accounts a ON a.incr_pk = o.account_id WHERE regexp_matches(o.status, '^(?i:delivered)\z'))
SELECT grouping(month) = 0 AS by_month, grouping(region_code) = 0 AS by_region, grouping(product_code) = 0 AS by_product,
       month, region_code, product_code, count(*) AS n_orders, count(DISTINCT account_id) AS n_members,
       coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
FROM o GROUP BY CUBE (month, region_code, product_code)
"""


def turnover_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, buying members and turnover by month, region and product, with every subtotal.

    ``by_month``, ``by_region`` and ``by_product`` tell a subtotal from an
    unknown value. There is a grand total even if no order counts.
    """
    orders = read_table(spark, root, "member_orders").where(F.col("status").rlike(DELIVERED))
    month = F.substring(F.col("created_at").cast("string"), 1, 7)
    # one row per account, month and product before the join, as some accounts order very often
    orders = orders.groupBy(month.alias("month"), "product_code", "account_id").agg(
        F.count("*").alias("orders"), F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
    regions = read_table(spark, root, "accounts").select(F.col("incr_pk").alias("account_id"), "region_code")
    known = orders.join(regions, "account_id", "left")
    by = [(F.grouping(column) == 0).alias(f"by_{name}") for name, column in DIMENSIONS.items()]
    sums = known.cube(*DIMENSIONS.values()).agg(
        *by, F.sum("orders").alias("n_orders"), F.count_distinct("account_id").alias("n_members"),
        F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
    # a cube over no rows has no total
    nothing = spark.range(1).select(*(F.lit(False).alias(f"by_{name}") for name in DIMENSIONS),
                                    *(F.lit(0).cast("bigint").alias(c) for c in ("n_orders", "n_members", "qty", "amount")))
    keys = [*(f"by_{name}" for name in DIMENSIONS), *DIMENSIONS.values()]
    return sums.unionByName(nothing, allowMissingColumns=True).groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("n_orders", "n_members")), F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"))


def anonymous_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Members and VIPs by ranges of birth year, region and grade, in the finest groups of at least ten accounts.

    An unknown birth year counts as 0, an unknown region or grade as -1.
    """
    accounts = read_table(spark, root, "accounts").select(
        F.coalesce(F.year("birth_date"), F.lit(0)).alias("birth_year"),
        *(F.coalesce(F.col(c).cast("int"), F.lit(-1)).alias(name) for c, name in (("region_code", "region"), ("grade", "grade"))),
        F.coalesce(F.col("is_vip"), F.lit(False)).cast("int").alias("vip"))
    run = new_run_dir(spark, "anonymous_statistics")
    cells = accounts.groupBy(*TRAITS).agg(F.count("*").alias("members"), F.sum("vip").alias("vips"))
    groups = finest_groups(materialize(cells, f"{run}/cells"), TRAITS, "members", LEAST_MEMBERS, run)
    ranges = [end(c).alias(f"{c}_{name}") for c in TRAITS for end, name in ((F.min, "from"), (F.max, "to"))]
    return groups.groupBy("group").agg(*ranges, F.sum("members").alias("n_members"),
                                       F.sum("vips").alias("vip_members")).drop("group")
