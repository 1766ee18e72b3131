"""Related-row lookups and value joins between the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import joins
from sluice.sources.tables import read_table

CHANGED_FLAG = "U"
COURIER_PREFIX = "crr-"

ORDERS_OF_CHANGED_ACCOUNTS_SQL = """
SELECT * FROM member_orders o
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.data_status = 'U' AND a.incr_pk = o.account_id)
"""

ACCOUNTS_OF_CHANGED_ORDERS_SQL = """
SELECT * FROM accounts a
WHERE EXISTS (SELECT 1 FROM member_orders o WHERE o.data_status = 'U' AND o.account_id = a.incr_pk)
"""

ORDERS_OF_ACTIVE_COURIERS_SQL = """
SELECT * FROM member_orders o
WHERE o.courier_code IN (SELECT 'crr-' || CAST(courier_id AS VARCHAR) FROM couriers WHERE active)
"""

# Orders whose courier code names an active courier only after cleaning.
COURIER_CODE_REPAIR_SQL = """
WITH c AS (SELECT 'crr-' || CAST(courier_id AS VARCHAR) AS code, courier_id FROM couriers WHERE active),
o AS (SELECT incr_pk, courier_code, regexp_extract(lower(trim(courier_code)), '^crr-([0-9]+)$', 1) AS d
      FROM member_orders WHERE courier_code IS NOT NULL),
r AS (SELECT incr_pk, courier_code,
             'crr-' || CASE WHEN ltrim(d, '0') = '' THEN '0' ELSE ltrim(d, '0') END AS repaired
      FROM o WHERE d <> '')
SELECT r.incr_pk, r.courier_code, r.repaired AS repaired_code, c.courier_id
FROM r JOIN c ON c.code = r.repaired WHERE r.courier_code <> r.repaired
"""

UPDATE_REMOVAL_PAIRS_SQL = """
SELECT u.incr_pk AS v FROM account_updates u JOIN account_removals r ON u.incr_pk = r.incr_pk
"""

UPDATE_REMOVAL_COMMON_SQL = """
SELECT incr_pk AS v FROM account_updates INTERSECT SELECT incr_pk FROM account_removals
"""


def changed_rows_with_related(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed by accounts flagged as updated."""
    accounts = read_table(spark, root, "accounts").where(F.col("data_status") == CHANGED_FLAG)
    orders = read_table(spark, root, "member_orders")
    return joins.semi_join(orders, "account_id", accounts, "incr_pk")


def related_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accounts referred to by orders flagged as updated, each once."""
    orders = read_table(spark, root, "member_orders").where(F.col("data_status") == CHANGED_FLAG)
    accounts = read_table(spark, root, "accounts")
    return joins.semi_join(accounts, "incr_pk", orders, "account_id")


def related_rows_prefixed(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose courier code is ``crr-`` followed by an active courier's id.

    Matching is exact: case, padding and zero-padded ids do not match.
    """
    couriers = read_table(spark, root, "couriers").where(F.col("active"))
    keys = couriers.select(F.concat(F.lit(COURIER_PREFIX), F.col("courier_id").cast("string")).alias("code"))
    orders = read_table(spark, root, "member_orders")
    return joins.semi_join(orders, "courier_code", keys, "code")


def repaired_courier_code(code):
    """Courier code with padding spaces, upper case and zero padding of the id removed.

    NULL unless the cleaned text is ``crr-`` followed by digits.
    """
    digits = F.regexp_extract(F.lower(F.trim(code)), r"^crr-([0-9]+)$", 1)
    unpadded = F.regexp_replace(digits, r"^0+", "")
    return F.when(digits != "", F.concat(F.lit(COURIER_PREFIX), F.when(unpadded == "", F.lit("0")).otherwise(unpadded)))


def courier_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose courier code matches an active courier only once cleaned.

    Lists each such order with its stored code, the repaired code and the
    courier it names, so the codes can be fixed at the source before the
    exact prefixed lookup runs.
    """
    couriers = read_table(spark, root, "couriers").where(F.col("active")).select(
        F.concat(F.lit(COURIER_PREFIX), F.col("courier_id").cast("string")).alias("repaired_code"), "courier_id"
    )
    orders = read_table(spark, root, "member_orders").where(F.col("courier_code").isNotNull())
    repaired = orders.select("incr_pk", "courier_code", repaired_courier_code(F.col("courier_code")).alias("repaired_code"))
    changed = repaired.where(F.col("repaired_code").isNotNull() & (F.col("repaired_code") != F.col("courier_code")))
    return changed.join(couriers, "repaired_code").select("incr_pk", "courier_code", "repaired_code", "courier_id")


def common_values(spark: SparkSession, root: str) -> DataFrame:
    """Every pairing of equal account keys between change rows and removal requests."""
    updates = read_table(spark, root, "account_updates")
    removals = read_table(spark, root, "account_removals")
    return joins.equi_join_values(updates, "incr_pk", removals, "incr_pk", out="v")


def intersect(spark: SparkSession, root: str) -> DataFrame:
    """Distinct account keys that have both change rows and removal requests."""
    updates = read_table(spark, root, "account_updates")
    removals = read_table(spark, root, "account_removals")
    return joins.intersect_values(updates, "incr_pk", removals, "incr_pk", out="v")
