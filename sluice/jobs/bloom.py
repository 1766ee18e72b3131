"""Bloom-filter jobs over account holder names and courier names.

Keys are ``(first_name, last_name)`` pairs of accounts with both fields
present; couriers' names are split at the first space into the same two
fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import bloom
from sluice.sources.tables import read_table

ERROR_RATE = 0.01
NAME_FIELDS = ["first_name", "last_name"]

# Couriers whose split name equals an account holder's name exactly.
NAME_MATCH_SQL = """
WITH c AS (
  SELECT courier_id,
    CASE WHEN strpos(courier_name, ' ') > 0 THEN substr(courier_name, 1, strpos(courier_name, ' ') - 1)
         ELSE courier_name END AS first_name,
    CASE WHEN strpos(courier_name, ' ') > 0 THEN substr(courier_name, strpos(courier_name, ' ') + 1) END AS last_name
  FROM couriers)
SELECT * FROM c WHERE EXISTS (
  SELECT 1 FROM accounts a WHERE a.first_name = c.first_name AND a.last_name = c.last_name)
"""


def _account_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts").select(*NAME_FIELDS).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    )


def _courier_names(spark: SparkSession, root: str) -> DataFrame:
    """Couriers with their name split at the first space (no space: no last name)."""
    parts = F.split(F.col("courier_name"), " ", 2)
    return read_table(spark, root, "couriers").select(
        "courier_id", F.get(parts, 0).alias("first_name"), F.get(parts, 1).alias("last_name")
    )


def _name_filter(spark: SparkSession, root: str) -> tuple[DataFrame, bloom.BloomSpec]:
    names = _account_names(spark, root)
    n = names.distinct().count()
    spec = bloom.BloomSpec.sized(n, ERROR_RATE)
    return bloom.build(names, NAME_FIELDS, spec), spec


def bloom_build(spark: SparkSession, root: str) -> DataFrame:
    """The filter over account holder names, sized for their distinct count at 1%."""
    filt, _ = _name_filter(spark, root)
    return filt


def bloom_probe(spark: SparkSession, root: str) -> DataFrame:
    """Every courier tested against the account-name filter."""
    filt, spec = _name_filter(spark, root)
    return bloom.probe(_courier_names(spark, root), NAME_FIELDS, ["courier_id"], filt, spec)


def bloom_filtered_join(spark: SparkSession, root: str) -> DataFrame:
    """Couriers whose name matches an account holder: Bloom pre-filter, then exact check."""
    filt, spec = _name_filter(spark, root)
    couriers = _courier_names(spark, root)
    maybe = bloom.probe(couriers, NAME_FIELDS, ["courier_id"], filt, spec).where("might_contain")
    candidates = couriers.join(maybe.select("courier_id"), "courier_id", "left_semi")
    names = _account_names(spark, root)
    exact = candidates.join(
        names.select(F.col("first_name").alias("__f"), F.col("last_name").alias("__l")),
        (F.col("first_name") == F.col("__f")) & (F.col("last_name") == F.col("__l")),
        "left_semi",
    )
    return exact.select("courier_id", "first_name", "last_name")
