"""Key-based joins: semi-joins for related rows, equi-join pairs, intersection.

Semi-joins never multiply rows, NULL keys never match and an empty key set
gives no rows. The equi-join of two value columns counts each side first
and then expands the product in bounded chunks spread over tasks, so a
value seen millions of times on both sides never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Rows produced by one task for one value of an equi-join, at most.
PAIR_CHUNK = 1_000_000


def semi_join(rows: DataFrame, row_key: Column | str, keys: DataFrame, key: Column | str) -> DataFrame:
    """Rows of ``rows`` whose key occurs among ``keys`` (each row at most once)."""
    row_key = F.col(row_key) if isinstance(row_key, str) else row_key
    key = F.col(key) if isinstance(key, str) else key
    # distinct first: partial aggregation sends a hot key across the shuffle once per task
    probe = keys.select(key.alias("__semi_key")).where(F.col("__semi_key").isNotNull()).distinct()
    return rows.join(probe, row_key == F.col("__semi_key"), "left_semi")


def equi_join_values(a: DataFrame, col_a: str, b: DataFrame, col_b: str, out: str = "v",
                     chunk: int = PAIR_CHUNK) -> DataFrame:
    """One row per pair of equal values: ``m`` and ``n`` occurrences give ``m * n`` rows.

    Both sides are reduced to ``(value, count)`` with partial aggregation and
    joined one-to-one; each value's product is then cut into chunks of at
    most ``chunk`` rows. Chunks of large products are redistributed round
    over tasks before they are expanded.
    """
    ca = a.where(F.col(col_a).isNotNull()).groupBy(F.col(col_a).alias(out)).agg(F.count(F.lit(1)).alias("m"))
    cb = b.where(F.col(col_b).isNotNull()).groupBy(F.col(col_b).alias(out)).agg(F.count(F.lit(1)).alias("n"))
    pairs = ca.join(cb, out).select(out, (F.col("m") * F.col("n")).alias("total"))
    small = pairs.where(F.col("total") <= chunk).select(out, F.col("total").alias("size"))
    big = pairs.where(F.col("total") > chunk)
    n_chunks = F.ceil(F.col("total") / F.lit(chunk)).cast("bigint")
    chunks = big.select(out, "total", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("c"))
    # hash on (value, chunk number): deterministic, and spreads one value's chunks
    parts = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(parts, out, "c").select(
        out, F.least(F.lit(chunk).cast("bigint"), F.col("total") - F.col("c") * F.lit(chunk)).alias("size")
    )
    sized = small.unionByName(chunks)
    return sized.select(out, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("size"))).alias("__i")).select(out)


def intersect_values(a: DataFrame, col_a: str, b: DataFrame, col_b: str, out: str = "v") -> DataFrame:
    """Distinct values present in both columns.

    NULL is not a value here, as in the equi-join: the result is exactly the
    distinct values of ``equi_join_values``.
    """
    left = a.select(F.col(col_a).alias(out)).where(F.col(out).isNotNull())
    right = b.select(F.col(col_b).alias(out)).where(F.col(out).isNotNull())
    return left.intersect(right)
