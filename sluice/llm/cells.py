"""Comparing all rows of a group in sets of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_into_cells(rows: DataFrame, keys: list[str], spread_by: str, cell_rows: int) -> DataFrame:
    """Split groups of many rows into cells such that any two rows of a group still meet.

    Each group of ``keys`` is cut into parts by a hash of ``spread_by``, and a
    cell (``one``, ``two``) holds two parts, or one when both numbers are the
    same. Rows of different parts meet in exactly one cell; rows of one part
    should be compared in the cell that holds it alone. Adds the columns
    ``part``, ``one`` and ``two``; a small group has the single cell (0, 0).
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / (cell_rows // 2)).alias("parts"))
    sizes = sizes.withColumn("parts", F.when(F.col("parts") <= 2, F.lit(1)).otherwise(F.col("parts")))
    dealt = rows.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64(spread_by), F.col("parts")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    return dealt.select(*rows.columns, "part", F.least("part", "other").alias("one"),
                        F.greatest("part", "other").alias("two"))
