"""Comparing a table with a copy of it, row by row and column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Keys at which two tables with the same columns differ.

    ``kind`` is ``missing`` (only in the source), ``extra`` (only in the copy)
    or ``changed``; ``changed_columns`` then names the columns that differ, in
    the order of the source. Null equals only null, NaN equals NaN, and text
    compares exactly. A key occurs once in each table; rows without one are
    missing or extra.
    """
    if set(source.columns) != set(copy.columns):
        raise ValueError(f"only one table has the columns {sorted(set(source.columns) ^ set(copy.columns))}")
    values = [c for c in source.columns if c != key]
    sides = [table.select(key, F.struct(F.lit(True), *values).alias(name)) for table, name in ((source, "s"), (copy, "c"))]
    both = sides[0].join(sides[1], key, "full")
    differ = [F.when(~F.col(f"s.`{c}`").eqNullSafe(F.col(f"c.`{c}`")), F.lit(c)) for c in values]
    none = F.array().cast("array<string>")
    matched = F.col("s").isNotNull() & F.col("c").isNotNull()
    changed = F.when(matched, F.array_compact(F.array(*differ))).otherwise(none) if differ else none
    kind = F.when(F.col("c").isNull(), "missing").when(F.col("s").isNull(), "extra").otherwise("changed")
    found = both.select(key, kind.alias("kind"), changed.alias("changed_columns"))
    return found.where((F.col("kind") != "changed") | (F.size("changed_columns") > 0))
