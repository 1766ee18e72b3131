"""Looking back along each key's rows in time order, however many rows a key has.

A window partitioned by the key would put all rows of a busy key into one
task. Here rows are sorted by key and time over all tasks, so that a busy key
spans several of them, its *slices*. A window looks back within a slice. Only
the first key of a slice can have begun in an earlier one, so what it left
there is a table of at most one row per slice, which goes to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.plans.workspace import materialize

#: Low bits of ``monotonically_increasing_id`` that count rows within a partition.
_ROW_BITS = 33


def in_slices(rows: DataFrame, key: str, order: list[Column | str], folder: str) -> DataFrame:
    """Sort rows by ``key`` and ``order`` over many tasks, ready for ``last_before``.

    ``folder`` is a fresh shared folder; the sorted rows are written there, which fixes the slices.
    Adds the columns ``__at``, rising in that order, and ``__slice``.
    """
    placed = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    placed = materialize(placed.withColumn("__at", F.monotonically_increasing_id()), folder)
    return placed.withColumn("__slice", F.shiftright("__at", _ROW_BITS))


def last_before(placed: DataFrame, key: str, value: Column, name: str, with_own: bool = False) -> DataFrame:
    """Add ``name``: the last ``value`` that isn't null among the rows before each row of the same key.

    ``with_own`` counts the row itself too. ``placed`` comes from
    ``in_slices``. Rows with a null key have no predecessors. A struct counts
    as a value even if its fields are null.
    """
    held = placed.withColumn("__value", F.when(F.col(key).isNotNull(), value))
    ends = held.where("__value IS NOT NULL").groupBy(key, "__slice").agg(F.max_by("__value", "__at").alias("__end"))
    # every slice of a key, also one that leaves nothing, can need what came before
    slices = placed.where(F.col(key).isNotNull()).groupBy("__slice").agg(F.min_by(key, "__at").alias(key))
    slices = slices.join(ends, [key, "__slice"], "full")
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("__carried", F.last("__end", ignorenulls=True).over(earlier))
    carried = carried.where("__carried IS NOT NULL").select(key, "__slice", "__carried")
    upto = Window.currentRow if with_own else -1
    within = Window.partitionBy("__slice", key).orderBy("__at").rowsBetween(Window.unboundedPreceding, upto)
    found = held.withColumn("__last", F.last("__value", ignorenulls=True).over(within))
    found = found.join(F.broadcast(carried), [key, "__slice"], "left")
    return found.select(*placed.columns, F.coalesce("__last", "__carried").alias(name))


def numbered(placed: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the place of each row among those of its key, counted from 0.

    ``placed`` comes from ``in_slices``; ``key`` may be a struct, but not null.
    """
    # only the first key of a slice can have rows in earlier ones
    opening = placed.groupBy("__slice").agg(F.min_by(key, "__at").alias(key))
    counts = placed.join(F.broadcast(opening.select(key).distinct()), key, "left_semi").groupBy(key, "__slice").count()
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.withColumn("__before", F.sum("count").over(earlier)).where("__before > 0").drop("count")
    within = Window.partitionBy("__slice", key).orderBy("__at")
    found = placed.withColumn("__own", F.row_number().over(within) - 1)
    found = found.join(F.broadcast(carried), [key, "__slice"], "left")
    return found.select(*placed.columns, (F.col("__own") + F.coalesce("__before", F.lit(0))).alias(name))
