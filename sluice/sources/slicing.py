"""Key slicing for parallel and bounded reads.

A slice plan splits a key range into parts. For a JDBC source each part
becomes one WHERE predicate and therefore one task; for Parquet the same
plan is a range filter (pushed to the scan) plus a ``slice_no`` column, so
no extra shuffle is introduced.

Step slicing: if ``hi - lo < 2 * step`` there is one closed slice
``[lo, hi]`` numbered 0. Otherwise, with ``n = (hi - lo) div step``, slices
``0..n-1`` cover ``[lo + i*step, lo + (i+1)*step - 1]`` and slice ``n``
covers ``[lo + n*step, hi]``. Every key in range falls in exactly one slice;
NULL keys fall in none; ``hi < lo`` gives no slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class StepPlan:
    lo: int
    hi: int
    step: int

    @property
    def empty(self) -> bool:
        return self.hi < self.lo

    @property
    def last_slice(self) -> int:
        """Number of the last slice (0 when the range is short)."""
        if self.empty or self.hi - self.lo < 2 * self.step:
            return 0
        return (self.hi - self.lo) // self.step

    def bounds(self, i: int) -> tuple[int, int]:
        """Inclusive key bounds of slice ``i``."""
        if self.last_slice == 0:
            return self.lo, self.hi
        start = self.lo + i * self.step
        end = self.hi if i == self.last_slice else start + self.step - 1
        return start, end

    def in_range(self, key: Column) -> Column:
        return key.between(F.lit(self.lo), F.lit(self.hi))

    def slice_no(self, key: Column) -> Column:
        """Slice number of ``key`` (meaningful for keys in range)."""
        if self.last_slice == 0:
            return F.lit(0).cast("bigint")
        wide = lambda value: value.cast("decimal(38,0)")
        raw = F.call_function("div", wide(key) - wide(F.lit(self.lo)), wide(F.lit(self.step))).cast("bigint")
        return F.least(raw, F.lit(self.last_slice).cast("bigint"))

    def slices(self, spark: SparkSession) -> DataFrame:
        """One row per slice: slice_no, lo, hi. Built on the executors."""
        if self.empty:
            return spark.createDataFrame([], "slice_no bigint, lo bigint, hi bigint")
        n = self.last_slice
        ids = spark.range(0, n + 1).withColumnRenamed("id", "slice_no")
        if n == 0:
            return ids.select(
                "slice_no", F.lit(self.lo).cast("bigint").alias("lo"), F.lit(self.hi).cast("bigint").alias("hi")
            )
        start = F.lit(self.lo).cast("bigint") + F.col("slice_no") * F.lit(self.step)
        end = F.when(F.col("slice_no") == n, F.lit(self.hi).cast("bigint")).otherwise(start + F.lit(self.step - 1))
        return ids.select("slice_no", start.cast("bigint").alias("lo"), end.cast("bigint").alias("hi"))

    def predicates(self, column: str, max_parts: int = 10_000) -> list[str]:
        """WHERE fragments for a JDBC read, one per part.

        Sparse keys can make millions of step slices; above ``max_parts``
        neighbouring slices are merged so the task count stays bounded.
        The upper end is written as ``<= hi`` so ``hi + 1`` never overflows.
        """
        if self.empty:
            return [f"{column} >= {self.lo} AND {column} <= {self.hi}"]
        count = self.last_slice + 1
        group = max(1, -(-count // max_parts))
        preds = []
        for first in range(0, count, group):
            last = min(first + group - 1, count - 1)
            lo, _ = self.bounds(first)
            _, hi = self.bounds(last)
            preds.append(f"{column} >= {lo} AND {column} <= {hi}")
        return preds


def count_split(key: Column, row_count: int, parts: int) -> tuple[Column, Column]:
    """Filter and slice number for ``parts`` equal slices from key 0.

    The width is ``row_count div parts + 1``; slice ``i`` covers keys
    ``i*w .. (i+1)*w - 1``. Keys at or above ``parts * w`` are not read.
    """
    width = row_count // parts + 1
    keep = (key >= F.lit(0)) & (key < F.lit(parts * width))
    return keep, F.call_function("div", key, F.lit(width)).cast("bigint")


def count_split_predicates(column: str, row_count: int, parts: int) -> list[str]:
    width = row_count // parts + 1
    return [f"{column} >= {i * width} AND {column} < {(i + 1) * width}" for i in range(parts)]


def cutpoint_slices(key: Column, cuts: list) -> tuple[Column, Column]:
    """Half-open slices ``[c_i, c_(i+1))``; keys at or past the last cut are left out."""
    keep = (key >= F.lit(cuts[0])) & (key < F.lit(cuts[-1]))
    slice_no = None
    for i, upper in enumerate(cuts[1:]):
        cond = key < F.lit(upper)
        slice_no = F.when(cond, F.lit(i)) if slice_no is None else slice_no.when(cond, F.lit(i))
    return keep, slice_no.cast("int")


def cutpoint_predicates(column: str, cuts: list) -> list[str]:
    return [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]


def ntz(text: str) -> Column:
    """A timestamp-without-time-zone literal from ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    return F.lit(text).cast("timestamp_ntz")


def date_slices(ts: Column, dates: list[str]) -> tuple[Column, Column]:
    """Slices between consecutive calendar dates of a timestamp column.

    The bare column is compared with midnight bounds, so the range filter
    reaches the Parquet scan (a ``to_date`` wrapper would not push down).
    """
    bounds = [ntz(d) for d in dates]
    keep = (ts >= bounds[0]) & (ts < bounds[-1])
    slice_no = None
    for i, upper in enumerate(bounds[1:]):
        cond = ts < upper
        slice_no = F.when(cond, F.lit(i)) if slice_no is None else slice_no.when(cond, F.lit(i))
    return keep, slice_no.cast("int")


def date_predicates(column: str, dates: list[str]) -> list[str]:
    return [f"{column} >= '{a} 00:00:00' AND {column} < '{b} 00:00:00'" for a, b in zip(dates, dates[1:])]


def stride_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """Stride predicates as Spark's JDBC reader builds them.

    The bounds only shape the strides: the first part also takes keys below
    the first stride and NULL keys, the last part everything above, so the
    union of the parts is the whole table.
    """
    if parts <= 1 or upper - lower < parts:
        parts = max(1, min(parts, upper - lower)) if upper > lower else 1
    if parts == 1:
        return ["1 = 1"]
    stride = upper // parts - lower // parts
    preds = []
    current = lower
    for i in range(parts):
        lo_clause = f"{column} >= {current}" if i != 0 else None
        current += stride
        hi_clause = f"{column} < {current}" if i != parts - 1 else None
        if lo_clause is None:
            preds.append(f"{hi_clause} OR {column} IS NULL")
        elif hi_clause is None:
            preds.append(lo_clause)
        else:
            preds.append(f"{lo_clause} AND {hi_clause}")
    return preds


def balanced_cuts(rows: DataFrame, column: str, parts: int) -> list[int]:
    """``parts - 1`` rising keys that cut a table into parts of nearly equal row count.

    Tasks summarise their keys and the summaries are merged, so nothing is
    sorted or shuffled. A part is off by at most a hundredth of its fair size,
    for keys that occur once. Cuts are found as 64-bit floats, so keys beyond
    2**53 are told apart only to that precision. An empty table is cut at 1, 2
    and so on.
    """
    places = [i / parts for i in range(1, parts)]
    # two cuts, each off by a share of 1 / accuracy of all rows, bound a part
    found = rows.agg(F.percentile_approx(column, places, 400 * parts)).first()[0]
    return found or list(range(1, parts))


def half_open_predicates(column: str, cuts: list[int]) -> list[str]:
    """Conditions that every key, also one below or above all cuts, satisfies exactly one of.

    They serve as ``predicates`` of a parallel database read.
    """
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]}", *between, f"{column} >= {cuts[-1]}"]
