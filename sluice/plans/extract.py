"""Incremental extraction: read within or past stored key bounds, load, then commit.

The order of steps is what makes the pipelines safe to rerun:

1. read the control row and fix the upper bound once, as a literal;
2. read the source lazily with the bounds pushed to the scan;
3. write the targets (idempotent: whole-table overwrite or keyed upsert);
4. only after every write succeeded, commit the bound that was read.

A failure before step 4 leaves the control data untouched, so the next run
reads the same range again and the idempotent writes absorb the repeat.
Rows that arrive after the bound was fixed belong to the next run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import joins, merge
from sluice.plans.warehouse import Warehouse
from sluice.plans.watermarks import (
    CURSOR_SCHEMA,
    WATERMARK_SCHEMA,
    Bounds,
    control_row,
    current_cursor,
    cursor_entries,
    key_range,
    upsert_marks,
)

MARKS = "pk_marks"
CURSOR_LOG = "cursor_log"


class CommitSkipped(RuntimeError):
    """Raised on purpose between the writes and the commit (failure drills)."""


@dataclass(frozen=True)
class Source:
    """A source table: its database, table name, frame and key column."""

    db: str
    table: str
    df: DataFrame
    key: str


def ensure_control_tables(wh: Warehouse) -> None:
    """Create empty watermark and cursor-log tables when the warehouse has none.

    An empty watermark table means nothing has been read yet, so the first
    run reads everything.
    """
    for name, ddl in ((MARKS, WATERMARK_SCHEMA), (CURSOR_LOG, CURSOR_SCHEMA)):
        if not wh.exists(name):
            wh.create_if_missing(name, wh.spark.createDataFrame([], ddl).schema)


def _marks_row(spark: SparkSession, db: str, table: str, lo, hi) -> DataFrame:
    return spark.createDataFrame([(db, table, lo, hi)], WATERMARK_SCHEMA)


def full_extract(wh: Warehouse, src: Source, target: str) -> DataFrame:
    """Load the source rows within the stored bounds into ``target``, then record
    the written target's key bounds in the watermark table."""
    ensure_control_tables(wh)
    bounds = control_row(wh.read(MARKS), src.db, src.table)
    rows = src.df.where(bounds.condition(F.col(src.key)))
    return write_and_mark(wh, rows, target, src.db, src.table, src.key)


def write_and_mark(wh: Warehouse, rows: DataFrame, target: str, db: str, table: str, key: str,
                   mode: str = "overwrite") -> DataFrame:
    """Write ``rows`` to ``target``, then record the written target's key bounds.

    The bounds are measured on the target after the write succeeded, so a
    failed write never moves the watermark of ``db.table``.
    """
    ensure_control_tables(wh)
    wh.write(rows, target, mode)
    lo, hi = key_range(wh.read(target), key)
    new = _marks_row(wh.spark, db, table, lo, hi)
    wh.replace(MARKS, lambda marks: upsert_marks(marks, new))
    return wh.read(target)


def _upsert_into(wh: Warehouse, name: str, rows: DataFrame, key: str) -> None:
    """Whole-row upsert by key; range-partitioned targets rewrite only touched ranges."""
    if wh.range_width(name) is not None:
        wh.merge_ranged(name, rows, key, lambda cur, new: merge.replace_rows(cur, new, key))
    else:
        wh.replace(name, lambda t: merge.replace_rows(t, rows, key))


def incremental_extract(
    wh: Warehouse,
    src: Source,
    related: Source,
    related_fk: str,
    target: str,
    related_target: str,
    fail_before_commit: bool = False,
) -> DataFrame:
    """Read rows added since the watermark with their related rows, upsert both,
    then advance the watermark to the bound that was read.

    No control row (or a NULL maximum) means no lower bound. The upper bound
    is the largest key when the run starts; ``hi < lo`` reads nothing.
    """
    ensure_control_tables(wh)
    stored = control_row(wh.read(MARKS), src.db, src.table)
    lo = None if stored.hi is None else stored.hi + 1
    _, hi = key_range(src.df, src.key)
    window = Bounds(lo, hi)
    if hi is None:
        new_rows = src.df.limit(0)
    else:
        new_rows = src.df.where(window.condition(F.col(src.key)))
    related_rows = joins.semi_join(related.df, related_fk, new_rows, src.key)
    _upsert_into(wh, target, new_rows, src.key)
    _upsert_into(wh, related_target, related_rows, related.key)
    if fail_before_commit:
        raise CommitSkipped("stopped after the writes, before the watermark commit")
    if hi is not None and (lo is None or hi >= lo):
        keep_lo = stored.lo
        if keep_lo is None:
            keep_lo, _ = key_range(wh.read(target), src.key)
        new = _marks_row(wh.spark, src.db, src.table, keep_lo, hi)
        wh.replace(MARKS, lambda marks: upsert_marks(marks, new))
    if hi is None:
        return wh.read_plain(target).limit(0)
    return wh.read_key_window(target, src.key, lo, hi)


def cursor_log_extract(wh: Warehouse, src: Source, target: str, now: dt.datetime | None = None) -> DataFrame:
    """Read from the newest logged cursor to the current largest key, write the
    rows, then append the next cursor (``hi + 1``) to the log."""
    ensure_control_tables(wh)
    cursor = current_cursor(wh.read(CURSOR_LOG), src.db, src.table)
    _, hi = key_range(src.df, src.key)
    window = Bounds(cursor, hi)
    rows = src.df.limit(0) if hi is None else src.df.where(window.condition(F.col(src.key)))
    wh.write(rows, target, "overwrite")
    if hi is not None:
        entry = cursor_entries(wh.spark, [(src.db, src.table, hi + 1)], now or dt.datetime.now())
        wh.write(entry, CURSOR_LOG, "append")
    return wh.read(target)


def capture_watermarks(wh: Warehouse, sources: list[Source]) -> DataFrame:
    """Upsert each source's current smallest and largest key into the watermark
    table, keyed on (database, table). Empty tables get NULL bounds."""
    ensure_control_tables(wh)
    bounds = None
    for s in sources:
        one = s.df.agg(
            F.min(s.key).cast("bigint").alias("min_incr_pk"), F.max(s.key).cast("bigint").alias("max_incr_pk")
        ).select(F.lit(s.db).alias("db_name"), F.lit(s.table).alias("tbl_name"), "min_incr_pk", "max_incr_pk")
        bounds = one if bounds is None else bounds.unionByName(one)
    fixed = wh.spark.createDataFrame(bounds.collect(), WATERMARK_SCHEMA)
    return wh.replace(MARKS, lambda marks: upsert_marks(marks, fixed))


def append_cursors(wh: Warehouse, sources: list[Source], now: dt.datetime | None = None) -> DataFrame:
    """Append ``max key + 1`` with the run time for each source; return the new rows."""
    ensure_control_tables(wh)
    when = now or dt.datetime.now()
    tops = []
    for s in sources:
        _, hi = key_range(s.df, s.key)
        if hi is not None:
            tops.append((s.db, s.table, hi + 1))
    entries = cursor_entries(wh.spark, tops, when)
    wh.write(entries, CURSOR_LOG, "append")
    return entries


def late_committed(src: Source, marks: DataFrame, time_col: str) -> DataFrame:
    """Rows a key cursor skipped: key at or below the stored maximum, created after it.

    The stored maximum's own row (or the greatest key below it) gives the
    time of the last load; rows with a smaller key but a later ``time_col``
    committed after that load, so no increment by key will ever read them.
    Adds ``watermark_key`` and ``watermark_time``.
    """
    bounds = control_row(marks, src.db, src.table)
    empty = src.df.limit(0).select(
        *src.df.columns, F.lit(None).cast("bigint").alias("watermark_key"),
        F.lit(None).cast(dict(src.df.dtypes)[time_col]).alias("watermark_time"),
    )
    if bounds.hi is None:
        return empty
    anchor = (src.df.where(F.col(src.key) <= F.lit(bounds.hi))
              .select(src.key, time_col).orderBy(F.col(src.key).desc()).limit(1).collect())
    if not anchor or anchor[0][1] is None:
        return empty
    key, when = anchor[0][0], anchor[0][1]
    # exact text of the time, so no session or machine time zone shifts it
    stamp = F.lit(when.isoformat(sep=" ")).cast(dict(src.df.dtypes)[time_col])
    late = src.df.where((F.col(src.key) <= F.lit(bounds.hi)) & (F.col(time_col) > stamp))
    return late.select("*", F.lit(key).cast("bigint").alias("watermark_key"), stamp.alias("watermark_time"))


def snapshot_deletes(loaded: DataFrame, key: str, removals: DataFrame, time_col: str) -> DataFrame:
    """Keys of the loaded rows that a removal log says are gone.

    A key cursor never notices a deletion in the source, so these keys must
    be deleted from the target explicitly. Returns ``key`` and the first removal time. The log
    is reduced to one row per key before the join, so a key removed many
    times costs one row.
    """
    first = removals.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(time_col).alias(time_col))
    return loaded.select(key).join(first, key, "inner")
