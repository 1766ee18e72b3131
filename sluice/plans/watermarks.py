"""Key watermarks and the cursor log: how far each source table has been read.

The watermark table holds one row per ``(db_name, tbl_name)`` with the
inclusive key bounds already loaded; a reader continues at ``max + 1``.
The cursor log is append-only and stores the *next* key to read; the
newest entry of a table (by time, ties by the larger cursor) is current.
Both are tiny control tables, so reading one control row on the driver is
cheap and turns bounds into literals that prune the source scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

WATERMARK_SCHEMA = "db_name string, tbl_name string, min_incr_pk bigint, max_incr_pk bigint"
CURSOR_SCHEMA = "db_name string, tbl_name string, incr_pk bigint, data_createtime string"
CURSOR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


@dataclass(frozen=True)
class Bounds:
    """Inclusive key bounds; ``None`` means unbounded on that side."""

    lo: int | None
    hi: int | None
    found: bool = True

    def condition(self, key):
        cond = F.lit(True)
        if self.lo is not None:
            cond = cond & (key >= F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (key <= F.lit(self.hi))
        return cond


def control_row(marks: DataFrame, db: str, table: str) -> Bounds:
    """Stored bounds of ``db.table``; both names must match exactly."""
    rows = (
        marks.where((F.col("db_name") == db) & (F.col("tbl_name") == table))
        .select("min_incr_pk", "max_incr_pk")
        .limit(1)
        .collect()
    )
    if not rows:
        return Bounds(None, None, found=False)
    return Bounds(rows[0][0], rows[0][1])


def key_range(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    """Current smallest and largest non-null key (one aggregate job)."""
    row = df.agg(F.min(key), F.max(key)).collect()[0]
    return row[0], row[1]


def latest_cursor_entries(log: DataFrame) -> DataFrame:
    """Newest entry of each ``(db_name, tbl_name)`` of the cursor log.

    Newest is the greatest ``data_createtime`` read as a time, ties broken
    by the greater cursor; entries without a valid time are ignored and
    exact copies collapse. ``max`` over a struct is a partial aggregate, so
    a table with a very long history is reduced before the shuffle.
    """
    # wall-clock time: no session time zone may reorder entries
    written = F.col("data_createtime")
    ts = F.when(written.rlike(CURSOR_TIME_PATTERN), written.try_cast("timestamp_ntz"))
    ranked = log.where(ts.isNotNull()).select(
        "db_name", "tbl_name",
        F.struct(ts.alias("ts"), F.col("incr_pk"), F.col("data_createtime")).alias("e"),
    )
    return ranked.groupBy("db_name", "tbl_name").agg(F.max("e").alias("e")).select(
        "db_name", "tbl_name", F.col("e.incr_pk").alias("incr_pk"),
        F.col("e.data_createtime").alias("data_createtime"),
    )


def current_cursor(log: DataFrame, db: str, table: str) -> int | None:
    """The next key to read for ``db.table``, or None without an entry."""
    rows = (
        latest_cursor_entries(log.where((F.col("db_name") == db) & (F.col("tbl_name") == table)))
        .select("incr_pk").collect()
    )
    return rows[0][0] if rows else None


def cursor_entries(spark: SparkSession, tables: list[tuple[str, str, int]], when: dt.datetime) -> DataFrame:
    """Cursor log rows ``(db, table, next_key, time)``; the time is the caller's clock."""
    stamp = when.strftime("%Y-%m-%d %H:%M:%S")
    return spark.createDataFrame([(db, t, k, stamp) for db, t, k in tables], CURSOR_SCHEMA)


def upsert_marks(marks: DataFrame, new_marks: DataFrame) -> DataFrame:
    """Watermark rows after replacing those of ``new_marks`` keyed on (db, table).

    Rows of other tables, including the same table name under another
    database, stay as they are; copies of a row collapse to one.
    """
    keys = ["db_name", "tbl_name"]
    kept = marks.join(new_marks.select(*keys), keys, "left_anti")
    return kept.unionByName(new_marks.select(*marks.columns)).dropDuplicates()
