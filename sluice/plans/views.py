"""Named views over the control table: one snapshot or increment view per source.

The watermark table is a control table with one row per registered source
table, so it is read on the driver; the per-table statistics are unioned
into one frame and computed in a single job.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.plans.watermarks import Bounds

SNAPSHOT_SCHEMA = "db_name string, tbl_name string, known boolean, n_rows bigint, min_key bigint, max_key bigint"
INCREMENT_SCHEMA = SNAPSHOT_SCHEMA + ", upper_bound bigint"


def view_names(kind: str, tables: list[tuple[str, str]]) -> dict[tuple[str, str], str]:
    """``<kind>_<db>_<table>`` for every (db, table), other characters than letters and digits as underscores.

    Tables that would share a name, which Spark reads without regard to case,
    get a checksum of their own behind it.
    """
    plain = {own: re.sub(r"[^A-Za-z0-9_]", "_", "_".join([kind, *own])) for own in tables}
    uses = Counter(name.lower() for name in plain.values())
    mark = lambda own: hashlib.sha256("\0".join(own).encode()).hexdigest()[:12]
    return {own: name if uses[name.lower()] == 1 else f"{name}_{mark(own)}" for own, name in plain.items()}


def _stats(df: DataFrame, key: str, db: str, table: str, extra: list | None = None) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(key).cast("bigint").alias("min_key"),
        F.max(key).cast("bigint").alias("max_key"),
    ).select(
        F.lit(db).alias("db_name"), F.lit(table).alias("tbl_name"), F.lit(True).alias("known"),
        "n_rows", "min_key", "max_key", *(extra or []),
    )


def snapshot_views(spark: SparkSession, marks: DataFrame, known: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Register ``snapshot_<db>_<table>`` for every watermark row of a known table.

    Each view holds the table's rows within the stored bounds (a NULL bound
    leaves that side open). Unknown tables are reported with ``known`` false.
    """
    parts = []
    unknown = []
    rows = marks.select("db_name", "tbl_name", "min_incr_pk", "max_incr_pk").collect()
    names = view_names("snapshot", [(row[0], row[1]) for row in rows])
    for db, table, lo, hi in rows:
        if table not in known:
            unknown.append((db, table, False, None, None, None))
            continue
        df, key = known[table]
        snap = df.where(Bounds(lo, hi).condition(F.col(key)))
        snap.createOrReplaceTempView(names[db, table])
        parts.append(_stats(snap, key, db, table))
    parts.append(spark.createDataFrame(unknown, SNAPSHOT_SCHEMA))
    return reduce(DataFrame.unionByName, parts)


def incremental_views(spark: SparkSession, marks: DataFrame, known: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Register ``increment_<db>_<table>`` with rows past the stored maximum.

    ``upper_bound`` is the table's largest key when read; it is returned so a
    later step can commit it once the increment has been loaded.
    """
    uppers: dict[str, int | None] = {}
    parts = []
    unknown = []
    rows = marks.select("db_name", "tbl_name", "min_incr_pk", "max_incr_pk").collect()
    names = view_names("increment", [(row[0], row[1]) for row in rows])
    for db, table, _lo, hi in rows:
        if table not in known:
            unknown.append((db, table, False, None, None, None, None))
            continue
        df, key = known[table]
        if table not in uppers:
            uppers[table] = df.agg(F.max(key)).collect()[0][0]
        upper = uppers[table]
        lo = None if hi is None else hi + 1
        inc = df.limit(0) if upper is None else df.where(Bounds(lo, upper).condition(F.col(key)))
        inc.createOrReplaceTempView(names[db, table])
        parts.append(_stats(inc, key, db, table, [F.lit(upper).cast("bigint").alias("upper_bound")]))
    parts.append(spark.createDataFrame(unknown, INCREMENT_SCHEMA))
    return reduce(DataFrame.unionByName, parts)
