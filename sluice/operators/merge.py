"""Keyed merges of change rows into targets, as DataFrame transformations.

Each function returns the target's new content (and, where useful, a side
output) without writing anything; ``Warehouse.replace`` persists it. All
of them reduce the change rows to one row per key with partial
aggregation first, so a key that changes very often is collapsed before
the shuffle and the join with the target is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def last_per_key(rows: DataFrame, key: str, order: list[str], cols: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` values for each key (exact copies collapse)."""
    cols = cols or [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("__r")
    )
    return picked.select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def first_per_key(rows: DataFrame, key: str, order: list[str], cols: list[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` values for each key."""
    cols = cols or [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("__r")
    )
    return picked.select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def _typed(target: DataFrame, cols: list[str]) -> list[Column]:
    types = dict(target.dtypes)
    return [F.col(c).cast(types[c]).alias(c) for c in cols]


def _one_per_key(changes: DataFrame, key: str, needed: bool) -> DataFrame:
    """The changes as they are; an error if two rows share a key or, where keys are ``needed``, one has none."""
    cols = [c for c in changes.columns if c != key]
    rows = changes.select(key, F.struct(F.lit(True).alias("__hit"), *cols).alias("__row")).groupBy(key).agg(
        F.any_value("__row").alias("__row"), F.count(F.lit(1)).alias("__rows"))
    refused = F.raise_error(F.lit(f"changes hold a row without {key} or several rows for one")).cast("boolean")
    held = F.col(key).isNotNull() if needed else F.lit(True)
    hit = F.when(held & (F.col("__rows") == 1), F.col("__row.__hit")).otherwise(refused)
    return rows.where(hit).select(key, *(F.col(f"__row.{c}").alias(c) for c in cols))


def upsert(target: DataFrame, changes: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Insert new keys whole and replace only ``update_cols`` of existing keys.

    ``changes`` holds one row per key; a repeated or missing key is an error. A NULL in an update column
    overwrites; a match marker, not ``coalesce``, decides which side wins.
    Target columns missing from ``changes`` are NULL for new keys.
    """
    new = changes.select(key, F.struct(*_typed(target, update_cols)).alias("__new")).groupBy(key).agg(
        F.any_value("__new").alias("__new"), F.count(F.lit(1)).alias("__rows"))
    refused = F.raise_error(F.lit(f"changes hold a row without {key} or several rows for one")).cast("boolean")
    hit = F.when(F.col(key).isNotNull() & (F.col("__rows") == 1), True).otherwise(refused)
    src = new.select(key, "__new.*", hit.alias("__hit")).alias("s")
    joined = target.alias("t").join(src, on=key, how="full")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in update_cols:
            out.append(F.when(F.col("s.__hit"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def replace_rows(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Whole-row upsert: rows of ``changes`` replace target rows with the same key."""
    incoming = changes.select(*_typed(target, target.columns))
    return target.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Add candidates whose key is not in the target; return (target, rejected).

    ``candidates`` holds one row per key, a repeated or missing key is an
    error; target columns it lacks are NULL.
    """
    candidates = _one_per_key(candidates, key, needed=True)
    fresh = candidates.join(target.select(key), key, "left_anti")
    rejected = candidates.join(target.select(key), key, "left_semi")
    types = dict(target.dtypes)
    filled = fresh.select(*[
        (F.col(c) if c in fresh.columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns
    ])
    return target.unionByName(filled), rejected


def update_by_key(target: DataFrame, changes: DataFrame, key: str, payload: list[str]) -> tuple[DataFrame, DataFrame]:
    """Replace ``payload`` of matching target rows; return (target, unmatched keys).

    Never inserts. ``changes`` holds one row per key, a repeated key is an
    error; a missing one matches nothing. NULLs overwrite.
    """
    changes = _one_per_key(changes, key, needed=False)
    src = changes.select(key, *_typed(target, payload), F.lit(True).alias("__hit")).alias("s")
    joined = target.alias("t").join(src, on=key, how="left")
    out = [
        F.col(key) if c == key
        else (F.when(F.col("s.__hit"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) if c in payload
              else F.col(f"t.{c}").alias(c))
        for c in target.columns
    ]
    misses = changes.select(key).join(target.select(key), key, "left_anti")
    return joined.select(*out), misses


def delete_by_key(target: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Remove target rows whose key is listed; return (target, listed keys that matched nothing)."""
    listed = keys.select(key).where(F.col(key).isNotNull()).distinct()
    remaining = target.join(listed, key, "left_anti")
    misses = listed.join(target.select(key), key, "left_anti")
    return remaining, misses


def delete_where(target: DataFrame, condition: Column | str) -> DataFrame:
    """Drop rows where ``condition`` is true; rows where it is NULL stay."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return target.where(~F.coalesce(cond, F.lit(False)))


def schema_report(target_cols: list[str], source_cols: list[str]):
    """Position-by-position comparison of two column lists (case-sensitive names)."""
    rows = []
    for i in range(max(len(target_cols), len(source_cols))):
        t = target_cols[i] if i < len(target_cols) else None
        s = source_cols[i] if i < len(source_cols) else None
        rows.append((i + 1, t, s, t is not None and s is not None and t == s))
    return rows


def latest_events(changes: DataFrame, removals: DataFrame, key: str, cols: list[str], order: list[str],
                  removed_at: str) -> DataFrame:
    """What a log of changes and removals leaves to do: one row per key.

    Events apply in time order, the first of ``order`` being a change's time;
    at equal times a removal comes last. ``removed`` tells whether the key was
    removed at some time, and ``changed`` holds ``cols`` of the last change
    after the last removal, or null. Repeated events don't matter.
    """
    ends = removals.groupBy(key).agg(F.max(removed_at).alias("__gone"))
    # the last change of all is after the last removal, or no change is
    last = changes.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("changed"),
                                    F.max(order[0]).alias("__changed_at"))
    both = last.join(ends, key, "full")
    alive = F.col("__gone").isNull() | (F.col("__changed_at") > F.col("__gone"))
    return both.select(key, F.col("__gone").isNotNull().alias("removed"), F.when(alive, F.col("changed")).alias("changed"))


def replay_events(target: DataFrame, events: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The target after the events of ``latest_events``.

    A removed row goes. A change replaces ``cols``, nulls included, or inserts
    a row whose other columns are null, also where the row was removed before.
    """
    types = dict(target.dtypes)
    joined = target.withColumn("__held", F.lit(True)).join(events, key, "full")
    stays = F.coalesce("__held", F.lit(False)) & ~F.coalesce("removed", F.lit(False))
    changed = F.col("changed").isNotNull()
    out = [F.col(c) if c == key
           else F.when(changed, F.col(f"changed.{c}").cast(types[c])).otherwise(F.col(c)).alias(c) if c in cols
           else F.when(stays, F.col(c)).alias(c) for c in target.columns]
    return joined.where(stays | changed).select(*out)
