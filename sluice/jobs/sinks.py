"""Keyed writes into target tables: upserts, inserts, updates and deletes.

Each job copies a source table into a fresh target in its own warehouse,
applies the change, and returns the target read back. The change rows come
from ``account_updates`` (applied in ``change_id`` order, exact copies
counting once) or ``account_removals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import merge
from sluice.plans import sinks
from sluice.plans.warehouse import Warehouse
from sluice.plans.watermarks import latest_cursor_entries
from sluice.sources.tables import read_table

KEY = "incr_pk"
UPDATE_COLUMNS = ["login_name", "grade", "points", "is_vip", "balance", "data_status", "update_time"]

_CHANGE_LAST = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incr_pk ORDER BY change_id DESC) AS rn
                         FROM account_updates) WHERE rn = 1)
"""

# Target after merging the last change of each key (only update columns replaced).
UPSERT_SQL = _CHANGE_LAST + """
SELECT coalesce(a.incr_pk, s.incr_pk) AS incr_pk, a.account_no,
  CASE WHEN s.incr_pk IS NULL THEN a.login_name ELSE s.login_name END AS login_name,
  a.first_name, a.last_name,
  CASE WHEN s.incr_pk IS NULL THEN a.grade ELSE s.grade END AS grade,
  a.region_code,
  CASE WHEN s.incr_pk IS NULL THEN a.points ELSE s.points END AS points,
  CASE WHEN s.incr_pk IS NULL THEN a.is_vip ELSE s.is_vip END AS is_vip,
  a.discount_rate,
  CASE WHEN s.incr_pk IS NULL THEN a.balance ELSE s.balance END AS balance,
  a.birth_date, a.create_time,
  CASE WHEN s.incr_pk IS NULL THEN a.update_time ELSE s.update_time END AS update_time,
  CASE WHEN s.incr_pk IS NULL THEN a.data_status ELSE s.data_status END AS data_status
FROM accounts a FULL JOIN s ON a.incr_pk = s.incr_pk
"""

# Target after updating matching keys only.
UPDATE_BY_KEY_SQL = _CHANGE_LAST + """
SELECT a.incr_pk, a.account_no,
  CASE WHEN s.incr_pk IS NULL THEN a.login_name ELSE s.login_name END AS login_name,
  a.first_name, a.last_name,
  CASE WHEN s.incr_pk IS NULL THEN a.grade ELSE s.grade END AS grade,
  a.region_code,
  CASE WHEN s.incr_pk IS NULL THEN a.points ELSE s.points END AS points,
  CASE WHEN s.incr_pk IS NULL THEN a.is_vip ELSE s.is_vip END AS is_vip,
  a.discount_rate,
  CASE WHEN s.incr_pk IS NULL THEN a.balance ELSE s.balance END AS balance,
  a.birth_date, a.create_time,
  CASE WHEN s.incr_pk IS NULL THEN a.update_time ELSE s.update_time END AS update_time,
  CASE WHEN s.incr_pk IS NULL THEN a.data_status ELSE s.data_status END AS data_status
FROM accounts a LEFT JOIN s ON a.incr_pk = s.incr_pk
"""

# Target plus the first change of each key not yet in it.
INSERT_IF_ABSENT_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incr_pk ORDER BY change_id) AS rn
                         FROM account_updates) WHERE rn = 1)
SELECT * FROM accounts
UNION ALL
SELECT f.incr_pk, NULL, f.login_name, NULL, NULL, f.grade, NULL, f.points, f.is_vip, NULL, f.balance,
       NULL, NULL, f.update_time, f.data_status
FROM f WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.incr_pk = f.incr_pk)
"""

DELETE_BY_KEY_SQL = """
SELECT * FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM account_removals r WHERE r.incr_pk = a.incr_pk)
"""

DELETE_WHERE_SQL = "SELECT * FROM accounts WHERE NOT coalesce(balance > 500, false)"

COURIERS_SQL = "SELECT * FROM couriers"

# Accounts columns against change-row columns (without change_id), by position.
SCHEMA_REPORT_SQL = """
WITH t AS (SELECT ordinal_position AS p, column_name AS c FROM information_schema.columns
           WHERE table_name = 'accounts'),
s AS (SELECT row_number() OVER (ORDER BY ordinal_position) AS p, column_name AS c
      FROM information_schema.columns WHERE table_name = 'account_updates' AND column_name <> 'change_id'),
pos AS (SELECT p FROM t UNION SELECT p FROM s)
SELECT CAST(pos.p AS INTEGER) AS position, t.c AS target_column, s.c AS source_column,
       coalesce(t.c = s.c, false) AS same
FROM pos LEFT JOIN t ON t.p = pos.p LEFT JOIN s ON s.p = pos.p
"""

# Newest valid-time entry per table of the cursor log.
LATEST_CURSOR_SQL = """
SELECT db_name, tbl_name, incr_pk, data_createtime FROM (
  SELECT *, row_number() OVER (PARTITION BY db_name, tbl_name
            ORDER BY try_strptime(data_createtime, '%Y-%m-%d %H:%M:%S') DESC, incr_pk DESC) AS rn
  FROM cursor_log WHERE try_strptime(data_createtime, '%Y-%m-%d %H:%M:%S') IS NOT NULL) WHERE rn = 1
"""

# Newest change per account by update time, ties by change_id.
LATEST_CHANGES_SQL = """
SELECT change_id, incr_pk, login_name, grade, points, is_vip, balance, data_status, update_time FROM (
  SELECT *, row_number() OVER (PARTITION BY incr_pk ORDER BY update_time DESC, change_id DESC) AS rn
  FROM account_updates) WHERE rn = 1
"""


def _target_copy(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse with a copy of accounts, partitioned by key range.

    Keyed merges then read and rewrite only the key ranges their change
    rows fall in.
    """
    wh = Warehouse(spark)
    wh.write_ranged(read_table(spark, root, "accounts"), "accounts", KEY)
    return wh


def _last_changes(spark: SparkSession, root: str) -> DataFrame:
    updates = read_table(spark, root, "account_updates")
    return merge.last_per_key(updates, KEY, ["change_id"], UPDATE_COLUMNS)


def upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the last change of each account into a copy of accounts.

    Existing keys get only the update columns replaced (NULLs overwrite);
    new keys are inserted with those columns. Rerunning the merge on its
    own output gives the same target.
    """
    wh = _target_copy(spark, root)
    changes = _last_changes(spark, root)
    wh.merge_ranged("accounts", changes, KEY, lambda cur, ch: merge.upsert(cur, ch, KEY, UPDATE_COLUMNS))
    return wh.read_plain("accounts")


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Add the first change row of each key that accounts lacks; keep rejects aside.

    Rejected candidates (their key already exists) are written to the
    ``rejected_changes`` table of the same warehouse.
    """
    wh = _target_copy(spark, root)
    updates = read_table(spark, root, "account_updates")
    candidates = merge.first_per_key(updates, KEY, ["change_id"], ["change_id"] + UPDATE_COLUMNS)
    fresh = candidates.drop("change_id")
    rejected = candidates.join(wh.read_plain("accounts").select(KEY), KEY, "left_semi")
    wh.write(rejected, "rejected_changes", "overwrite")
    wh.merge_ranged("accounts", fresh, KEY, lambda cur, ch: merge.insert_if_absent(cur, ch, KEY)[0])
    return wh.read_plain("accounts")


def update_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Replace the payload of accounts that have changes; list keys that matched nothing."""
    wh = _target_copy(spark, root)
    changes = _last_changes(spark, root)
    _, misses = merge.update_by_key(wh.read_plain("accounts"), changes, KEY, UPDATE_COLUMNS)
    wh.write(misses, "unmatched_keys", "overwrite")
    wh.merge_ranged("accounts", changes, KEY, lambda cur, ch: merge.update_by_key(cur, ch, KEY, UPDATE_COLUMNS)[0])
    return wh.read_plain("accounts")


def delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Remove accounts listed for removal; list removal keys that matched nothing."""
    wh = _target_copy(spark, root)
    removals = read_table(spark, root, "account_removals").select(KEY)
    _, misses = merge.delete_by_key(wh.read_plain("accounts"), removals, KEY)
    wh.write(misses, "unmatched_removals", "overwrite")
    wh.merge_ranged("accounts", removals, KEY, lambda cur, ch: merge.delete_by_key(cur, ch, KEY)[0])
    return wh.read_plain("accounts")


def delete_where(spark: SparkSession, root: str, condition: str = "balance > 500") -> DataFrame:
    """Delete accounts where the condition is true; unknown (NULL) rows stay."""
    wh = Warehouse(spark)
    wh.write(read_table(spark, root, "accounts"), "accounts", "overwrite")
    return wh.replace("accounts", lambda t: merge.delete_where(t, condition))


def checked_save(spark: SparkSession, root: str) -> DataFrame:
    """Create a couriers target from the frame's schema, verify it, insert by position."""
    wh = Warehouse(spark)
    return sinks.checked_save(wh, "couriers_copy", read_table(spark, root, "couriers"))


def verify_schema(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Report accounts' columns against the change rows' columns, position by position."""
    target = read_table(spark, root, "accounts").schema
    source = read_table(spark, root, "account_updates").drop("change_id").schema
    return sinks.verify_schema(spark, target, source, strict=strict)


def row_tokens(spark: SparkSession, root: str) -> DataFrame:
    """A random 32-hex-character token per account, fixed by writing it once."""
    wh = Warehouse(spark)
    tokens = read_table(spark, root, "accounts").select(
        KEY, F.regexp_replace(F.expr("uuid()"), "-", "").alias("token")
    )
    wh.write(tokens, "account_tokens", "overwrite")
    return wh.read("account_tokens")


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest entry of each table in the cursor log."""
    return latest_cursor_entries(read_table(spark, root, "cursor_log"))


def latest_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """The newest change of each account (by update time, then change_id)."""
    updates = read_table(spark, root, "account_updates")
    cols = updates.columns
    newest = merge.last_per_key(updates, KEY, ["update_time", "change_id"], [c for c in cols if c != KEY])
    return newest.select(*cols)
