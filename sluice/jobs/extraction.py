"""Incremental extraction jobs over the member database tables.

Each job works in its own warehouse, seeded with copies of the control
tables (``pk_marks`` and ``cursor_log``), so the given tables are never
changed and reruns are independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import extract, views
from sluice.plans.warehouse import Warehouse
from sluice.sources.tables import read_table

SOURCE_DB = "crm_src"

KNOWN_KEYS = {
    "accounts": "incr_pk",
    "member_orders": "incr_pk",
    "org_units": "node_id",
    "account_removals": "incr_pk",
}

_BOUNDS = """
WITH m AS (SELECT min_incr_pk AS lo, max_incr_pk AS hi FROM pk_marks
           WHERE db_name = 'crm_src' AND tbl_name = 'accounts')
"""

# Accounts within the stored bounds (NULL or missing bounds leave a side open).
FULL_EXTRACT_SQL = _BOUNDS + """
SELECT a.* FROM accounts a LEFT JOIN m ON true
WHERE (m.lo IS NULL OR a.incr_pk >= m.lo) AND (m.hi IS NULL OR a.incr_pk <= m.hi)
"""

# Accounts past the stored maximum up to the current largest key.
INCREMENTAL_EXTRACT_SQL = _BOUNDS + """
, h AS (SELECT max(incr_pk) AS hi FROM accounts)
SELECT a.* FROM accounts a CROSS JOIN h LEFT JOIN m ON true
WHERE (m.hi IS NULL OR a.incr_pk > m.hi) AND a.incr_pk <= h.hi
"""

# Accounts from the newest logged cursor up to the current largest key.
CURSOR_LOG_EXTRACT_SQL = """
WITH c AS (
  SELECT incr_pk AS cur FROM (
    SELECT *, row_number() OVER (ORDER BY try_strptime(data_createtime, '%Y-%m-%d %H:%M:%S') DESC, incr_pk DESC) AS rn
    FROM cursor_log WHERE db_name = 'crm_src' AND tbl_name = 'accounts'
      AND try_strptime(data_createtime, '%Y-%m-%d %H:%M:%S') IS NOT NULL) WHERE rn = 1),
h AS (SELECT max(incr_pk) AS hi FROM accounts)
SELECT a.* FROM accounts a CROSS JOIN h LEFT JOIN c ON true
WHERE (c.cur IS NULL OR a.incr_pk >= c.cur) AND a.incr_pk <= h.hi
"""

# Watermark table after upserting the current key range of three tables.
WATERMARK_CAPTURE_SQL = """
WITH n AS (
  SELECT 'crm_src' AS db_name, 'accounts' AS tbl_name, min(incr_pk) AS min_incr_pk, max(incr_pk) AS max_incr_pk FROM accounts
  UNION ALL SELECT 'crm_src', 'member_orders', min(incr_pk), max(incr_pk) FROM member_orders
  UNION ALL SELECT 'crm_src', 'org_units', min(node_id), max(node_id) FROM org_units)
SELECT * FROM pk_marks p WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.db_name = p.db_name AND n.tbl_name = p.tbl_name)
UNION ALL SELECT * FROM n
"""

_KEYS = """
WITH k AS (
  SELECT 'accounts' AS t, incr_pk AS k FROM accounts
  UNION ALL SELECT 'member_orders', incr_pk FROM member_orders
  UNION ALL SELECT 'org_units', node_id FROM org_units
  UNION ALL SELECT 'account_removals', incr_pk FROM account_removals),
m AS (SELECT *, tbl_name IN ('accounts', 'member_orders', 'org_units', 'account_removals') AS known FROM pk_marks)
"""

# Row count and key extremes of each watermark row's snapshot.
SNAPSHOT_VIEWS_SQL = _KEYS + """
SELECT m.db_name, m.tbl_name, m.known,
  CASE WHEN m.known THEN count(k.k) END AS n_rows, min(k.k) AS min_key, max(k.k) AS max_key
FROM m LEFT JOIN k ON k.t = m.tbl_name
  AND (m.min_incr_pk IS NULL OR k.k >= m.min_incr_pk) AND (m.max_incr_pk IS NULL OR k.k <= m.max_incr_pk)
GROUP BY m.db_name, m.tbl_name, m.known
"""

# Row count and key extremes of each watermark row's increment, with its upper bound.
INCREMENTAL_VIEWS_SQL = _KEYS + """
, u AS (SELECT t, max(k) AS up FROM k GROUP BY t)
SELECT m.db_name, m.tbl_name, m.known,
  CASE WHEN m.known THEN count(k.k) END AS n_rows, min(k.k) AS min_key, max(k.k) AS max_key,
  max(u.up) AS upper_bound
FROM m LEFT JOIN u ON u.t = m.tbl_name
  LEFT JOIN k ON k.t = m.tbl_name AND (m.max_incr_pk IS NULL OR k.k > m.max_incr_pk) AND k.k <= u.up
GROUP BY m.db_name, m.tbl_name, m.known
"""


# Accounts at or below the stored maximum key but created after that key's row.
LATE_COMMITTED_SQL = """
WITH m AS (SELECT max_incr_pk AS hi FROM pk_marks WHERE db_name = 'crm_src' AND tbl_name = 'accounts'),
a AS (SELECT incr_pk AS k, create_time AS t FROM accounts, m WHERE incr_pk <= m.hi ORDER BY incr_pk DESC LIMIT 1)
SELECT x.*, a.k AS watermark_key, a.t AS watermark_time
FROM accounts x, m, a WHERE x.incr_pk <= m.hi AND x.create_time > a.t
"""


# Snapshot keys of crm_src.accounts with a removal request, and the first request time.
SNAPSHOT_DELETES_SQL = """
WITH m AS (SELECT min_incr_pk AS lo, max_incr_pk AS hi FROM pk_marks
           WHERE db_name = 'crm_src' AND tbl_name = 'accounts'),
s AS (SELECT a.incr_pk FROM accounts a LEFT JOIN m ON true
      WHERE (m.lo IS NULL OR a.incr_pk >= m.lo) AND (m.hi IS NULL OR a.incr_pk <= m.hi))
SELECT s.incr_pk, min(r.removed_at) AS removed_at
FROM s JOIN account_removals r ON r.incr_pk = s.incr_pk
GROUP BY s.incr_pk
"""


def _warehouse(spark: SparkSession, root: str, control: list[str]) -> Warehouse:
    wh = Warehouse(spark)
    for name in control:
        wh.write(read_table(spark, root, name), name, "overwrite")
    return wh


def _source(spark: SparkSession, root: str, table: str) -> extract.Source:
    return extract.Source(SOURCE_DB, table, read_table(spark, root, table), KNOWN_KEYS[table])


def full_extract(spark: SparkSession, root: str) -> DataFrame:
    """Load crm_src.accounts within its stored bounds into a target and record
    the target's key bounds in the watermark table."""
    wh = _warehouse(spark, root, [extract.MARKS])
    return extract.full_extract(wh, _source(spark, root, "accounts"), "accounts_target")


def _empty_like(wh: Warehouse, name: str, df: DataFrame, key: str) -> None:
    """An empty target partitioned by key range, unless it exists already."""
    if not wh.exists(name):
        wh.write_ranged(df.limit(0), name, key)


def incremental_extract(spark: SparkSession, root: str, fail_before_commit: bool = False,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """New accounts since the watermark and their orders, upserted into targets,
    then the watermark advanced to the bound that was read."""
    wh = warehouse or _warehouse(spark, root, [extract.MARKS])
    accounts = _source(spark, root, "accounts")
    orders = _source(spark, root, "member_orders")
    _empty_like(wh, "accounts_target", accounts.df, accounts.key)
    _empty_like(wh, "orders_target", orders.df, orders.key)
    return extract.incremental_extract(
        wh, accounts, orders, "account_id", "accounts_target", "orders_target", fail_before_commit
    )


def cursor_log_extract(spark: SparkSession, root: str) -> DataFrame:
    """Accounts from the newest logged cursor to the current largest key; then
    the next cursor is appended to the log."""
    wh = _warehouse(spark, root, [extract.CURSOR_LOG])
    return extract.cursor_log_extract(wh, _source(spark, root, "accounts"), "accounts_target")


def watermark_capture(spark: SparkSession, root: str) -> DataFrame:
    """The watermark table after upserting the current key range of three tables."""
    wh = _warehouse(spark, root, [extract.MARKS])
    listed = [_source(spark, root, t) for t in ("accounts", "member_orders", "org_units")]
    return extract.capture_watermarks(wh, listed)


def cursor_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The cursor-log rows appended by one run (largest key + 1, run time)."""
    wh = _warehouse(spark, root, [extract.CURSOR_LOG])
    listed = [_source(spark, root, t) for t in ("accounts", "member_orders")]
    return extract.append_cursors(wh, listed)


def _known(spark: SparkSession, root: str) -> dict:
    return {t: (read_table(spark, root, t), k) for t, k in KNOWN_KEYS.items()}


def snapshot_views(spark: SparkSession, root: str) -> DataFrame:
    """A snapshot view per watermark row, with its row count and key extremes."""
    return views.snapshot_views(spark, read_table(spark, root, "pk_marks"), _known(spark, root))


def incremental_views(spark: SparkSession, root: str) -> DataFrame:
    """An increment view per watermark row, with the upper bound to commit later."""
    return views.incremental_views(spark, read_table(spark, root, "pk_marks"), _known(spark, root))


def late_committed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Accounts an increment by key never reads, created late below the watermark.

    Their key is at or below the stored maximum of crm_src.accounts, but they
    were created after the row at that maximum.
    """
    marks = read_table(spark, root, "pk_marks")
    return extract.late_committed(_source(spark, root, "accounts"), marks, "create_time")


def snapshot_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the loaded snapshot that have since been removed, with the first removal time."""
    removals = read_table(spark, root, "account_removals")
    return extract.snapshot_deletes(full_extract(spark, root), "incr_pk", removals, "removed_at")
