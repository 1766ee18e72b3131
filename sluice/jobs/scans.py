"""Bounded, sliced, filtered and projected reads of the source tables.

Every read is a lazy Parquet scan through a table handle: filters written
here reach the scan as pushed filters and only the referenced columns are
read. Slice plans add a ``slice_no`` column instead of a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.plans.watermarks import control_row, key_range
from sluice.sources import slicing
from sluice.sources.handles import JdbcSource, ParquetSource, read_slices, read_step_slices

SOURCE_DB = "crm_src"
SLICE_STEP = 100_000

ORDERS_SQL = "SELECT * FROM member_orders"

# Rows per predicate; overlapping predicates repeat rows.
PREDICATE_SCAN_SQL = """
WITH m AS (SELECT max(incr_pk) AS m FROM member_orders)
SELECT 1 AS pred_no, o.* FROM member_orders o, m WHERE o.incr_pk <= m.m // 2
UNION ALL
SELECT 2, o.* FROM member_orders o, m WHERE o.incr_pk BETWEEN m.m // 4 AND (3 * m.m) // 4
UNION ALL
SELECT 3, o.* FROM member_orders o, m WHERE o.incr_pk > (7 * m.m) // 8
"""

# Count and exact amount of PAID orders per account (NULL account is one group).
PAID_BY_ACCOUNT_SQL = """
SELECT account_id, count(*) AS n_orders, sum(amount) AS total
FROM member_orders WHERE status = 'PAID' GROUP BY account_id
"""

# Accounts within the stored bounds of crm_src.accounts with their step slice
# (a missing or NULL bound leaves that side open).
RANGE_SCAN_SQL = """
WITH k AS (SELECT min(incr_pk) AS lo, max(incr_pk) AS hi FROM accounts),
m AS (SELECT min_incr_pk AS lo, max_incr_pk AS hi FROM pk_marks
      WHERE db_name = 'crm_src' AND tbl_name = 'accounts' LIMIT 1),
b AS (SELECT coalesce(m.lo, k.lo) AS lo, coalesce(m.hi, k.hi) AS hi FROM k LEFT JOIN m ON true)
SELECT a.*, CAST(CASE WHEN b.hi - b.lo < 200000 THEN 0
            ELSE least((a.incr_pk - b.lo) // 100000, (b.hi - b.lo) // 100000) END AS BIGINT) AS slice_no
FROM accounts a, b WHERE a.incr_pk BETWEEN b.lo AND b.hi
"""

# All accounts with their step slice between the current key extremes.
AUTO_RANGE_SCAN_SQL = """
WITH b AS (SELECT min(incr_pk) AS lo, max(incr_pk) AS hi FROM accounts)
SELECT a.*, CAST(CASE WHEN b.hi - b.lo < 200000 THEN 0
            ELSE least((a.incr_pk - b.lo) // 100000, (b.hi - b.lo) // 100000) END AS BIGINT) AS slice_no
FROM accounts a, b WHERE a.incr_pk BETWEEN b.lo AND b.hi
"""

# Sixteen equal slices from key 0 whose width comes from the row count.
COUNT_SPLIT_SQL = """
WITH w AS (SELECT count(*) // 16 + 1 AS w FROM member_orders)
SELECT o.*, CAST(o.incr_pk // w.w AS BIGINT) AS slice_no
FROM member_orders o, w WHERE o.incr_pk >= 0 AND o.incr_pk < 16 * w.w
"""

# Accounts between fixed key cut points.
CUTPOINT_SQL = """
SELECT *, CAST(CASE WHEN incr_pk < 1000 THEN 0 WHEN incr_pk < 100000 THEN 1
                    WHEN incr_pk < 10000000 THEN 2 ELSE 3 END AS INTEGER) AS slice_no
FROM accounts WHERE incr_pk >= 0 AND incr_pk < 1000000000000
"""

# Orders between month starts of 2026 by the calendar date of created_at.
DATE_SPLIT_SQL = """
SELECT *, CAST(month(created_at) - 1 AS INTEGER) AS slice_no FROM member_orders
WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' AND created_at < TIMESTAMP '2026-07-01 00:00:00'
"""

# Every slice of the bounded read with its row count and key extremes.
SLICE_PLAN_SQL = """
WITH k AS (SELECT min(incr_pk) AS lo, max(incr_pk) AS hi FROM accounts),
m AS (SELECT min_incr_pk AS lo, max_incr_pk AS hi FROM pk_marks
      WHERE db_name = 'crm_src' AND tbl_name = 'accounts' LIMIT 1),
b AS (SELECT coalesce(m.lo, k.lo) AS lo, coalesce(m.hi, k.hi) AS hi FROM k LEFT JOIN m ON true),
p AS (SELECT lo, hi, CASE WHEN hi - lo < 200000 THEN 0 ELSE (hi - lo) // 100000 END AS n FROM b WHERE hi >= lo),
s AS (SELECT CAST(g.i AS BIGINT) AS slice_no,
             CASE WHEN p.n = 0 THEN p.lo ELSE p.lo + g.i * 100000 END AS lo,
             CASE WHEN p.n = 0 OR g.i = p.n THEN p.hi ELSE p.lo + (g.i + 1) * 100000 - 1 END AS hi
      FROM p, generate_series(0, p.n) AS g(i))
SELECT s.slice_no, s.lo, s.hi, count(a.incr_pk) AS n_rows, min(a.incr_pk) AS min_key, max(a.incr_pk) AS max_key
FROM s LEFT JOIN accounts a ON a.incr_pk BETWEEN s.lo AND s.hi
GROUP BY s.slice_no, s.lo, s.hi
"""

FILTERED_SCAN_SQL = "SELECT * FROM member_orders WHERE status = 'CANCELLED' AND amount >= 100.00"

PROJECTED_SCAN_SQL = """
SELECT incr_pk, order_no, upper(status) AS status_uc, amount FROM member_orders
WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00'
"""

CHANGED_ACCOUNTS_SQL = "SELECT * FROM accounts WHERE data_status = 'U'"

KEY_BOUNDS_SQL = """
SELECT 'accounts' AS table_name, min(incr_pk) AS min_key, max(incr_pk) AS max_key, count(*) AS n_rows FROM accounts
UNION ALL SELECT 'member_orders', min(incr_pk), max(incr_pk), count(*) FROM member_orders
UNION ALL SELECT 'org_units', min(node_id), max(node_id), count(*) FROM org_units
UNION ALL SELECT 'account_updates', min(incr_pk), max(incr_pk), count(*) FROM account_updates
"""

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table_scan(spark: SparkSession, root: str, preview: int = 20) -> DataFrame:
    """The whole member_orders table; shows its first rows by key.

    The preview is a top-k plan (``TakeOrderedAndProject``): each task keeps
    its ``preview`` smallest keys, so nothing else reaches the driver.
    """
    df = ParquetSource(spark, root).table("member_orders")
    if preview > 0:
        df.orderBy("incr_pk").limit(preview).show(preview, truncate=40)
    return df


def predicate_scan(spark: SparkSession, root: str) -> DataFrame:
    """member_orders read as one part per predicate over the largest key M."""
    src = ParquetSource(spark, root)
    _, m = key_range(src.table("member_orders"), "incr_pk")
    if m is None:
        return src.table("member_orders").select(F.lit(1).alias("pred_no"), "*").limit(0)
    preds = [
        f"incr_pk <= {m // 2}",
        f"incr_pk >= {m // 4} AND incr_pk <= {(3 * m) // 4}",
        f"incr_pk > {(7 * m) // 8}",
    ]
    return src.by_predicates("member_orders", preds).withColumn("pred_no", F.col("pred_no").cast("int"))


def strided_scan(spark: SparkSession, root: str) -> DataFrame:
    """member_orders read in 8 strides of incr_pk between 1000 and 5000 (no filtering)."""
    return ParquetSource(spark, root).strided("member_orders", "incr_pk", 1000, 5000, 8)


def source_query(spark: SparkSession, root: str) -> DataFrame:
    """PAID orders per account, computed by the source (Spark SQL over Parquet here)."""
    sql = (
        "SELECT account_id, count(*) AS n_orders, sum(amount) AS total "
        "FROM member_orders WHERE status = 'PAID' GROUP BY account_id"
    )
    return ParquetSource(spark, root).query(sql, ["member_orders"])


def _accounts_with_slices(src: ParquetSource, lo: int | None, hi: int | None, step: int,
                          cols: list[str] | None = None) -> DataFrame:
    if lo is None or hi is None:
        df = src.table("accounts")
        return df.select("*", F.lit(None).cast("bigint").alias("slice_no")).limit(0)
    out = read_step_slices(src, "accounts", "incr_pk", slicing.StepPlan(lo, hi, step))
    return out.select(*cols, "slice_no") if cols else out


def _stored_account_bounds(src: ParquetSource) -> tuple[int | None, int | None]:
    bounds = control_row(src.table("pk_marks"), SOURCE_DB, "accounts")
    lo, hi = bounds.lo, bounds.hi
    if lo is None or hi is None:
        cur_lo, cur_hi = key_range(src.table("accounts"), "incr_pk")
        lo = cur_lo if lo is None else lo
        hi = cur_hi if hi is None else hi
    return lo, hi


def range_scan(spark: SparkSession, root: str, step: int = SLICE_STEP) -> DataFrame:
    """Accounts within the stored bounds of crm_src.accounts, in step slices."""
    src = ParquetSource(spark, root)
    lo, hi = _stored_account_bounds(src)
    return _accounts_with_slices(src, lo, hi, step)


def auto_range_scan(spark: SparkSession, root: str, step: int = SLICE_STEP) -> DataFrame:
    """All accounts in step slices between the current smallest and largest key."""
    src = ParquetSource(spark, root)
    lo, hi = key_range(src.table("accounts"), "incr_pk")
    return _accounts_with_slices(src, lo, hi, step)


def count_split_scan(spark: SparkSession, root: str, parts: int = 16, source: JdbcSource | None = None) -> DataFrame:
    """member_orders in ``parts`` equal key slices from 0, width from the row count.

    With a database as ``source``, every slice is read by a query of its own.
    """
    src = source or ParquetSource(spark, root)
    count = src.table("member_orders").count()
    keep, slice_no = slicing.count_split(F.col("incr_pk"), count, parts)
    return read_slices(src, "member_orders", keep, slice_no, slicing.count_split_predicates("incr_pk", count, parts))


ACCOUNT_CUTS = [0, 1000, 100000, 10000000, 1000000000000]
MONTH_CUTS = ["2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01", "2026-05-01", "2026-06-01", "2026-07-01"]


def cutpoint_scan(spark: SparkSession, root: str, source: JdbcSource | None = None) -> DataFrame:
    """Accounts in half-open key slices between fixed cut points; of a database, each slice by its own query."""
    keep, slice_no = slicing.cutpoint_slices(F.col("incr_pk"), ACCOUNT_CUTS)
    predicates = slicing.cutpoint_predicates("incr_pk", ACCOUNT_CUTS)
    return read_slices(source or ParquetSource(spark, root), "accounts", keep, slice_no, predicates)


def date_split_scan(spark: SparkSession, root: str, source: JdbcSource | None = None) -> DataFrame:
    """Orders in slices between month starts, by the date of created_at; of a database, each by its own query."""
    keep, slice_no = slicing.date_slices(F.col("created_at"), MONTH_CUTS)
    predicates = slicing.date_predicates("created_at", MONTH_CUTS)
    return read_slices(source or ParquetSource(spark, root), "member_orders", keep, slice_no, predicates)


def slice_plan(spark: SparkSession, root: str, step: int = SLICE_STEP) -> DataFrame:
    """Each slice of the bounded accounts read with its row count and key extremes.

    Slices are generated on the executors and joined with per-slice partial
    aggregates, so empty slices are listed and sparse keys cost no driver memory.
    """
    src = ParquetSource(spark, root)
    lo, hi = _stored_account_bounds(src)
    if lo is None or hi is None or hi < lo:
        return spark.createDataFrame(
            [], "slice_no bigint, lo bigint, hi bigint, n_rows bigint, min_key bigint, max_key bigint"
        )
    plan = slicing.StepPlan(lo, hi, step)
    rows = _accounts_with_slices(src, lo, hi, step, cols=["incr_pk"])
    stats = rows.groupBy("slice_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("incr_pk").alias("min_key"), F.max("incr_pk").alias("max_key")
    )
    return (
        plan.slices(spark)
        .join(stats, "slice_no", "left")
        .select("slice_no", "lo", "hi", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "min_key", "max_key")
    )


#: Condition of the orders that a filtered scan returns by default.
LARGE_CANCELLED = "status = 'CANCELLED' AND amount >= 100.00"


def filtered_scan(spark: SparkSession, root: str, condition: str | None = LARGE_CANCELLED) -> DataFrame:
    """member_orders rows for which a Spark SQL condition is true.

    A NULL or empty condition returns every row; rows where the condition is
    false or unknown are left out.
    """
    df = ParquetSource(spark, root).table("member_orders")
    return df if not (condition or "").strip() else df.where(F.expr(condition))


def projected_scan(spark: SparkSession, root: str) -> DataFrame:
    """Chosen columns and expressions of orders created from 2026-06-01 on."""
    df = ParquetSource(spark, root).table("member_orders")
    return df.where(F.col("created_at") >= slicing.ntz("2026-06-01 00:00:00")).select(
        "incr_pk", "order_no", F.translate("status", _ASCII_LOWER, _ASCII_UPPER).alias("status_uc"), "amount"
    )


def changed_rows(spark: SparkSession, root: str, view: str = "changed_accounts") -> DataFrame:
    """Accounts flagged exactly ``U`` (updated), also exposed as a named view."""
    df = ParquetSource(spark, root).table("accounts").where(F.col("data_status") == F.lit("U"))
    df.createOrReplaceTempView(view)
    return df


KEY_COLUMNS = [
    ("accounts", "incr_pk"),
    ("member_orders", "incr_pk"),
    ("org_units", "node_id"),
    ("account_updates", "incr_pk"),
]


def key_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest key and the row count of each listed table, in one job."""
    src = ParquetSource(spark, root)
    parts = [
        src.table(name).agg(
            F.min(key).cast("bigint").alias("min_key"),
            F.max(key).cast("bigint").alias("max_key"),
            F.count(F.lit(1)).alias("n_rows"),
        ).select(F.lit(name).alias("table_name"), "min_key", "max_key", "n_rows")
        for name, key in KEY_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)
