"""Ordering jobs: global sort positions, per-file reverse numbering, the
k-th line from the end, ordered merges, and the organisation tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import hierarchy, ordering
from sluice.sources.tables import read_table

MERGE_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY incr_pk, input_no DESC, ord) AS position, incr_pk, login_name,
       CAST(input_no AS INTEGER) AS input_no
FROM (SELECT incr_pk, login_name, 1 AS input_no, 0 AS ord FROM accounts
      UNION ALL SELECT incr_pk, login_name, 2, change_id FROM account_updates)
"""

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY amount, incr_pk) AS position, incr_pk, amount FROM member_orders
"""

REVERSE_ORDER_SQL = """
SELECT file_name, line_no, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) AS INTEGER) AS rev_pos
FROM text_lines
"""

KTH_FROM_END_SQL = """
SELECT file_name, line_no, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) AS rn FROM text_lines) WHERE rn = 3
"""

_REACHED = """
WITH RECURSIVE r(node_id, depth, path) AS (
  SELECT node_id, 0, [struct_pack(s := sibling_pos, n := node_id)] FROM org_units WHERE parent_id IS NULL
  UNION ALL
  SELECT o.node_id, r.depth + 1, list_append(r.path, struct_pack(s := o.sibling_pos, n := o.node_id))
  FROM org_units o JOIN r ON o.parent_id = r.node_id)
"""

LEVEL_ORDER_SQL = _REACHED + """
SELECT row_number() OVER (ORDER BY depth, path) AS position, node_id, CAST(depth AS INTEGER) AS depth FROM r
"""

UNREACHED_SQL = _REACHED + """
, u AS (SELECT node_id, parent_id FROM org_units WHERE node_id NOT IN (SELECT node_id FROM r)),
walk(start, cur, steps) AS (
  SELECT node_id, parent_id, 1 FROM u
  UNION ALL
  SELECT w.start, o.parent_id, w.steps + 1 FROM walk w JOIN org_units o ON o.node_id = w.cur
  WHERE w.steps <= (SELECT count(*) FROM org_units))
SELECT u.node_id,
  CASE WHEN EXISTS (SELECT 1 FROM walk w WHERE w.start = u.node_id AND w.cur IS NOT NULL
                    AND w.cur NOT IN (SELECT node_id FROM org_units)) THEN 'missing_parent' ELSE 'cycle' END AS reason
FROM u
"""

KTH = 3


def merge_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and change rows merged by key; change rows first on equal keys."""
    accounts = read_table(spark, root, "accounts")
    updates = read_table(spark, root, "account_updates")
    return ordering.merge_sorted(
        accounts, updates, "incr_pk", ["incr_pk"], ["change_id"], ["incr_pk", "login_name"]
    )


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Orders by ascending amount (ties by key) with a gapless global position."""
    orders = read_table(spark, root, "member_orders").select("incr_pk", "amount")
    placed = ordering.with_global_position(orders, ["amount", "incr_pk"])
    return placed.select("position", "incr_pk", "amount")


def reverse_order(spark: SparkSession, root: str) -> DataFrame:
    """Each file's lines numbered from its last line (``rev_pos`` 1)."""
    lines = read_table(spark, root, "text_lines").select("file_name", "line_no")
    ranked = ordering.rank_within_groups(lines, ["file_name"], [F.col("line_no").desc()], "rev_pos")
    return ranked.select("file_name", "line_no", F.col("rev_pos").cast("int").alias("rev_pos"))


def kth_from_end(spark: SparkSession, root: str, k: int = KTH) -> DataFrame:
    """Each file's k-th line counted from the end; files shorter than k give nothing."""
    lines = read_table(spark, root, "text_lines").select("file_name", "line_no", "value")
    return ordering.kth_in_groups(lines, ["file_name"], [F.col("line_no").desc()], k)


def level_order(spark: SparkSession, root: str) -> DataFrame:
    """The organisation tree top to bottom, left to right, from its roots."""
    units = read_table(spark, root, "org_units").select("node_id", "parent_id", "sibling_pos")
    reached = hierarchy.walk(units).where(F.col("status") == hierarchy.ROOT)
    placed = ordering.with_global_position(reached.select("node_id", "depth", "path_key"), ["depth", "path_key"])
    return placed.select("position", "node_id", "depth")


def unreached_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Organisation units no root reaches, with the reason (cycle or missing parent)."""
    units = read_table(spark, root, "org_units").select("node_id", "parent_id")
    resolved = hierarchy.walk(units, with_keys=False)
    return resolved.where(F.col("status") != hierarchy.ROOT).select("node_id", F.col("status").alias("reason"))
