"""What happened to members over time, and which of their accounts belong together.

``account_updates`` holds copies of changes that were extracted twice; a
change counts once, by its ``change_id``. At equal times changes come before
removals, and changes in the order of their number.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators.graph import components
from sluice.operators.merge import latest_events, replay_events
from sluice.operators.timeline import in_slices, last_before
from sluice.plans.warehouse import Warehouse
from sluice.plans.workspace import materialize, new_run_dir
from sluice.sources.tables import read_table

#: Silence after which a member's next message starts a new visit.
SILENCE = "INTERVAL 30 MINUTES"
#: Birth date entered when none is known.
NO_BIRTH_DATE = "1900-01-01"
CHANGED = ["login_name", "grade", "points", "is_vip", "balance", "data_status", "update_time"]

ORDERS_WITH_STATE_SQL = """
WITH changes AS (SELECT DISTINCT * FROM account_updates),
placed AS (
  SELECT o.incr_pk AS order_pk, max(struct_pack(t := c.update_time, id := c.change_id)) AS newest
  FROM member_orders o JOIN changes c ON c.incr_pk = o.account_id AND c.update_time <= o.created_at GROUP BY 1)
SELECT o.incr_pk, o.account_id, o.created_at, o.amount, c.change_id, c.grade, c.is_vip
FROM member_orders o LEFT JOIN placed p ON p.order_pk = o.incr_pk LEFT JOIN changes c ON c.change_id = p.newest.id
"""

_EVENTS = """
WITH events AS (
  SELECT DISTINCT incr_pk, update_time AS happened, 0 AS kind, change_id FROM account_updates
  UNION SELECT DISTINCT incr_pk, removed_at, 1, NULL FROM account_removals)
"""

ACCOUNT_HISTORY_SQL = _EVENTS + """
, periods AS (SELECT *, lead(happened) OVER (PARTITION BY incr_pk ORDER BY happened, kind, change_id) AS valid_to FROM events)
SELECT c.change_id, c.incr_pk, c.login_name, c.grade, c.points, c.is_vip, c.balance, c.data_status,
       c.update_time AS valid_from, p.valid_to, p.valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM account_updates) c JOIN periods p ON p.change_id = c.change_id
"""

ACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, "timestamp" AS t FROM topic_records
           WHERE topic = 'member-signin' AND key IS NOT NULL),
marked AS (SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTES, true) AS fresh FROM r
           WINDOW w AS (PARTITION BY key ORDER BY t, "partition", "offset")),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY key ORDER BY t, "partition", "offset") AS visit FROM marked)
SELECT key, min(t) AS started_at, max(t) AS ended_at, count(*) AS n_records FROM numbered GROUP BY key, visit
"""

MIRROR_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM account_updates),
r AS (SELECT incr_pk, max(removed_at) AS gone FROM account_removals GROUP BY 1),
n AS (SELECT * FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.incr_pk ORDER BY update_time DESC, change_id DESC) AS rn
  FROM c LEFT JOIN r ON r.incr_pk = c.incr_pk WHERE r.gone IS NULL OR c.update_time > r.gone) WHERE rn = 1),
kept AS (SELECT * FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.incr_pk = a.incr_pk))
SELECT coalesce(n.incr_pk, k.incr_pk) AS incr_pk, k.account_no, if(n.rn = 1, n.login_name, k.login_name) AS login_name,
  k.first_name, k.last_name, if(n.rn = 1, n.grade, k.grade) AS grade, k.region_code,
  if(n.rn = 1, n.points, k.points) AS points, if(n.rn = 1, n.is_vip, k.is_vip) AS is_vip, k.discount_rate,
  if(n.rn = 1, n.balance, k.balance) AS balance, k.birth_date, k.create_time,
  if(n.rn = 1, n.update_time, k.update_time) AS update_time, if(n.rn = 1, n.data_status, k.data_status) AS data_status
FROM kept k FULL JOIN n ON n.incr_pk = k.incr_pk
"""

DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE keyed AS (
  SELECT incr_pk, 'l' || translate(trim(login_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
  FROM accounts WHERE trim(login_name, ' ') <> ''
  UNION ALL
  SELECT incr_pk, 'p' || to_json([first_name, last_name, birth_date::VARCHAR]) FROM accounts
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date <> DATE '1900-01-01'),
links AS (SELECT DISTINCT a.incr_pk AS a, b.incr_pk AS b FROM keyed a JOIN keyed b USING (k) WHERE a.incr_pk <> b.incr_pk),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
groups AS (SELECT a AS incr_pk, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT incr_pk, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""


def orders_with_member_state(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the grade and VIP flag its member had when it was placed.

    The state is that of the latest change at or before the order; without
    one, or without an account, it is null. Nulls of a change stay null.
    """
    changes = read_table(spark, root, "account_updates").select(
        F.col("incr_pk").alias("account"), F.col("update_time").alias("at"), F.lit(0).alias("kind"),
        F.col("change_id").alias("id"), F.struct("change_id", "grade", "is_vip").alias("changed"))
    orders = read_table(spark, root, "member_orders").select(
        F.col("account_id").alias("account"), F.col("created_at").alias("at"), F.lit(1).alias("kind"),
        F.col("incr_pk").alias("id"), "amount")
    events = changes.unionByName(orders, allowMissingColumns=True)
    placed = in_slices(events, "account", ["at", "kind", "id"], f"{new_run_dir(spark, 'member_state')}/events")
    found = last_before(placed, "account", F.col("changed"), "state").where("kind = 1")
    return found.select(F.col("id").alias("incr_pk"), F.col("account").alias("account_id"),
                        F.col("at").alias("created_at"), "amount", "state.*")


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per account change with the time its values held; a removal ends the version before it."""
    changes = read_table(spark, root, "account_updates").dropDuplicates(["change_id"])
    changes = changes.withColumnRenamed("update_time", "valid_from").withColumn("kind", F.lit(0))
    removals = read_table(spark, root, "account_removals").select(
        "incr_pk", F.col("removed_at").alias("valid_from"), F.lit(1).alias("kind"))
    events = changes.unionByName(removals, allowMissingColumns=True)
    # latest first, so that the event before a row is the one that follows it in time
    backwards = [F.desc(c) for c in ("valid_from", "kind", "change_id")]
    placed = in_slices(events, "incr_pk", backwards, f"{new_run_dir(spark, 'account_history')}/events")
    periods = last_before(placed, "incr_pk", F.col("valid_from"), "valid_to").where("kind = 0")
    return periods.select("change_id", "incr_pk", "login_name", "grade", "points", "is_vip", "balance", "data_status",
                          "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each member: sign-in messages with no more than 30 minutes of silence between them."""
    records = read_table(spark, root, "topic_records").where("topic = 'member-signin' AND key IS NOT NULL")
    records = records.select("key", "timestamp", "partition", "offset").dropDuplicates(["partition", "offset"])
    run = new_run_dir(spark, "activity_sessions")
    placed = in_slices(records, "key", ["timestamp", "partition", "offset"], f"{run}/records")
    seen = last_before(placed, "key", F.col("timestamp"), "before")
    fresh = F.col("before").isNull() | (F.col("timestamp") > F.col("before") + F.expr(SILENCE))
    seen = materialize(seen.select("key", "timestamp", "__at", "__slice", fresh.alias("fresh")), f"{run}/seen")
    begun = F.when(F.col("fresh"), F.col("timestamp"))
    visits = last_before(seen, "key", begun, "started_at", with_own=True).groupBy("key", "started_at")
    return visits.agg(F.max("timestamp").alias("ended_at"), F.count("*").alias("n_records"))


def mirror_accounts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """A copy of the accounts after all changes and removals, applied in the order they happened.

    Given a warehouse that holds the copy from an earlier run, the events are
    applied to that copy; the same events leave it as it is.
    """
    wh = warehouse or Warehouse(spark)
    if not wh.exists("accounts_mirror"):
        wh.write_ranged(read_table(spark, root, "accounts"), "accounts_mirror", "incr_pk")
    events = latest_events(read_table(spark, root, "account_updates"), read_table(spark, root, "account_removals"),
                           "incr_pk", CHANGED, ["update_time", "change_id"], "removed_at")
    wh.merge_ranged("accounts_mirror", events, "incr_pk",
                    lambda target, own: replay_events(target, own, "incr_pk", CHANGED))
    return wh.read_plain("accounts_mirror")


def shared_values(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Links ``(a, b)`` from each row to the one with the smallest key that has the same values in ``columns``.

    Rows with a null among the values have no links.
    """
    rows = rows.select(key, *columns).dropna(subset=columns)
    first = rows.groupBy(*columns).agg(F.min(key).alias("b"))
    return rows.join(first, columns).where(F.col(key) != F.col("b")).select(F.col(key).alias("a"), "b")


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of one member, linked by login or by name and birth date, directly or over others."""
    accounts = read_table(spark, root, "accounts")
    login = F.translate(F.trim("login_name"), string.ascii_uppercase, string.ascii_lowercase)
    logins = accounts.select("incr_pk", F.nullif(login, F.lit("")).alias("login"))
    people = accounts.where(F.col("birth_date") != F.lit(NO_BIRTH_DATE).cast("date"))
    links = shared_values(logins, "incr_pk", ["login"]).unionByName(
        shared_values(people, "incr_pk", ["first_name", "last_name", "birth_date"]))
    run = new_run_dir(spark, "duplicate_accounts")
    groups = components(links, run).select(F.col("node").alias("incr_pk"), F.col("component").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "incr_pk", "group_id", "group_size")
