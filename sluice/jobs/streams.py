"""Streaming jobs that read the message archive and the change rows as file streams.

Each job runs its stream until everything available is processed, with
its checkpoint and output in a fresh run folder, and returns the output
read back. Started again on the same checkpoint, a job resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators.messages import decode
from sluice.plans.warehouse import Warehouse
from sluice.plans.workspace import new_run_dir
from sluice.sources.tables import BATCH_BYTES, read_table, stream_table
from sluice.streaming import activity, balances, records, statuses, upserts

SUBSCRIBED = ["member-signin", "order-status"]
MICRO_BATCH = {"processingTime": "3 seconds"}

RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, "
                 "timestamp_type int, key string, value string")

TOPIC_VALUES_SQL = """
SELECT DISTINCT topic, "partition", "offset", value FROM topic_records
WHERE topic IN ('member-signin', 'order-status')
"""

CONSUMED_SQL = "SELECT DISTINCT * FROM topic_records"

ARCHIVED_BY_DAY_SQL = """
SELECT DISTINCT *, strftime("timestamp", '%Y-%m-%d') AS day FROM topic_records
"""

STREAM_UPSERT_SQL = """
SELECT incr_pk, login_name, grade, points, is_vip, balance, data_status, update_time FROM (
  SELECT *, row_number() OVER (PARTITION BY incr_pk ORDER BY change_id DESC) AS rn FROM account_updates)
WHERE rn = 1
"""

POINTS_BALANCE_SQL = r"""
WITH entries AS (
  SELECT DISTINCT "partition", "timestamp", key, value FROM topic_records WHERE topic = 'points-ledger'),
parsed AS (SELECT try_cast(regexp_extract(value, '^(-?[0-9]+)\|(-?[0-9]+)\|', 1) AS BIGINT) AS account_id,
                  try_cast(regexp_extract(value, '^(-?[0-9]+)\|(-?[0-9]+)\|', 2) AS INTEGER) AS delta FROM entries)
SELECT account_id, count(*) AS n_entries, sum(delta) AS balance FROM parsed
WHERE account_id IS NOT NULL AND delta IS NOT NULL GROUP BY 1
"""


ORDER_STATUS_SQL = r"""
WITH parsed AS (
  SELECT "timestamp" AS t, "partition" AS p, "offset" AS o, try_cast(value AS JSON) AS j
  FROM topic_records WHERE topic = 'order-status'),
usable AS (
  SELECT *, j->>'$.order_no' AS order_no, j->>'$.status' AS status, j->>'$.amount' AS amount FROM parsed
  WHERE json_type(j, '$.order_no') = 'VARCHAR' AND json_type(j, '$.status') = 'VARCHAR' AND json_type(j, '$.amount') = 'VARCHAR')
SELECT order_no, status, try_cast(amount AS DECIMAL(12, 2)) AS amount, t AS changed_at FROM usable
WHERE order_no <> '' AND status <> '' AND regexp_full_match(amount, '[0-9]{1,10}\.[0-9]{2}')
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY t DESC, p DESC, o DESC) = 1
"""

LIVE_ACTIVITY_SQL = """
SELECT topic, date_trunc('hour', "timestamp")::TIMESTAMP AS hour_start, count(*) AS n_records,
       count(DISTINCT key) AS n_members
FROM (SELECT DISTINCT * FROM topic_records) GROUP BY 1, 2
"""


def _messages(spark: SparkSession, root: str, broker: DataFrame | None, **options) -> tuple[DataFrame, bool]:
    """The stream of messages, and whether it can hold copies: an archive can, a broker sends each offset once."""
    if broker is not None:
        return decode(broker), False
    return stream_table(spark, root, "topic_records", **options), True


def topic_values(spark: SparkSession, root: str, trigger: dict | None = None,
                 broker: DataFrame | None = None) -> DataFrame:
    """Values of member-signin and order-status records, in 3-second micro-batches.

    ``broker``, a stream from ``sources.kafka``, takes the place of the archive.
    """
    run = new_run_dir(spark, "topic_values")
    source, copies = _messages(spark, root, broker)
    records.topic_values(source, SUBSCRIBED, f"{run}/out", f"{run}/checkpoint", copies, trigger or MICRO_BATCH)
    return spark.read.schema("topic string, partition int, offset bigint, value string").parquet(f"{run}/out")


def consume_and_commit(spark: SparkSession, root: str, run_dir: str | None = None,
                       broker: DataFrame | None = None) -> DataFrame:
    """Every record once, consumed from the earliest offsets with progress
    committed after each processed batch.

    ``broker``, a stream from ``sources.kafka``, takes the place of the archive.
    """
    run = run_dir or new_run_dir(spark, "consume_and_commit")
    source, copies = _messages(spark, root, broker, maxBytesPerTrigger=BATCH_BYTES)
    records.archive_records(source, f"{run}/out", f"{run}/checkpoint", dedupe=copies)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{run}/out")


def archive_topic_records(spark: SparkSession, root: str, run_dir: str | None = None,
                          broker: DataFrame | None = None) -> DataFrame:
    """Every record once in a folder partitioned by day, across restarts.

    ``broker``, a stream from ``sources.kafka``, takes the place of the archive.
    """
    run = run_dir or new_run_dir(spark, "archive_topic_records")
    source, copies = _messages(spark, root, broker, maxBytesPerTrigger=BATCH_BYTES)
    records.archive_records(source, f"{run}/archive", f"{run}/checkpoint", by_day=True, dedupe=copies)
    return spark.read.schema(RECORD_SCHEMA + ", day string").parquet(f"{run}/archive")


def stream_upsert_sink(spark: SparkSession, root: str) -> DataFrame:
    """Change rows streamed into a keyed target, the greatest change_id winning."""
    run = new_run_dir(spark, "stream_upsert_sink")
    wh = Warehouse(spark, f"{run}/warehouse")
    changes = stream_table(spark, root, "account_updates")
    upserts.upsert_stream(changes, wh, "accounts_latest", "incr_pk", "change_id", f"{run}/checkpoint")
    cols = [c for c in read_table(spark, root, "account_updates").columns if c != "change_id"]
    return wh.read("accounts_latest").select(*cols)


def points_balance(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Points of every account from the stream of ledger messages, retried messages counting once.

    Messages that are no ledger entry are set aside, see ``balances.malformed_records``.
    """
    run = run_dir or new_run_dir(spark, "points_balance")
    ledger = stream_table(spark, root, "topic_records", maxBytesPerTrigger=BATCH_BYTES).where("topic = 'points-ledger'")
    # keys and values as a broker delivers them
    ledger = ledger.withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
    balances.keep_balances(ledger, run)
    return balances.balances(spark, run)


def order_status_now(spark: SparkSession, root: str, run_dir: str | None = None,
                     broker: DataFrame | None = None) -> DataFrame:
    """The current status of every order from the stream of status messages, however late some come.

    Messages that tell no status are set aside, see ``statuses.broken_messages``.
    ``broker``, a stream from ``sources.kafka``, takes the place of the archive.
    """
    run = run_dir or new_run_dir(spark, "order_status_now")
    source, _ = _messages(spark, root, broker, maxBytesPerTrigger=BATCH_BYTES)
    statuses.keep_statuses(source.where("topic = 'order-status'"), run)
    return statuses.statuses(spark, run)


def live_activity(spark: SparkSession, root: str, run_dir: str | None = None,
                  broker: DataFrame | None = None) -> DataFrame:
    """Messages and different members per topic and hour, past hours corrected when late messages arrive.

    ``broker``, a stream from ``sources.kafka``, takes the place of the archive.
    """
    run = run_dir or new_run_dir(spark, "live_activity")
    source, _ = _messages(spark, root, broker, maxBytesPerTrigger=BATCH_BYTES)
    activity.follow_activity(source, run)
    return activity.activity(spark, run)
