"""Message-log operators: decoding, de-duplication, offsets and replay.

A record is identified by ``(topic, partition, offset)``. Records with the
same key, value and time at different offsets (producer retries) are
different records; rows repeated with the same identity are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

RECORD_ID = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]


def decode(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) to the string record schema."""
    return kafka_rows.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def dedupe(records: DataFrame) -> DataFrame:
    """One row per record identity (copies archived twice collapse)."""
    return records.dropDuplicates(RECORD_ID)


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: last offset, next offset to read, distinct records."""
    return records.groupBy("topic", "partition").agg(
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("n_records"),
    ).select("topic", "partition", "last_offset", (F.col("last_offset") + 1).alias("next_offset"), "n_records")


def stored_offsets(records: DataFrame, before) -> DataFrame:
    """Per partition, ``1 + max(offset)`` of records with ``timestamp < before``.

    Partitions without such a record are absent (they start at the earliest offset).
    """
    return records.where(F.col("timestamp") < before).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")
    )


def replay_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's stored ``next_offset``.

    Position is decided by offset only. ``starts`` has one row per topic
    partition, a number that the brokers' configuration bounds, and is sent to
    all executors, so that no record is shuffled by its few partitions.
    """
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.where(keep).select(*records.columns)


def kafka_source_options(servers: str, topics: list[str] | None = None, starting: str = "earliest",
                         assign: str | None = None, security: dict | None = None) -> dict:
    """Options for ``readStream.format("kafka")``.

    ``assign`` with a ``startingOffsets`` JSON starts each partition at a
    stored offset; ``security`` passes ``kafka.security.protocol``,
    ``kafka.sasl.mechanism`` and ``kafka.sasl.kerberos.service.name``.
    """
    opts = {"kafka.bootstrap.servers": servers, "startingOffsets": starting}
    if assign:
        opts["assign"] = assign
    else:
        opts["subscribe"] = ",".join(topics or [])
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts


def starting_offsets_json(starts_rows: list[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON from ``(topic, partition, next_offset)`` rows."""
    import json

    out: dict[str, dict[str, int]] = {}
    for topic, part, off in starts_rows:
        out.setdefault(topic, {})[str(part)] = int(off)
    return json.dumps(out)


def kafka_sink_options(servers: str, topic: str | None = None, acks: str = "all", security: dict | None = None) -> dict:
    """Options for ``write.format("kafka")``: every replica acknowledges each record.

    Without a ``topic``, each row's own ``topic`` column names it.
    """
    opts = {"kafka.bootstrap.servers": servers, "kafka.acks": acks}
    if topic:
        opts["topic"] = topic
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts


def replay_backlog(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Per topic partition: where a replay starts, the last offset, and records to read, copies once."""
    offsets = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    backlog = replay_from(records, starts).groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("n_backlog")
    )
    return (
        offsets.join(starts, ["topic", "partition"], "left")
        .join(backlog, ["topic", "partition"], "left")
        .select(
            "topic", "partition",
            F.coalesce("next_offset", "first_offset").alias("start_offset"),
            "last_offset",
            F.coalesce("n_backlog", F.lit(0)).alias("n_backlog"),
        )
    )
