"""Shared pieces of the streaming jobs: triggers, running to completion, folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluice.plans.workspace import finished_subfolders


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger such as ``{"availableNow": True}`` or ``{"processingTime": "2 seconds"}``."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def drain(query: StreamingQuery, trigger: dict | None) -> None:
    """Wait until everything available has been processed; stop timed queries."""
    if not trigger or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def committed_versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[int]:
    """Numbers of the ``<prefix><n>`` sub-folders of ``folder`` that hold a finished write."""
    return sorted(int(name[len(prefix):]) for name in finished_subfolders(spark, folder, prefix))


def console_preview(df, rows: int = 20, mode: str = "update", trigger: dict | None = None):
    """Print each micro-batch's first ``rows`` rows, for watching a stream by hand."""
    writer = df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    return writer.outputMode(mode).trigger(**(trigger or {"processingTime": "2 seconds"})).start()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def use_state_store(spark: SparkSession, store: str | None) -> Iterator[None]:
    """Choose the state store for queries started inside; None takes the session's.

    ``"rocksdb"`` keeps state on the executors' disks instead of their heap, and
    a micro-batch costs as much as the state it changes. The session's default
    copies the whole state for every batch.
    """
    if store not in (None, "rocksdb"):
        raise ValueError(f"unknown state store {store!r}")
    before = spark.conf.get(STATE_STORE)
    if store:
        spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
