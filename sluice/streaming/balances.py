"""Running balances from a stream of ledger messages of the form ``account|delta|reason``.

A producer that retries sends an entry again at another offset. The stream
therefore remembers the content of every entry, not its offset: a digest in
the state store, spread by its hash, so that a busy account is no burden. The
entries that are new go into one sum per account and micro-batch. A batch
that is processed again after a failure replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.common import drain, use_state_store, with_trigger

ENTRY = r"^(-?[0-9]+)\|(-?[0-9]+)\|"
SUMS = "account_id bigint, n_entries bigint, balance bigint"
MALFORMED = "topic string, partition int, offset bigint"


def ledger_entries(records: DataFrame) -> DataFrame:
    """Split record values (text or bytes) into ``account_id`` and ``delta``.

    Both are null in values that don't read ``account|delta|reason`` with
    numbers that fit 64 and 32 bits. Records without a value are left out.
    """
    value = F.col("value").cast("string")
    part = lambda i, kind: F.regexp_extract(value, ENTRY, i).try_cast(kind)
    rows = records.where("value IS NOT NULL").withColumns({"account_id": part(1, "bigint"), "delta": part(2, "int")})
    valid = F.col("account_id").isNotNull() & F.col("delta").isNotNull()
    return rows.withColumns({c: F.when(valid, F.col(c)) for c in ("account_id", "delta")})


def keep_balances(records: DataFrame, folder: str, trigger: dict | None = None, run: bool = True,
                  state_store: str | None = "rocksdb") -> StreamingQuery:
    """Add up a stream of ledger records under ``folder``; a restart on the same folder goes on where it stopped.

    Records of a partition that are equal in time, key and value count once,
    however late they come. Malformed records are listed beside the sums, see
    ``balances`` and ``malformed_records``.
    """
    rows = ledger_entries(records)
    bad = F.col("account_id").isNull()
    # of malformed records every offset is listed, of entries the content counts
    digest = F.sha2(F.col("value").cast("binary"), 256)
    rows = rows.withColumns({"digest": digest, "place": F.when(bad, F.col("offset"))})
    new = rows.dropDuplicates(["topic", "partition", "timestamp", "key", "digest", "place"])

    def add_up(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("topic", "partition", "offset", "account_id", "delta").persist()
        sums = batch.where("account_id IS NOT NULL").groupBy("account_id").agg(
            F.count("*").alias("n_entries"), F.sum("delta").alias("balance"))
        sums.write.mode("overwrite").parquet(f"{folder}/sums/batch={batch_id}")
        malformed = batch.where("account_id IS NULL").select("topic", "partition", "offset")
        malformed.write.mode("overwrite").parquet(f"{folder}/malformed/batch={batch_id}")
        batch.unpersist()

    writer = new.writeStream.foreachBatch(add_up).option("checkpointLocation", f"{folder}/checkpoint")
    with use_state_store(records.sparkSession, state_store):
        query = with_trigger(writer, trigger).start()
    if run:
        drain(query, trigger)
    return query


def balances(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and balance of each account so far."""
    sums = spark.read.schema(f"{SUMS}, batch bigint").parquet(f"{folder}/sums")
    return sums.groupBy("account_id").agg(F.sum("n_entries").alias("n_entries"), F.sum("balance").alias("balance"))


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic, partition and offset of the records that are no ledger entry."""
    return spark.read.schema(f"{MALFORMED}, batch bigint").parquet(f"{folder}/malformed").drop("batch")
