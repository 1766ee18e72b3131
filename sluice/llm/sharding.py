"""Dealing rows into shards that all hold the same mixture of sources.

Within each source rows are put into a seeded random order and get a
fractional rank between 0 and 1. Sorted by that rank, all sources advance at
the same pace, so equal cuts of the order have the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one ranking task should hold.
RANKED_ROWS = 50_000


def _numbered(rows: DataFrame, group: list[str], bucket: str, order: list, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in the order of ``bucket``, then ``order``.

    Buckets are ranked side by side; only their sizes are summed up per
    group, so a group may hold any share of the rows.
    """
    keys = [*group, bucket]
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size_"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*(F.col(k).alias(f"{k}_") for k in keys),
                          F.coalesce(F.sum("size_").over(before), F.lit(0)).alias("start_"))
    same = F.lit(True)
    for key in keys:
        same = same & rows[key].eqNullSafe(starts[f"{key}_"])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    ranked = rows.withColumn(name, place).join(starts, same)
    return ranked.select(*rows.columns, (F.col(name) + F.col("start_")).cast("bigint").alias(name))


def interleave(rows: DataFrame, shards: int = 16, id_col: str = "doc_id", source_col: str = "source",
               seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most, and each shard holds each source
    in proportion. The order depends on ``seed`` and the rows' values alone;
    rows equal in all columns are interchangeable. A null source counts as a
    source of its own, and rows with a null id are dealt like others. Columns
    already named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    buckets = max(1, -(-total // RANKED_ROWS))
    counts = rows.groupBy(F.col(source_col).alias("source_")).agg(F.count("*").alias("of_source"))
    marked = rows.select(F.struct(*names).alias("row"), F.col(source_col).alias("group"),
                         F.xxhash64(F.lit(seed), F.col(id_col)).alias("mixed"), F.xxhash64(*names).alias("whole"))
    marked = marked.withColumn("bucket", F.floor(F.shiftrightunsigned("mixed", 33) * buckets / F.lit(1 << 31)))
    ranked = _numbered(marked, ["group"], "bucket", ["mixed", "whole"], "rank")
    ranked = ranked.join(counts, ranked["group"].eqNullSafe(counts["source_"]))
    ranked = ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("of_source"))
    ranked = ranked.withColumn("all", F.lit(0)).withColumn("span", F.floor(F.col("share") * buckets))
    placed = _numbered(ranked.select("row", "mixed", "whole", "share", "all", "span"), ["all"], "span",
                       ["share", "mixed", "whole"], "place")
    shard = F.floor(F.col("place") * shards / F.lit(max(1, total)))
    # the first place of shard s is the smallest p with p * shards >= s * total
    first = F.ceil(F.col("shard") * F.lit(total) / F.lit(shards))
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*", "shard", (F.col("place") - first).cast("bigint").alias("slot"))
