"""A Bloom filter built and probed with DataFrame operations.

The filter is a table of 64-bit words ``(word_idx, bits)``. Building
explodes each key into ``k`` bit positions and ORs them per word with a
partial aggregate; probing explodes each probe the same way and joins on
``word_idx``. The fields of a key are hashed one after another (not
concatenated), so ``("ab", "c")`` and ``("a", "bc")`` are different keys.

Positions use double hashing: ``(h1 + i * h2) mod m`` for ``i < k`` with two
independent 64-bit xxHash values of the key.

The filter takes about ``1.2`` bytes per key at a 1% error rate. Spark
decides by its measured size whether it is broadcast to the probe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

# Seed of the second hash, which gives the step between positions.
_STEP_SEED = 0x2545F491


@dataclass(frozen=True)
class BloomSpec:
    m: int  # bits
    k: int  # positions per key

    @classmethod
    def sized(cls, n: int, p: float) -> "BloomSpec":
        """``m = ceil(-n ln p / (ln 2)^2)`` and ``k = max(1, round(m / n * ln 2))``."""
        n = max(n, 1)
        m = max(1, math.ceil(-n * math.log(p) / (math.log(2) ** 2)))
        k = max(1, round(m / n * math.log(2)))
        return cls(m, k)

    @property
    def words(self) -> int:
        return -(-self.m // 64)

    @property
    def size_bytes(self) -> int:
        return self.words * 16


def positions(fields: list[Column], spec: BloomSpec) -> Column:
    """Array of the key's ``k`` bit positions in ``[0, m)``."""
    first = F.pmod(F.xxhash64(*fields), F.lit(spec.m))
    step = (
        F.pmod(F.xxhash64(*fields, F.lit(_STEP_SEED)), F.lit(max(spec.m - 1, 1))) + 1
        if spec.m > 1 else F.lit(0).cast("bigint")
    )
    idx = F.sequence(F.lit(0).cast("bigint"), F.lit(spec.k - 1).cast("bigint"))
    return F.transform(idx, lambda i: F.pmod(first + i * step, F.lit(spec.m)))


def _all_present(fields: list[Column]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & f.isNotNull()
    return cond


def build(keys: DataFrame, fields: list[str], spec: BloomSpec) -> DataFrame:
    """The filter over keys whose fields are all non-null: every word, zero or not."""
    cols = [F.col(f) for f in fields]
    pos = keys.where(_all_present(cols)).select(F.explode(positions(cols, spec)).alias("p"))
    words = pos.groupBy(F.floor(F.col("p") / 64).cast("bigint").alias("word_idx")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 64).cast("int"))).alias("bits")
    )
    every = keys.sparkSession.range(spec.words).withColumnRenamed("id", "word_idx")
    return every.join(words, "word_idx", "left").select(
        "word_idx", F.coalesce(F.col("bits"), F.lit(0).cast("bigint")).alias("bits")
    )


def probe(probes: DataFrame, fields: list[str], ids: list[str], bloom: DataFrame, spec: BloomSpec) -> DataFrame:
    """``ids`` plus ``might_contain`` for every probe row.

    False means the key was certainly not inserted; a probe with a NULL
    field is never contained.
    """
    cols = [F.col(f) for f in fields]
    present = _all_present(cols)
    exploded = probes.where(present).select(*ids, F.explode(positions(cols, spec)).alias("p")).select(
        *ids, F.floor(F.col("p") / 64).cast("bigint").alias("word_idx"), (F.col("p") % 64).cast("int").alias("bit")
    )
    hits = exploded.join(bloom, "word_idx").select(
        *ids, (F.call_function("shiftrightunsigned", F.col("bits"), F.col("bit")).bitwiseAND(F.lit(1)) == 1).alias("hit")
    )
    tested = hits.groupBy(*ids).agg(F.bool_and("hit").alias("might_contain"))
    absent = probes.where(~present).select(*ids, F.lit(False).alias("might_contain"))
    return tested.unionByName(absent)
