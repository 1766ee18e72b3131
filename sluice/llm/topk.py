"""Exact top-k search by inner product over impact-ordered postings.

Vectors are spread over shards. A shard's index holds, for every dimension,
posting segments of vectors with a similar value. For a query, each vector
earns in each dimension the non-negative impact by which it exceeds the
worst value there; segments are processed one by one, highest quantised
impact first. What the segments still to come can add bounds every score, so
vectors that can't reach the k-th best score are proven out, and the rest
are scored exactly from their vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, impact levels of a dimension.
SHARD_ROWS, LEVELS = 16_384, 16
#: Proofs are tried after each such share of the segments; exact scoring starts once so few vectors remain.
PROOF_SHARE, FEW_LEFT = 0.1, 0.05


class ImpactIndex:
    """Posting segments of integer vectors: per dimension and value level, the rows in it and their values."""

    def __init__(self, values: np.ndarray) -> None:
        self.values, self.segments = values, []
        for column in values.T:
            low, high = int(column.min()), int(column.max())
            levels = (column - low) * LEVELS // (high - low + 1)
            order = np.argsort(levels, kind="stable")
            ends = np.searchsorted(levels[order], np.arange(LEVELS + 1))
            parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True) if a < b]
            self.segments.append([(rows, column[rows], int(column[rows].min()), int(column[rows].max()))
                                  for rows in parts])

    def _in_order(self, query: np.ndarray) -> list[tuple]:
        """``(-impact, dimension, rows, values, base, drop)`` by descending highest impact.

        The impact of a value is what it earns above ``base``, the worst value
        of its dimension; ``drop`` is by how much the dimension's highest
        impact still to come falls once the segment is done.
        """
        lists = []
        for dim, weight in enumerate(query.tolist()):
            if not weight:
                continue
            own = self.segments[dim]
            base = weight * (own[0][2] if weight > 0 else own[-1][3])
            best = [(weight * (high if weight > 0 else low) - base, rows, values) for rows, values, low, high in own]
            best = best[::-1] if weight > 0 else best
            after = [impact for impact, _, _ in best[1:]] + [0]
            lists.append([(-impact, dim, rows, values, base, impact - then)
                          for (impact, rows, values), then in zip(best, after, strict=True)])
        return list(heapq.merge(*lists, key=lambda s: s[:2]))

    def best(self, query: np.ndarray, k: int, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows with their exact scores, the ``k`` best and all their ties among them; ``skip`` is left out."""
        count = len(self.values)
        wanted = min(k + (skip is not None), count)
        segments = self._in_order(query)
        earned, able = np.zeros(count, np.int64), np.arange(count)
        to_come = sum(drop for *_, drop in segments)
        few, pace = max(4 * k, int(count * FEW_LEFT)), max(1, int(len(segments) * PROOF_SHARE))
        for turn, (_, dim, rows, values, base, drop) in enumerate(segments, 1):
            earned[rows] += values * query[dim] - base
            to_come -= drop
            if turn % pace == 0:
                bar = np.partition(earned, count - wanted)[count - wanted]
                able = np.flatnonzero(earned + to_come >= bar)
                if len(able) <= few:
                    break
        if skip is not None:
            able = able[able != skip]
        return able, self.values[able] @ query


def _answer(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k best rows of each shard for every query.

    A shard's vectors come first and are indexed once; its queries follow, in
    batches, so that a task holds one shard and a batch of queries at a time.
    """
    shard, held, index = None, [], None
    for batch in batches:
        for (*own, asked), rows in batch.groupby(["size", "shard", "asked"]):
            if own != shard:
                shard, held, index = own, [], None
            if not asked:
                held.append(rows[["vec_id", "vector"]])
                continue
            if index is None and held:
                vectors, held = pd.concat(held), []
                ids, index = vectors["vec_id"].to_numpy(), ImpactIndex(np.stack(vectors["vector"].to_numpy()))
                place = {v: i for i, v in enumerate(ids.tolist())}
            found = []
            for query_id, vector in zip(rows["vec_id"], rows["vector"], strict=True) if index else ():
                able, scores = index.best(np.asarray(vector), k, place.get(query_id))
                order = np.lexsort((ids[able], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[able[order]], "score": scores[order]}))
            if found:
                yield pd.concat(found)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all rows but its own.

    Both frames hold an integer id and an array of bigint components.
    Returns ``query_id, rank, vec_id, score``, ties going to the smaller id;
    all rows if there are fewer than ``k``. Vectors that are null or hold
    nulls and rows with a null id take no part, and a query meets only
    vectors of its own length.
    """
    def prepared(frame):
        able = frame.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
        able = able.where(F.forall("vector", lambda x: x.isNotNull()) & F.col("vec_id").isNotNull())
        return able.withColumn("size", F.size("vector"))

    rows, queries = prepared(rows), prepared(queries)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    # every vector goes to one shard, and the queries to all of them
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = rows.withColumns({"shard": own, "asked": F.lit(False)})
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = queries.withColumns({"shard": every, "asked": F.lit(True)})
    placed = dealt.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("size", "shard", "asked")
    found = placed.mapInPandas(lambda batches: _answer(batches, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
