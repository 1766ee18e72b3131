"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; near copies differ in few of them. Two
fingerprints that differ in at most ``max_bits`` bits differ in at most half
as many in one of their two 32-bit halves. Each half therefore gets its own
vantage-point tree: at every level a fingerprint goes to the inner or outer
side by the Hamming distance of its half to a vantage point, and one that
lies so close to the boundary that the triangle inequality can't separate it
from a partner goes to both sides. Every close pair then meets in a leaf,
where it is checked over all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sluice.llm.cells import deal_into_cells
from sluice.operators.graph import components
from sluice.llm.unions import unite
from sluice.llm.words import one_by_one
from sluice.plans.workspace import materialize

#: Seed of the shingle hashes, and the most shingles whose bits are counted at once.
HASH_SEED, COUNTED_AT_ONCE = 42, 1 << 16
#: Fingerprints in a leaf that the trees aim at, the most in one compared set, and the most levels.
LEAF_ROWS, CELL_ROWS, MOST_LEVELS = 2_000, 8_192, 40


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, ASCII white space separates words, and every
    occurrence of a shingle counts. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), COUNTED_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans[at : at + COUNTED_AT_ONCE]]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(spans), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text, shingle_words: int):
    """Column of SimHash fingerprints (bigint) of a text column."""

    @pandas_udf("bigint")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in one_by_one(texts):
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return fingerprints(text)


def _half(fingerprint, half: int):
    """The lower (0) or upper (1) 32 bits, as a bigint."""
    return fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)) if half == 0 else F.shiftrightunsigned(fingerprint, 32)


def _vantage_points(count: int) -> list[int]:
    return [xxhash.xxh32_intdigest(str(level)) for level in range(count)]


def _leaves(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint once for each leaf that may hold a partner of it: ``node, fp, half, leaf``."""
    reach = max_bits // 2
    distance = lambda half, point: F.bit_count(_half(F.col("fp"), half).bitwiseXOR(F.lit(point)))
    points = _vantage_points(MOST_LEVELS)
    middles = [F.percentile_approx(distance(h, p), 0.5) for h in (0, 1) for p in points]
    count, *found = nodes.agg(F.count("*"), *middles).first()
    # each side keeps its half of the rows and those near the boundary
    kept = 0.5 + 0.07 * reach
    levels = min(MOST_LEVELS, math.ceil(math.log(max(1, count / LEAF_ROWS)) / -math.log(min(kept, 0.95))))
    root, none = F.array(F.lit(1).cast("bigint")), F.array().cast("array<bigint>")

    def side(half: int):
        edges = [(m if m is not None else 16) - (reach + 1) // 2 for m in found[half * MOST_LEVELS :][:levels]]

        def step(leaves, level):
            away = F.bit_count(_half(F.col("fp"), half).bitwiseXOR(level["point"]))
            inner = F.when(away <= level["edge"] + reach, F.transform(leaves, lambda k: k * 2)).otherwise(none)
            outer = F.when(away > level["edge"], F.transform(leaves, lambda k: k * 2 + 1)).otherwise(none)
            return F.concat(inner, outer)

        tree = F.array(*(F.struct(F.lit(p).cast("bigint").alias("point"), F.lit(e).alias("edge"))
                         for p, e in zip(points, edges, strict=False)))
        leaves = F.aggregate(tree, root, step) if levels else root
        return F.transform(leaves, lambda k: F.struct(F.lit(half).alias("half"), k.alias("leaf")))

    sides = [side(0), side(1)]
    return nodes.select("node", "fp", F.explode(F.concat(*sides)).alias("at")).select("node", "fp", "at.*")


def linked_in_cell(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For every row the smallest row it is linked to by close pairs of this cell.

    Rows are ordered by their distance to one of them, the vantage point; a
    partner lies at most ``max_bits`` further along.
    """
    away = np.bitwise_count(prints ^ prints[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    prints, away = prints[order], away[order]
    labels = np.arange(len(prints))
    for start in range(0, len(prints), 256):
        stop = min(start + 256, len(prints))
        reach = np.searchsorted(away, away[stop - 1] + max_bits, side="right")
        close = np.bitwise_count(prints[start:stop, None] ^ prints[None, start:reach]) <= max_bits
        left, right = np.nonzero(np.triu(close, 1))
        if len(left):
            unite(labels, left + start, right + start)
    linked = np.empty_like(nodes)
    linked[order] = nodes[order][labels]
    return linked


def simhash_groups(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns one row per document: its id, ``fp`` (bigint) and
    ``component_id``, the smallest id reachable over links, itself included.
    Texts that are null or hold no word have fingerprint 0 and are grouped
    like any other. Rows with a null id are returned with a null component.
    Other columns are not looked at. ``folder`` is a fresh shared folder.
    """
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp"))
    prints = materialize(prints, f"{folder}/prints")
    nodes = prints.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("node"))
    nodes = materialize(nodes, f"{folder}/nodes")

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["node"].to_numpy()
        linked = linked_in_cell(own, rows["fp"].to_numpy().view(np.uint64), max_bits)
        apart = own != linked
        return pd.DataFrame({"a": own[apart], "b": linked[apart]})

    cells = deal_into_cells(_leaves(nodes, max_bits), ["half", "leaf"], "fp", CELL_ROWS)
    cells = cells.select("node", "fp", "half", "leaf", "one", "two").groupBy("half", "leaf", "one", "two")
    found = components(cells.applyInPandas(links, "a bigint, b bigint"), f"{folder}/links")
    groups = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    out = prints.join(groups, "fp", "left")
    return out.select(F.col("id").alias(id_col), "fp",
                      F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
