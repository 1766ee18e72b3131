"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length 1 and rotated so that the first coordinates
hold most of their spread. Two vectors whose cosine reaches the threshold
differ little in the leading coordinate, so only neighbouring ranges of it
are compared. A comparison adds up products of leading coordinates first and
stops as soon as the lengths of the remaining parts show that the cosine
can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sluice.llm.cells import deal_into_cells
from sluice.operators.graph import components
from sluice.llm.unions import unite
from sluice.plans.workspace import materialize

#: Coordinates added per step, rows and pairs handled at once, most vectors of a cell, slack for rounding.
STEP, BLOCK_ROWS, BLOCK_PAIRS, CELL_ROWS, SLACK = 8, 128, 1 << 17, 4_096, 1e-9


def usable(vector):
    """Whether a vector is not null, has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _scaled(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes (columns) of all vectors with ``size`` components, largest spread first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                unit = _scaled(_matrix(batch["vector"]))
                total += unit.T @ unit
        yield pd.DataFrame({"at": np.arange(size * size), "value": total.ravel()})

    own = vectors.where(F.size("vector") == size).select("vector")
    sums = own.mapInPandas(products, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in sums.collect():
        total[row["at"]] = row["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``left`` and j of ``right``, both of length 1, whose product can reach ``least``."""
    size = left.shape[1]
    rest = [np.sqrt(np.maximum(0, np.cumsum((m**2)[:, ::-1], axis=1)[:, ::-1])) for m in (left, right)]
    rest = [np.hstack([r, np.zeros((len(r), 1))]) for r in rest]
    upto = min(STEP, size)
    sums = left[:, :upto] @ right[:, :upto].T
    i, j = np.nonzero(sums + np.outer(rest[0][:, upto], rest[1][:, upto]) >= least - SLACK)
    kept = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(i), BLOCK_PAIRS):
        a, b = i[at : at + BLOCK_PAIRS], j[at : at + BLOCK_PAIRS]
        total = sums[a, b]
        for low in range(upto, size, STEP):
            high = min(low + STEP, size)
            total = total + np.einsum("ij,ij->i", left[a, low:high], right[b, low:high])
            able = total + rest[0][a, high] * rest[1][b, high] >= least - SLACK
            a, b, total = a[able], b[able], total[able]
        kept.append((a, b))
    return tuple(np.concatenate(x) for x in zip(*kept, strict=True))


def linked_in_cell(rows: pd.DataFrame, axes: np.ndarray, least: float) -> pd.DataFrame:
    """Links of one cell: for each linked node its number of links and the smallest row it hangs together with."""
    raw = _matrix(rows["vector"])
    norms = np.sqrt(np.einsum("ij,ij->i", raw, raw))
    turned = _scaled(raw) @ (axes if axes.shape[0] == raw.shape[1] else np.eye(raw.shape[1]))
    nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    guest, part = rows["guest"].to_numpy(), rows["part"].to_numpy()
    alone = rows["one"].iloc[0] == rows["two"].iloc[0]
    labels, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for start in range(0, len(rows), BLOCK_ROWS):
        i, j = close_pairs(turned[start : start + BLOCK_ROWS], turned[start:], least)
        i, j = i + start, j + start
        own = (i < j) & ~(guest[i] & guest[j]) & (alone | (part[i] != part[j]))
        i, j = i[own], j[own]
        for at in range(0, len(i), BLOCK_PAIRS):
            a, b = i[at : at + BLOCK_PAIRS], j[at : at + BLOCK_PAIRS]
            true = np.einsum("ij,ij->i", raw[a], raw[b]) / (norms[a] * norms[b]) >= least
            a, b = a[true], b[true]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            unite(labels, a, b)
    found = links > 0
    return pd.DataFrame({"node": nodes[found], "links": links[found], "root": nodes[labels[found]]})


def linked_vectors(rows: DataFrame, folder: str, id_col: str = "vec_id", vector_col: str = "embedding",
                   group_col: str = "label", least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same group whose cosine is ``least_cosine`` or more.

    Returns one row per vector: its id, ``n_links`` (other vectors linked to
    it directly) and ``component_id`` (the smallest id reachable over links,
    itself included). Vectors that are null or zero or hold a null or
    non-finite component, and rows with a null id or group, link with
    nothing; nor do vectors of different length. Equal vectors are compared
    once and counted as often as they occur. ``folder`` is a fresh shared
    folder. Cosines are compared in double precision.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("grp"))
    able = rows.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("grp").isNotNull())
    nodes = able.groupBy("grp", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = materialize(nodes, f"{folder}/nodes")
    most = nodes.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"))
    axes = principal_axes(nodes, most["size"])
    first = axes[:, 0]

    @pandas_udf("double")
    def lead(vectors: pd.Series) -> pd.Series:
        return pd.Series([float(_scaled(np.asarray(v, np.float64)[None, :])[0] @ first) if len(v) == len(first)
                          else float(_scaled(np.asarray(v, np.float64)[None, :])[0, 0]) for v in vectors])

    # a cosine of c leaves unit vectors a distance of sqrt(2 - 2c) at most, in every coordinate
    width = float(np.sqrt(max(0.0, 2 - 2 * least_cosine))) + 1e-6
    ranges = nodes.withColumn("size", F.size("vector")).withColumn("own", F.floor(lead("vector") / width))
    ranges = ranges.withColumn("range", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    ranges = ranges.withColumn("guest", F.col("own") != F.col("range")).drop("own")
    keys = ["grp", "size", "range"]
    cells = deal_into_cells(ranges, keys, "node", CELL_ROWS).groupBy(*keys, "one", "two")
    found = cells.applyInPandas(lambda part: linked_in_cell(part, axes, least_cosine),
                                "node bigint, links bigint, root bigint")
    found = materialize(found, f"{folder}/found")
    groups = components(found.select("node", "root"), f"{folder}/links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(links, "node", "left").join(groups, "node", "left")
    nodes = nodes.select("grp", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id"))
    known = able.join(nodes, ["grp", "vector"]).select("id", "n_links", "component_id")
    return rows.select("id").join(known, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
