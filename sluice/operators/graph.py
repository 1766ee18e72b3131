"""Connected components of a link table, computed as Spark joins.

Alternates the "large star" and "small star" steps: every node hangs its
neighbours under the smallest node it can see until each component is one
star. No neighbour list is ever gathered, so a node with very many links
costs no more than its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.plans.workspace import materialize, remove_own_folder


def _hang_under_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a``, and ``a``, to the smallest node around ``a``."""
    roots = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("root"))
    joined = links.join(roots, "a")
    return joined.select(F.explode(F.array("a", "b")).alias("node"), "root").where("node > root")


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``, the component being its smallest node.

    ``edges`` has two columns of integer node ids. Rounds are written under
    ``folder``, a fresh folder shared by all executors, so that lost
    executors cost one round at most. Links with a null end and links of a
    node to itself say nothing and are left out; a node without other links
    has no row.
    """
    spark = edges.sparkSession
    a, b = edges.columns[:2]
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct()
    links = materialize(links, f"{folder}/round_0")
    turn, seen = 0, None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("root"))
        large = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = _hang_under_smallest(large.distinct())
        links = materialize(small.select(F.col("node").alias("a"), F.col("root").alias("b")).distinct(),
                            f"{folder}/round_{turn}")
        if turn > 1:
            remove_own_folder(spark, f"{folder}/round_{turn - 2}")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
