"""Sums over every node of a hierarchy and all nodes below it.

Each round doubles the distance covered: a node hands the sum of the levels
it knows to its ancestor that far up, and then points twice as far. A line of
several hundred levels takes about ten rounds. Nodes on a cycle are below each
other; they are found as the only ones that pointers still reach once further
rounds don't thin them out, and share one total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from sluice.operators.graph import components
from sluice.plans.workspace import materialize, remove_own_folder


def _written(state: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """One round, written and read back, and how many of its nodes still point upwards."""
    seen = Observation()
    moving = F.count(F.when(F.col("up").isNotNull(), 1)).alias("moving")
    return materialize(state.observe(seen, moving), folder), int(seen.get["moving"])


def subtree_totals(nodes: DataFrame, values: list[str], folder: str, node: str = "node_id",
                   parent: str = "parent_id") -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node and all nodes below it, each node counted once.

    ``nodes`` has one row per node; null values count as 0. A parent that is
    no node ends the path upwards. Sums keep the type of the values, so cast
    them wide enough before. ``folder`` is a fresh shared folder for the
    rounds.
    """
    spark, types = nodes.sparkSession, dict(nodes.dtypes)
    filled = [F.coalesce(v, F.lit(0)).cast(types[v]).alias(v) for v in values]
    own = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p"), *filled)
    known = own.select(F.col("n").alias("p"), F.col("n").alias("up"))
    own, moving = _written(own.join(known, "p", "left").select("n", "up", *values), f"{folder}/round_0")
    state, turn, before, targets = own, 0, None, None
    while moving:
        # every path that ends stops at a different distance; once no row stops, all that move lead to cycles
        if moving == before:
            reached = state.agg(F.count_distinct("up")).first()[0]
            if reached == targets:
                break
            targets = reached
        before, turn = moving, turn + 1
        handed = state.where("up IS NOT NULL").groupBy(F.col("up").alias("n")).agg(
            *(F.sum(v).alias(f"{v}_") for v in values))
        further = state.where("up IS NOT NULL").select(F.col("n").alias("up"), F.col("up").alias("next"))
        sums = [(F.col(v) + F.coalesce(f"{v}_", F.lit(0))).cast(types[v]).alias(v) for v in values]
        step = state.join(further, "up", "left").join(handed, "n", "left")
        state, moving = _written(step.select("n", F.col("next").alias("up"), *sums), f"{folder}/round_{turn}")
        if turn > 1:
            remove_own_folder(spark, f"{folder}/round_{turn - 1}")
    if not moving:
        return state.select(F.col("n").alias(node), *values)
    on_cycle = state.where("up IS NOT NULL").select(F.col("up").alias("n")).distinct()
    links = own.join(on_cycle, "n", "left_semi").select("n", "up")
    cycles = components(links, f"{folder}/cycles").withColumnRenamed("node", "n")
    cycles = materialize(on_cycle.join(cycles, "n", "left").select("n", F.coalesce("component", "n").alias("cycle")),
                         f"{folder}/on_cycle")
    # a cycle's total: its own nodes, and what hangs off them
    hanging = own.select("n", "up").join(cycles.select("n"), "n", "left_anti").join(state.drop("up"), "n")
    hanging = hanging.join(cycles.select(F.col("n").alias("up"), "cycle"), "up").select("cycle", *values)
    parts = own.join(cycles, "n").select("cycle", *values).unionByName(hanging)
    shared = parts.groupBy("cycle").agg(*(F.sum(v).cast(types[v]).alias(f"{v}_") for v in values))
    totals = state.join(cycles.join(shared, "cycle"), "n", "left")
    return totals.select(F.col("n").alias(node), *(F.coalesce(f"{v}_", v).alias(v) for v in values))
