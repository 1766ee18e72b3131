"""Groups of people that are as fine as possible but never small."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from sluice.plans.workspace import materialize


def finest_groups(cells: DataFrame, values: list[str], count: str, least: int, folder: str) -> DataFrame:
    """Cut cells into groups of at least ``least`` people that no further cut along one value could divide.

    A cell is a combination of whole-number ``values`` with its ``count`` of
    people. Every group is cut where its halves are most alike, all groups at
    once in each written round, until none can be cut. Adds ``group``, a text
    that names the cuts taken. Fewer than ``least`` people give no groups.
    """
    is_open = cells.withColumns({"group": F.lit(""), "open": F.lit(True)})
    rounds = []
    while True:
        sides = is_open.select("group", count, F.posexplode(F.array(*(F.col(v).cast("bigint") for v in values))).alias("axis", "upto"))
        sides = sides.groupBy("group", "axis", "upto").agg(F.sum(count).alias("n"))
        along = Window.partitionBy("group", "axis")
        below = F.sum("n").over(along.orderBy("upto"))
        smaller = F.least(below, F.sum("n").over(along) - below)
        cuts = sides.withColumn("smaller", smaller).where(F.col("smaller") >= least)
        cuts = cuts.groupBy("group").agg(F.max_by(F.struct("axis", "upto"), F.struct("smaller", "axis", "upto")).alias("cut"))
        value = F.get(F.array(*(F.col(v).cast("bigint") for v in values)), F.col("cut.axis"))
        side = F.when(value <= F.col("cut.upto"), "0").when(value > F.col("cut.upto"), "1").otherwise("")
        cut = is_open.drop("open").join(cuts, "group", "left").select(
            *cells.columns, F.concat("group", side).alias("group"), F.col("cut").isNotNull().alias("open"))
        cut = materialize(cut, f"{folder}/round_{len(rounds)}")
        rounds.append(cut.where("NOT open"))
        is_open = cut.where("open")
        if is_open.isEmpty():
            break
    people = F.sum(count).over(Window.partitionBy("group"))
    found = reduce(DataFrame.unionAll, rounds).drop("open")
    return found.withColumn("__people", people).where(F.col("__people") >= least).drop("__people")
