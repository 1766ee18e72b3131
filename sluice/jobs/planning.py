"""Preparing the first load of source tables: how to read them in parallel, and what their columns hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.sources.slicing import balanced_cuts, half_open_predicates
from sluice.sources.tables import read_table

PARTS = 16
PLANNED, PROFILED = ["accounts", "member_orders"], ["accounts", "member_orders", "couriers", "org_units"]
#: Database types by Spark type; text gets a type by its longest value.
COLUMN_TYPES = {"tinyint": "int", "smallint": "int", "int": "int", "bigint": "bigint", "boolean": "tinyint",
                "timestamp_ntz": "timestamp"}
#: Characters up to which text fits into a row of the target database.
LONGEST_VARCHAR = 16_383


def balanced_read_plan(spark: SparkSession, root: str, parts: int = PARTS) -> DataFrame:
    """Conditions that split each table into parts of nearly equal row count, ready for a parallel database read.

    The conditions cover every possible key, so rows added later are read too.
    """
    plans = []
    for name in PLANNED:
        keys = read_table(spark, root, name).select("incr_pk")
        cuts = balanced_cuts(keys, "incr_pk", parts)
        conditions = F.array(*map(F.lit, half_open_predicates("incr_pk", cuts)))
        # the number of cuts up to a key is its part
        part = reduce(lambda a, b: a + b, [(F.col("incr_pk") >= F.lit(c)).cast("int") for c in cuts], F.lit(0))
        counts = keys.groupBy(part.alias("part_no")).agg(F.count("*").alias("n_rows"))
        listed = spark.range(parts).select(F.col("id").cast("int").alias("part_no"))
        plans.append(listed.join(counts, "part_no", "left").select(
            F.lit(name).alias("tbl_name"), "part_no", F.get(conditions, F.col("part_no")).alias("condition"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
    return reduce(DataFrame.unionByName, plans)


def profile(rows: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: nulls, exact distinct values, longest text and a fitting database type.

    All columns are counted in one pass over the table.
    """
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for i, (column, kind) in enumerate(rows.dtypes):
        length = F.max(F.char_length(column)) if kind == "string" else F.lit(None).cast("int")
        counts += [F.count(column).alias(f"held_{i}"), F.count_distinct(column).alias(f"distinct_{i}"),
                   length.alias(f"length_{i}")]
    lines = []
    for i, (column, kind) in enumerate(rows.dtypes):
        length = F.col(f"length_{i}")
        text = F.when(length > LONGEST_VARCHAR, "longtext").otherwise(
            F.concat(F.lit("varchar("), F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)), F.lit(")")))
        lines.append(F.struct(
            F.lit(name).alias("tbl_name"), F.lit(i + 1).alias("position"), F.lit(column).alias("column_name"), "n_rows",
            (F.col("n_rows") - F.col(f"held_{i}")).alias("n_nulls"), F.col(f"distinct_{i}").alias("n_distinct"),
            length.alias("max_length"), (text if kind == "string" else F.lit(COLUMN_TYPES.get(kind, kind))).alias("column_type")))
    return rows.agg(*counts).select(F.inline(F.array(*lines)))


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the columns of all tables to load, with database types that hold every value."""
    return reduce(DataFrame.unionByName, [profile(read_table(spark, root, name), name) for name in PROFILED])
