"""Checked writes into target tables: create, verify, insert, drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.operators.merge import schema_report
from sluice.plans.warehouse import Warehouse

REPORT_SCHEMA = "position int, target_column string, source_column string, same boolean"


class SchemaMismatch(ValueError):
    """The frame's columns do not match the target's by count, order and name.

    ``report`` holds the full position-by-position comparison.
    """

    def __init__(self, message: str, report: list[tuple] | None = None):
        super().__init__(message)
        self.report = report or []


def verify_schema(spark: SparkSession, target: StructType, source: StructType, strict: bool = True) -> DataFrame:
    """Compare column names position by position (types are not compared).

    Returns the report; in strict mode raises ``SchemaMismatch`` after
    building it when any position differs.
    """
    rows = schema_report(target.fieldNames(), source.fieldNames())
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    if strict and not all(r[3] for r in rows):
        bad = [r for r in rows if not r[3]]
        raise SchemaMismatch(f"schema differs at positions {[r[0] for r in bad]}: {bad[:5]}", rows)
    return report


def checked_save(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Create ``name`` from the frame's schema if missing, verify it, insert by position."""
    wh.create_if_missing(name, df.schema)
    verify_schema(wh.spark, wh.schema(name), df.schema, strict=True)
    wh.insert(df, name)
    return wh.read(name)


def drop_table(wh: Warehouse, name: str) -> DataFrame:
    """Drop ``name`` and report whether it existed and whether it is gone."""
    existed, after = wh.drop(name)
    return wh.spark.createDataFrame(
        [(name, existed, after)], "table_name string, existed boolean, exists_after boolean"
    )
