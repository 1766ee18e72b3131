"""Writing to database tables over JDBC: inserts, checked creation, upserts, deletes.

Rows always travel through Spark's JDBC writer, in parallel, one
transaction per partition. Changes that need the database's own logic
(merge by key, delete, drop) are one statement each, run from the driver
after the rows are staged: an upsert writes the changes to a staging table
in parallel and then issues a single ``MERGE`` (or MySQL's
``INSERT ... ON DUPLICATE KEY UPDATE``), so the whole merge commits at once
and a rerun after a failure applies the same change again harmlessly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.plans.sinks import verify_schema
from sluice.plans.workspace import run_token
from sluice.sources.handles import JdbcSource

WRITE_MODES = ("append", "overwrite")
_NESTED = (T.ArrayType, T.MapType, T.StructType, T.BinaryType, T.DayTimeIntervalType, T.YearMonthIntervalType)


def column_types(schema: T.StructType, widths: dict[str, int] | None = None) -> str:
    """``createTableColumnTypes`` for a schema; nested and binary columns are rejected.

    Text columns named in ``widths`` get that width; others keep the
    database's type for text of any length.
    """
    bad = [f.name for f in schema.fields if isinstance(f.dataType, _NESTED)]
    if bad:
        raise TypeError(f"columns {bad} have types a database table cannot hold")
    return ", ".join(f"{name} VARCHAR({width})" for name, width in (widths or {}).items())


def _quote(name: str, dialect: str) -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def merge_statement(table: str, staging: str, keys: list[str], columns: list[str],
                    update_columns: list[str], dialect: str = "ansi") -> str:
    """One statement merging ``staging`` into ``table`` by ``keys``.

    New keys are inserted with every column; existing keys get only
    ``update_columns`` from the staged row (NULLs included).
    """
    def q(c: str) -> str:
        return _quote(c, dialect)

    cols = ", ".join(q(c) for c in columns)
    if dialect == "mysql":
        updates = ", ".join(f"{q(c)} = VALUES({q(c)})" for c in update_columns)
        return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    updates = ", ".join(f"{q(c)} = s.{q(c)}" for c in update_columns)
    values = ", ".join(f"s.{q(c)}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {updates}" if update_columns else ""
    return (f"MERGE INTO {table} t USING {staging} s ON {on}{matched} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")


@dataclass
class JdbcTarget:
    """Tables of one database as write targets."""

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 1000
    dialect: str = "ansi"

    @property
    def source(self) -> JdbcSource:
        return JdbcSource(self.spark, self.url, self.properties)

    def write(self, df: DataFrame, table: str, mode: str = "append", column_types_ddl: str | None = None) -> None:
        """Append or overwrite ``table`` with the frame; any other mode is rejected."""
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
        writer = df.write.mode(mode).option("batchsize", self.batchsize)
        if column_types_ddl:
            writer = writer.option("createTableColumnTypes", column_types_ddl)
        writer.jdbc(self.url, table, properties=self.properties)

    def create_if_missing(self, df: DataFrame, table: str, widths: dict[str, int] | None = None) -> None:
        """Create ``table`` from the frame's schema unless it exists (no rows written)."""
        ddl = column_types(df.schema, widths)
        writer = df.limit(0).write.mode("ignore")
        if ddl:
            writer = writer.option("createTableColumnTypes", ddl)
        writer.jdbc(self.url, table, properties=self.properties)

    def insert_by_position(self, df: DataFrame, table: str) -> None:
        """Append rows matching the table's columns by position, not by name."""
        target_cols = self.source.table(table).columns
        if len(target_cols) != len(df.columns):
            raise ValueError(f"{table} has {len(target_cols)} columns, the frame {len(df.columns)}")
        self.write(df.toDF(*target_cols), table, "append")

    def checked_save(self, df: DataFrame, table: str, widths: dict[str, int] | None = None) -> None:
        """Append rows after making sure that names and order of the columns are those of ``table``.

        The table is created if it is missing. Any difference raises
        ``SchemaMismatch`` with a report by position, and nothing is written.
        """
        self.create_if_missing(df, table, widths)
        verify_schema(self.spark, self.source.table(table).schema, df.schema, strict=True)
        self.write(df, table, "append")

    def upsert(self, df: DataFrame, table: str, keys: list[str], update_columns: list[str]) -> int:
        """Stage the rows, merge them in one statement, drop the staging table."""
        staging = f"{table}_stage_{run_token()}"
        self.write(df, staging, "overwrite", column_types(df.schema) or None)
        try:
            return self.source.execute(merge_statement(table, staging, keys, df.columns, update_columns, self.dialect))
        finally:
            self.source.execute(f"DROP TABLE {staging}")

    def delete_where(self, table: str, condition: str) -> int:
        """Delete rows where ``condition`` is true; rows where it is NULL stay."""
        return self.source.execute(f"DELETE FROM {table} WHERE {condition}")

    def drop(self, table: str) -> None:
        """Drop ``table``; a failure raises."""
        self.source.execute(f"DROP TABLE {table}")
