"""Table handles: one interface over a folder of Parquet tables or a database.

Jobs ask a handle for a whole table, for one part per predicate, for
parallel strides, or for the result of a SQL query. The Parquet form does
the work in Spark (filters are pushed to the scan); the JDBC form sends the
predicates and queries to the database, where one predicate is one task.
Each handle carries its own connection, so reading and writing can go to
different databases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.sources.tables import read_table, table_path


def _tag_predicates(df: DataFrame, predicates: list[str], tag: str) -> DataFrame:
    """Rows matching each predicate, tagged with its 1-based number.

    A row matching two predicates comes out twice and a row matching none
    is dropped. It is one scan: the disjunction of the predicates is pushed
    to the source, then each row is expanded to the numbers it matches.
    """
    conds = [F.expr(p) for p in predicates]
    anyof = conds[0]
    for c in conds[1:]:
        anyof = anyof | c
    matches = F.array_compact(F.array(*[F.when(c, F.lit(i + 1)) for i, c in enumerate(conds)]))
    return df.where(anyof).select(F.explode(matches).alias(tag), *df.columns)


@dataclass
class ParquetSource:
    """Tables stored as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def by_predicates(self, name: str, predicates: list[str], tag: str = "pred_no") -> DataFrame:
        return _tag_predicates(self.table(name), predicates, tag)

    def partitioned(self, name: str, predicates: list[str]) -> DataFrame:
        """Rows matching any of the (disjoint) predicates, in one scan with the filter pushed."""
        cond = " OR ".join(f"({p})" for p in predicates)
        return self.table(name).where(F.expr(cond))

    def strided(self, name: str, column: str, lower: int, upper: int, parts: int) -> DataFrame:
        """The whole table; Parquet splits already give parallel parts.

        Bounds never filter, so the result is the table itself whatever the
        bounds and part count.
        """
        return self.table(name)

    def query(self, sql: str, tables: list[str]) -> DataFrame:
        """Run a SELECT over the named tables; they are known to this query only."""
        known = ", ".join(f"`{name}` AS (SELECT * FROM parquet.`{table_path(self.root, name)}`)" for name in tables)
        return self.spark.sql(f"WITH {known} SELECT * FROM ({sql})")


@dataclass
class JdbcSource:
    """Tables of one database reached over JDBC.

    ``properties`` carries ``user``, ``password``, ``driver`` and any other
    connection property; ``fetchsize`` and ``batchsize`` tune transfers.
    """

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def table(self, name: str) -> DataFrame:
        """The whole table, read in one partition."""
        return self._reader().option("dbtable", name).load()

    def by_predicates(self, name: str, predicates: list[str], tag: str = "pred_no") -> DataFrame:
        """One partition per predicate; overlaps repeat rows, gaps omit them."""
        parts = [
            self.spark.read.jdbc(self.url, name, predicates=[p], properties=self.properties)
            .select(F.lit(i + 1).alias(tag), "*")
            for i, p in enumerate(predicates)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def partitioned(self, name: str, predicates: list[str]) -> DataFrame:
        """One relation with one partition (and one database query) per predicate."""
        return self.spark.read.jdbc(self.url, name, predicates=predicates, properties=self.properties)

    def strided(self, name: str, column: str, lower: int, upper: int, parts: int) -> DataFrame:
        """Whole table in ``parts`` strides over ``column``; bounds do not filter."""
        return self.spark.read.jdbc(
            self.url, name, column=column, lowerBound=lower, upperBound=upper,
            numPartitions=parts, properties=self.properties,
        )

    def query(self, sql: str, tables: list[str] | None = None) -> DataFrame:
        """Run a SELECT inside the database and read its result."""
        return self._reader().option("query", sql).load()

    def execute(self, statement: str) -> int:
        """Run one statement (MERGE, DELETE, DROP) on the database from the driver.

        Returns the update count. Needs a classic session, whose driver JVM
        holds the JDBC driver.
        """
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            if key in ("user", "password"):
                props.setProperty(key, str(value))
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            try:
                return stmt.executeUpdate(statement)
            finally:
                stmt.close()
        finally:
            conn.close()


def read_slices(handle, name: str, keep: Column, slice_no: Column, predicates: list[str]) -> DataFrame:
    """Rows of ``name`` that lie in one of several disjoint slices, with their ``slice_no``.

    The slices are given twice: as ``predicates``, each of which is one
    partition and one query of a JDBC read, and as the filter ``keep`` over all
    of them, which reaches the scan of a Parquet table.
    """
    if isinstance(handle, JdbcSource):
        rows = handle.partitioned(name, predicates)
    else:
        rows = handle.table(name).where(keep)
    return rows.withColumn("slice_no", slice_no)


def read_step_slices(handle, name: str, key: str, plan, max_parts: int = 10_000) -> DataFrame:
    """Rows of ``name`` within ``plan``'s bounds, with their ``slice_no``.

    A JDBC handle reads one partition per slice (neighbouring slices merged
    above ``max_parts``); a Parquet handle reads once with the range pushed.
    """
    if plan.empty:
        base = handle.table(name).limit(0)
    elif isinstance(handle, JdbcSource):
        base = handle.partitioned(name, plan.predicates(key, max_parts))
    else:
        base = handle.partitioned(name, [f"{key} >= {plan.lo} AND {key} <= {plan.hi}"])
    return base.withColumn("slice_no", plan.slice_no(F.col(key)))
