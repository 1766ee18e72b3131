"""Target tables in the session catalog, stored as Parquet in a run folder.

A ``Warehouse`` is one catalog database whose tables live under a folder
that every executor can reach. Tables are never overwritten while they
are being read: a rewrite (upsert, delete, merge) writes the new content
to a fresh version folder and then repoints the table with
``ALTER TABLE ... SET LOCATION``. A failed write therefore leaves the
previous version in place, and a rerun starts from it.

Large keyed targets are partitioned instead, by ranges of their key
(``write_ranged``) or by hash buckets. A keyed merge then reads and
rewrites only the partitions its change rows fall in, staging the merged
partitions first and replacing them with a dynamic partition overwrite,
so its cost follows the change set rather than the target. With
auto-increment keys, new rows land in the last few ranges.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from sluice.plans.workspace import materialize, new_run_dir, remove_own_folder, run_token

WRITE_MODES = ("append", "overwrite")

# Partition column of key-range partitioned tables, and the table property with its width.
RANGE_COL = "key_range"
WIDTH_PROPERTY = "sluice.key_range_width"
# Keys per range partition of such tables.
DEFAULT_RANGE_WIDTH = 1_000_000
# Above this many touched ranges, pick them with a join instead of a literal list.
RANGE_LIST_CAP = 10_000


def key_range_of(key: str, width: int):
    """Range partition number of a key: ``floor(key / width)``, exact for all 64-bit keys."""
    below = F.when(F.col(key) % F.lit(width) < 0, 1).otherwise(0)
    return (F.call_function("div", F.col(key), F.lit(width)) - below).cast("bigint")


class Warehouse:
    """A catalog database of target tables under one shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None, name: str | None = None):
        self.spark = spark
        self.location = (location or new_run_dir(spark, "warehouse")).rstrip("/")
        self.db = name or f"sluice_{run_token()}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}` LOCATION '{self.location}'")
        # partition columns and range widths of tables, looked up once per table
        self._layout: dict[str, tuple[list[str], int | None]] = {}

    def fq(self, name: str) -> str:
        return f"`{self.db}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.fq(name))

    def write(self, df: DataFrame, name: str, mode: str = "append") -> None:
        """Write a whole frame: ``overwrite`` replaces, ``append`` adds.

        Any other mode is rejected rather than silently appending.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
        if mode == "overwrite" and self.exists(name):
            if self.partition_columns(name):
                raise ValueError(f"{name} is partitioned; use write_ranged or overwrite_partitions")
            self.replace(name, df)
            return
        df.write.format("parquet").mode(mode).saveAsTable(self.fq(name))

    def _table_layout(self, name: str) -> tuple[list[str], int | None]:
        if name not in self._layout:
            parts = [c.name for c in self.spark.catalog.listColumns(f"{self.db}.{name}") if c.isPartition]
            props = self.spark.sql(f"SHOW TBLPROPERTIES {self.fq(name)}").where(f"key = '{WIDTH_PROPERTY}'")
            rows = props.collect()
            self._layout[name] = (parts, int(rows[0]["value"]) if rows else None)
        return self._layout[name]

    def partition_columns(self, name: str) -> list[str]:
        return self._table_layout(name)[0]

    def create_if_missing(self, name: str, schema: StructType) -> bool:
        """Create an empty table with ``schema``; return whether it was created."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.format("parquet").saveAsTable(self.fq(name))
        return True

    def create_partitioned_if_missing(self, name: str, schema: StructType, partition_col: str) -> bool:
        """Create an empty table partitioned by ``partition_col``; return whether it was created.

        The table stores dynamic partition overwrite as its own option, so an
        overwrite replaces only the partitions it writes.
        """
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        (empty.write.format("parquet").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).saveAsTable(self.fq(name)))
        self._layout[name] = ([partition_col], None)
        return True

    def overwrite_partitions(self, name: str, rows: DataFrame) -> None:
        """Replace exactly the partitions that ``rows`` holds; other partitions stay.

        Needs a table made by ``create_partitioned_if_missing``. ``rows`` must
        not read the table itself (materialize it first).
        """
        cols = self.read(name).columns
        parts = self.partition_columns(name)
        # rebalance: one task per partition value unless it is large, so files stay few and sized
        rows.select(*cols).hint("rebalance", *parts).write.mode("overwrite").insertInto(self.fq(name))
        self.spark.sql(f"REFRESH TABLE {self.fq(name)}")

    def write_ranged(self, df: DataFrame, name: str, key: str, width: int = DEFAULT_RANGE_WIDTH) -> None:
        """Create or replace ``name`` partitioned by ranges of ``width`` keys.

        The new table is complete before it takes the name of an older one, so
        a failed write leaves that as it was. Like other versions, the files of
        the older table stay.
        """
        fresh = f"{name}__v_{uuid.uuid4().hex[:12]}"
        ranged = df.withColumn(RANGE_COL, key_range_of(key, width)).hint("rebalance", RANGE_COL)
        (ranged.write.format("parquet").option("partitionOverwriteMode", "dynamic")
         .option("path", f"{self.location}/{fresh}").partitionBy(RANGE_COL).saveAsTable(self.fq(fresh)))
        self.spark.sql(f"ALTER TABLE {self.fq(fresh)} SET TBLPROPERTIES ('{WIDTH_PROPERTY}' = '{width}')")
        rename = lambda old, new: self.spark.sql(f"ALTER TABLE {self.fq(old)} RENAME TO {self.fq(new)}")
        replaced = f"{fresh}_replaced" if self.exists(name) else None
        if replaced:
            rename(name, replaced)
        try:
            rename(fresh, name)
        except Exception:
            if replaced:
                rename(replaced, name)
            raise
        if replaced:
            self.spark.sql(f"DROP TABLE {self.fq(replaced)}")
        self._layout[name] = ([RANGE_COL], width)

    def range_width(self, name: str) -> int | None:
        """Keys per range partition of ``name``, or None if it is not range partitioned."""
        return self._table_layout(name)[1]

    def read_plain(self, name: str) -> DataFrame:
        """The table without its range partition column."""
        df = self.read(name)
        return df.drop(RANGE_COL) if RANGE_COL in df.columns else df

    def read_key_window(self, name: str, key: str, lo: int | None, hi: int | None) -> DataFrame:
        """Rows with ``lo <= key <= hi`` (None leaves a side open), pruning range partitions."""
        df = self.read(name)
        width = self.range_width(name)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) >= F.lit(lo))
            if width:
                cond = cond & (F.col(RANGE_COL) >= F.lit(lo // width))
        if hi is not None:
            cond = cond & (F.col(key) <= F.lit(hi))
            if width:
                cond = cond & (F.col(RANGE_COL) <= F.lit(hi // width))
        out = df.where(cond)
        return out.drop(RANGE_COL) if width else out

    def merge_ranged(self, name: str, changes: DataFrame, key: str,
                     merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge ``changes`` into the key ranges they touch; other ranges are not read or written.

        ``merge(current_rows, changes)`` returns the new rows of the touched
        ranges. They are staged under the warehouse folder and then replace
        exactly those partitions, so the cost follows the change set. Ranges
        left without rows are dropped. Changes without a key are refused.
        """
        width = self.range_width(name)
        staged_changes = f"{self.location}/_staging/{name}_{uuid.uuid4().hex[:12]}"
        changes = materialize(changes.withColumn(RANGE_COL, key_range_of(key, width)), f"{staged_changes}/changes")
        touched = changes.select(RANGE_COL).distinct()
        few = touched.limit(RANGE_LIST_CAP + 1).collect()
        if not few:
            remove_own_folder(self.spark, staged_changes)
            return
        if any(r[0] is None for r in few):
            remove_own_folder(self.spark, staged_changes)
            raise ValueError(f"changes for {name} hold rows without {key}")
        current = self.read(name)
        if len(few) <= RANGE_LIST_CAP:
            current = current.where(F.col(RANGE_COL).isin([r[0] for r in few]))
        else:
            current = current.join(touched, RANGE_COL, "left_semi")
        merged = merge(current.drop(RANGE_COL), changes.drop(RANGE_COL)).withColumn(
            RANGE_COL, key_range_of(key, width)
        )
        merged = materialize(merged, f"{staged_changes}/merged")
        emptied = touched.join(merged.select(RANGE_COL).distinct(), RANGE_COL, "left_anti").collect()
        self.overwrite_partitions(name, merged)
        for row in emptied:
            self.spark.sql(f"ALTER TABLE {self.fq(name)} DROP IF EXISTS PARTITION ({RANGE_COL} = {row[0]})")
        remove_own_folder(self.spark, staged_changes)

    def insert(self, df: DataFrame, name: str) -> None:
        """Append rows by column position into an existing table."""
        df.write.insertInto(self.fq(name))

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def replace(self, name: str, content: DataFrame | Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Give table ``name`` new content, computed from its current rows if a function.

        The content is written to a new version folder first; only then is
        the table repointed, so readers never see a half-written table.
        """
        if self.partition_columns(name):
            raise ValueError(f"{name} is partitioned; use merge_ranged or overwrite_partitions")
        new_df = content(self.read(name)) if callable(content) else content
        target = f"{self.location}/{name}__v_{uuid.uuid4().hex[:12]}"
        new_df.write.format("parquet").save(target)
        self.spark.sql(f"ALTER TABLE {self.fq(name)} SET LOCATION '{target}'")
        self.spark.sql(f"REFRESH TABLE {self.fq(name)}")
        return self.read(name)

    def drop(self, name: str) -> tuple[bool, bool]:
        """Drop table ``name``; return (existed before, exists after).

        An error of the drop itself is raised, never reported as a flag.
        """
        existed = self.exists(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fq(name)}")
        self._layout.pop(name, None)
        return existed, self.exists(name)
