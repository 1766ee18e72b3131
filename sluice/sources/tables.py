"""Reading the source tables of a data set folder.

A data set folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy, so filters and column choices made later reach the Parquet
scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.workspace import is_folder

#: Age difference between files of a stream that no real file reaches, so that late files are read too.
ANY_AGE = "1000000d"

#: Bytes of files that a micro-batch takes, about. Every batch has a fixed cost, so their number has to follow the
#: volume and not the number of files.
BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` of the data set folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table kept as a folder of part files is watched for further parts, also
    late ones; of a table that is one file, that file is read.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(read_table(spark, root, name).schema).option("maxFileAge", ANY_AGE)
    for key, value in options.items():
        reader = reader.option(key, value)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
