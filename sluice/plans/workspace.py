"""Where jobs keep the tables, checkpoints and control data they create.

Every folder lives under the shared checkpoint folder named by the
session's ``spark.checkpoint.dir`` setting, which all executors can reach.
A job run gets its own sub-folder, so reruns and concurrent runs never
touch each other's files.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import SparkSession

# Lets Spark delete a query's shuffle files as soon as the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Ending of files that Hadoop is still copying.
COPYING = "._COPYING_"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/sluice/{safe}_{stamp}_{uuid.uuid4().hex[:8]}"


def run_token() -> str:
    """A short unique token for names of databases, views and tables."""
    return uuid.uuid4().hex[:10]


def materialize(df, folder: str, **options: str):
    """Write ``df`` as Parquet under ``folder`` and read it back; ``options`` go to the writer.

    This cuts the lineage like a checkpoint but runs the plan once; the
    folder lives in the shared folder, so a lost executor costs nothing.
    Shuffle files of the write go when it ends, so that the steps of a long
    job don't add up on the executors' disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").options(**options).parquet(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(folder)


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, as Spark reports file locations."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def skipped_files(spark: SparkSession, folder: str) -> list[str]:
    """Files under ``folder`` that hold something but that Spark's readers skip for their names, as relative paths."""
    fs, root = _fs(spark, folder)
    start, found, names = len(qualified_path(spark, folder)) + 1, fs.listFiles(root, True), []
    while found.hasNext():
        status = found.next()
        name = status.getPath().toString()[start:]
        *folders, own = name.split("/")
        hidden = lambda part: part.startswith(".") or part.endswith(COPYING) or (part[:1] == "_" and "=" not in part)
        # folders named like Parquet's summary files are read
        inside = any(hidden(f) and not f.startswith(("_metadata", "_common_metadata")) for f in folders)
        if (inside or hidden(own)) and status.getLen():
            names.append(name)
    return names


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, also from one file system to another."""
    (from_fs, from_path), (to_fs, to_path) = _fs(spark, source), _fs(spark, target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(from_fs, from_path, to_fs, to_path, False, conf)


def finished_subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``folder`` starting with ``prefix`` that hold a finished write."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        child = status.getPath()
        if child.getName().startswith(prefix) and fs.exists(child.suffix("/_SUCCESS")):
            names.append(child.getName())
    return names


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a temporary folder this run created itself (staging data, finished rounds).

    Only for folders the caller made in the same run; never for paths that
    came from arguments, settings or the data.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
