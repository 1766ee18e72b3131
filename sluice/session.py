"""Session helpers for command-line runs and tests.

On a cluster the session comes from the platform; these settings are the
ones the library expects to find (ANSI mode, UTC session time, adaptive
execution) and are only applied when a session is built here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "sluice",
) -> SparkSession:
    """Build (or reuse) a local session configured like a production one.

    ``checkpoint_dir`` is only a fallback: when the session's configuration
    already names ``spark.checkpoint.dir``, that folder is used.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
