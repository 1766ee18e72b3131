"""Streaming jobs over small landing folders: batch boundaries and restarts."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sluice.streaming import records

LINE_SCHEMA = "file_name string, line_no int, value string, mtime timestamp_ntz"


def drop_file(folder, name, lines, order):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "file_name": [name] * len(lines),
        "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
        "value": lines,
        "mtime": [dt.datetime(2026, 1, 1) + dt.timedelta(hours=order)] * len(lines),
    })
    path = os.path.join(folder, f"{order:04d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + order
    os.utime(path, (stamp, stamp))


def test_archive_keeps_each_record_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, "
              "timestamp_type int, key string, value string")
    rows = [("t", 0, o, dt.datetime(2026, 1, 1 + o % 3), 0, "k", "v") for o in range(6)]
    batches = [rows[:3] + rows[:1], rows[2:]]  # overlapping copies across files
    os.makedirs(f"{base}/in")
    for i, chunk in enumerate(batches):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{base}/stage{i}")
        part = [f for f in os.listdir(f"{base}/stage{i}") if f.endswith(".parquet")][0]
        os.rename(f"{base}/stage{i}/{part}", f"{base}/in/{i}.parquet")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        records.archive_records(stream, f"{base}/out", f"{base}/ck", by_day=True)
    out = spark.read.schema(schema + ", day string").parquet(f"{base}/out")
    assert sorted(r.offset for r in out.collect()) == list(range(6))
    assert out.where(F.col("day") == "2026-01-02").count() == 2
