"""Message streams over many small files: few micro-batches, and state that no batch copies whole."""

import datetime as dt
import os
import tempfile

import pytest

from sluice.jobs import streams

RECORDS = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, timestamp_type int, "
           "key string, value string")


def add_file(spark, root, offsets):
    # made-up messages, one for each topic and offset
    values = {"order-status": '{"order_no":"o1","status":"PAID","amount":"1.50"}', "points-ledger": "7|5|gift"}
    rows = [(topic, 0, o, dt.datetime(2026, 1, 1, o), 0, "k", value) for o in offsets for topic, value in values.items()]
    spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(f"{root}/topic_records.parquet")


def committed_batches(run):
    return sorted(f for f in os.listdir(f"{run}/checkpoint/commits") if f.isdigit())


@pytest.mark.parametrize("job", [
    streams.live_activity,
    streams.points_balance,
    streams.consume_and_commit,
    streams.archive_topic_records,
    streams.order_status_now,
], ids=lambda job: job.__name__)
def test_small_files_share_a_micro_batch(spark, job):
    root, run = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for offset in range(3):
        add_file(spark, root, [offset])
    assert job(spark, root, run_dir=run).count() > 0
    assert committed_batches(run) == ["0"]


@pytest.mark.parametrize("job", [
    streams.live_activity,
    streams.points_balance,
    streams.consume_and_commit,
    streams.archive_topic_records,
], ids=lambda job: job.__name__)
def test_state_is_kept_on_disk_and_the_session_keeps_its_store(spark, job):
    name = "spark.sql.streaming.stateStore.providerClass"
    root, run, before = *(tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2)), spark.conf.get(name)
    add_file(spark, root, [0, 1])
    job(spark, root, run_dir=run)
    with open(f"{run}/checkpoint/offsets/0") as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get(name) == before


def test_activity_remembers_each_record_and_member_once(spark):
    root, run = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for offsets in ([0, 1], [1, 2], [0]):
        add_file(spark, root, offsets)
        hours = streams.live_activity(spark, root, run_dir=run)
    assert {(r.topic, r.hour_start.hour, r.n_records, r.n_members) for r in hours.collect()} == {
        (topic, hour, 1, 1) for topic in ("order-status", "points-ledger") for hour in range(3)}
    # two topics with three records and three hours of one member
    assert spark.read.format("statestore").load(f"{run}/checkpoint").count() == 12
