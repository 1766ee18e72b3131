import os

import pytest

from sluice.jobs import streams
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (streams.topic_values, streams.TOPIC_VALUES_SQL),
    (streams.consume_and_commit, streams.CONSUMED_SQL),
    (streams.archive_topic_records, streams.ARCHIVED_BY_DAY_SQL),
    (streams.stream_upsert_sink, streams.STREAM_UPSERT_SQL),
], ids=["topic_values", "consume", "archive", "upsert_sink"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs(spark, job, sql, folder):
    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_rerun_on_same_checkpoint_adds_nothing(spark):
    import tempfile

    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"
    for job in (streams.consume_and_commit, streams.archive_topic_records):
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        first = job(spark, root, run_dir=run).count()
        again = job(spark, root, run_dir=run)
        assert again.count() == first == again.select("topic", "partition", "offset").distinct().count()
