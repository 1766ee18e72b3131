"""Dates and days are taken as written, whatever the session time zone."""

import pytest

from sluice.jobs import messages, scans, streams
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (scans.date_split_scan, scans.DATE_SPLIT_SQL),
    (scans.projected_scan, scans.PROJECTED_SCAN_SQL),
    (messages.external_table, messages.DAY_COUNTS_SQL),
    (messages.replay_from_offsets, messages.REPLAY_SQL),
    (streams.archive_topic_records, streams.ARCHIVED_BY_DAY_SQL),
], ids=["date_split", "projected", "external", "replay", "archive"])
def test_results_do_not_move_with_session_zone(spark, sf_small, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, sf_small), sf_small, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
