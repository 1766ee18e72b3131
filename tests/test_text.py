from hypothesis import  strategies as st

from sluice.jobs import text as jobs
from tests.oracle import assert_same


def test_word_count_matches_sql(spark, sf_mid):
    assert_same(jobs.word_count(spark, sf_mid), sf_mid, jobs.WORD_COUNT_SQL)


def test_batch_word_count_equals_word_count(spark, sf_mid):
    a = jobs.batch_word_count(spark, sf_mid)
    b = jobs.word_count(spark, sf_mid)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tokenize_matches_sql(spark, sf_mid):
    assert_same(jobs.tokenize(spark, sf_mid), sf_mid, jobs.TOKENS_SQL)


def test_round_trip(spark, sf_mid):
    assert_same(jobs.text_export_round_trip(spark, sf_mid), sf_mid, jobs.ROUND_TRIP_SQL)


_LINES = st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "é", "\t", "中", "\\"]), max_size=12),
                  min_size=1, max_size=15)
