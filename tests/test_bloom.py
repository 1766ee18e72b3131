import math

from pyspark.sql import functions as F

from sluice.jobs import bloom as jobs
from sluice.operators import bloom
from tests.oracle import assert_same


def test_sizing_formula():
    spec = bloom.BloomSpec.sized(10, 0.01)
    assert spec.m == math.ceil(-10 * math.log(0.01) / math.log(2) ** 2)
    assert spec.k == max(1, round(spec.m / 10 * math.log(2)))


def test_probe_insert_probe(spark):
    keys = spark.createDataFrame([("ab", "c")], "a string, b string")
    spec = bloom.BloomSpec.sized(10, 0.01)
    empty = bloom.build(keys.limit(0), ["a", "b"], spec)
    filled = bloom.build(keys, ["a", "b"], spec)
    probes = spark.createDataFrame([(1, "ab", "c")], "id int, a string, b string")
    assert bloom.probe(probes, ["a", "b"], ["id"], empty, spec).collect()[0].might_contain is False
    assert bloom.probe(probes, ["a", "b"], ["id"], filled, spec).collect()[0].might_contain is True


def test_fields_kept_apart(spark):
    keys = spark.createDataFrame([("ab", "c")], "a string, b string")
    spec = bloom.BloomSpec(m=1 << 20, k=4)
    filt = bloom.build(keys, ["a", "b"], spec)
    probes = spark.createDataFrame([(1, "a", "bc")], "id int, a string, b string")
    assert bloom.probe(probes, ["a", "b"], ["id"], filt, spec).collect()[0].might_contain is False


def test_filter_laws(spark, sf_mid):
    filt, spec = jobs._name_filter(spark, sf_mid)
    names = jobs._account_names(spark, sf_mid).distinct()
    n = names.count()
    assert filt.count() == spec.words
    set_bits = filt.select(F.bit_count("bits").alias("c")).agg(F.sum("c")).collect()[0][0]
    assert set_bits <= n * spec.k
    inserted = names.withColumn("id", F.monotonically_increasing_id())
    got = bloom.probe(inserted, jobs.NAME_FIELDS, ["id"], filt, spec)
    assert got.where(~F.col("might_contain")).count() == 0
    # made-up names that were never inserted
    others = spark.range(20000).select(
        "id", F.concat(F.lit("zz"), F.col("id").cast("string")).alias("first_name"), F.lit("q").alias("last_name")
    )
    fp = bloom.probe(others, jobs.NAME_FIELDS, ["id"], filt, spec).where("might_contain").count()
    assert fp <= 0.02 * 20000


def test_probe_has_no_false_negatives(spark, sf_mid):
    probed = jobs.bloom_probe(spark, sf_mid)
    exact = jobs.bloom_filtered_join(spark, sf_mid).select("courier_id")
    missed = exact.join(probed.where("might_contain"), "courier_id", "left_anti").count()
    assert missed == 0
    assert probed.count() == jobs._courier_names(spark, sf_mid).count()


def test_filtered_join_is_exact(spark, sf_mid):
    assert_same(jobs.bloom_filtered_join(spark, sf_mid), sf_mid, jobs.NAME_MATCH_SQL)
