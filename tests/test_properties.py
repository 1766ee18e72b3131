"""Property tests over generated inputs."""

from hypothesis import given, settings, strategies as st
from sluice.operators import merge

_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


_CHANGES = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 50), st.one_of(st.none(), st.text(max_size=3))),
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 12), unique=True, max_size=10), _CHANGES)
def test_upsert_keeps_every_key_once_and_is_idempotent(spark, target_keys, changes):
    target = spark.createDataFrame([(k, f"t{k}", "o") for k in target_keys], "k int, u string, o string")
    # one row per (key, seq): change sequences never tie within a key
    unique = {(k, seq): v for k, seq, v in changes}
    rows = spark.createDataFrame([(k, seq, v) for (k, seq), v in unique.items()], "k int, seq int, u string")
    last = merge.last_per_key(rows, "k", ["seq"], ["u"])
    once = merge.upsert(target, last, "k", ["u"])
    twice = merge.upsert(once, last, "k", ["u"])
    keys = [r.k for r in once.collect()]
    assert sorted(keys) == sorted(set(target_keys) | {k for k, _, _ in changes})
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
