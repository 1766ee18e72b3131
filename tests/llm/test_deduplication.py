"""De-duplication operators against brute force, on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import lines, repeats, simhash, vectors
from sluice.plans.workspace import new_run_dir

DOCS = "doc_id bigint, text string, id string, gone string, n_removed string"


def made_up_docs(seed: int = 5, count: int = 60) -> list[tuple]:
    """Texts that share passages, with null, empty, blank, repeated and very long ones among them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(25)) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "one", "long " * 30_000]
    while len(texts) < count:
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[-3:]
    return [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, texts[-1], None, None, None)]


def smallest_linked(count: int, links) -> list[int]:
    label = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("leaf_rows", [2_000, 4])
def test_simhash_links_every_close_pair(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(simhash, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(simhash, "CELL_ROWS", 4 * leaf_rows)
    rows = made_up_docs()
    found = simhash.simhash_groups(spark.createDataFrame(rows, DOCS), new_run_dir(spark, "simhash")).collect()
    by_id = {r.doc_id: r for r in found}
    prints = [simhash.text_fingerprint(t, 3) % 2**64 for i, t, *_ in rows if i is not None]
    close = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert [by_id[i].component_id for i in range(len(prints))] == smallest_linked(len(prints), close)
    assert len(found) == len(rows) and by_id[None].component_id is None


@pytest.mark.parametrize("shared_words", [20_000, 100])
def test_repeated_passages_match_brute_force(spark, monkeypatch, shared_words):
    monkeypatch.setattr(repeats, "SHARED_WORDS", shared_words)
    rows, window = made_up_docs(), 13
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), new_run_dir(spark, "repeats"), window=window)
    assert found.columns == ["doc_id", "text", "id", "gone", "n_words", "n_removed"]
    got = {r.doc_id: r for r in found.collect()}
    first: dict = {}
    split = {i: (t or "").split() for i, t, *_ in rows if i is not None}
    for i, words in split.items():
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i
                for j in range(window)}
        left = [w for j, w in enumerate(words) if j not in gone]
        assert (got[i].n_words, got[i].n_removed, (got[i].text or "").split()) == (len(words), len(gone), left)
    assert got[0].text is None and got[None].text == rows[-1][1]


def test_a_footer_of_all_documents_is_never_indexed_in_one_piece(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARED_WORDS", 1_000)
    footer = " ".join(f"footer{i}" for i in range(15))
    texts = [" ".join([*(f"a{i}x{j}" for j in range(20)), footer, *(f"b{i}x{j}" for j in range(20))]) for i in range(200)]
    folder = new_run_dir(spark, "repeats")
    found = repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), folder)
    assert {(r.doc_id > 0, r.n_removed) for r in found.collect()} == {(False, 0), (True, 15)}
    indexed = spark.read.parquet(f"{folder}/stretches").groupBy("anchor").agg(
        F.sum(F.size(F.split(F.col("stretch").cast("string"), " "))).alias("words"))
    assert indexed.where("words > 1000").count() == 0


def edits(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdef 🦄") for _ in range(n)) for n in (8, 15, 16, 18, 24, 30, 31, 32, 33, 34, 40, 47, 48, 61)]
    texts = [None, "", "\n\n", "short\nshirt\nshort"]
    for _ in range(70):
        own = []
        for _ in range(rng.randint(1, 5)):
            line = list(rng.choice(base))
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            own.append("".join(line))
        texts.append("\n".join(own))
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, "a", None, None, None)],
                                 DOCS)
    got = {r.doc_id: r for r in lines.remove_repeated_lines(docs, new_run_dir(spark, "lines")).collect()}
    first: dict = {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if line.strip(" "):
                first.setdefault(line, (i, n))
    near = {a for a in first for b in first
            if first[b] < first[a] and edits(a, b) <= min(2, min(len(a), len(b)) // 16)}
    assert any(len(x) < 32 for x in near) and any(len(x) >= 32 for x in near)
    for i, text in enumerate(texts):
        if text is not None:
            kept = [x for n, x in enumerate(text.split("\n")) if not x.strip(" ") or (first[x] == (i, n) and x not in near)]
            assert got[i].text == "\n".join(kept)
    assert near and got[0].text is None and got[None].text == "a"


def test_lines_are_picked_without_shuffling_whole_texts(spark, monkeypatch, capsys):
    plans, write = {}, lines.materialize

    def record(rows, folder, **options):
        rows.explain("formatted")
        plans[folder.rsplit("/", 1)[1]] = capsys.readouterr().out
        return write(rows, folder, **options)

    monkeypatch.setattr(lines, "materialize", record)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [f"{f'<{i}>' * 9}\nthis line is found in many texts{'!' * (i == 7)}" for i in range(20)]
        docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
        found = lines.remove_repeated_lines(docs, new_run_dir(spark, "lines")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {r.doc_id for r in found if r.n_near} == {7}
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans["picked"])
    assert shuffled and not any("text#" in columns for columns in shuffled)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_within_edits_is_the_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    word = lambda: "".join(rng.choice("ab🦄") for _ in range(rng.randint(0, 7)))
    pairs = [(word(), word()) for _ in range(400)]
    rows = spark.createDataFrame(pairs, "a string, b string")
    found = rows.select("a", "b", lines.within_edits(F.col("a"), F.col("b"), max_edits).alias("near")).collect()
    assert all(r.near == (edits(r.a, r.b) <= max_edits) for r in found)


@pytest.mark.parametrize("cell_rows", [4_096, 8])
def test_vector_links_match_all_cosines(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 20))
    rows = np.repeat(centres, 12, axis=0) + rng.normal(size=(72, 20)) * rng.choice([0, 0.05, 0.16], size=(72, 1))
    rows, groups = rows.astype(np.float32), [i % 2 for i in range(72)]
    odd = [None, [0.0] * 20, [float("nan")] * 20, [None] * 20, [1.0, 2.0], []]
    data = [(i, r.tolist(), g) for i, (r, g) in enumerate(zip(rows, groups, strict=True))]
    data += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0].tolist(), None)]
    docs = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in vectors.linked_vectors(docs, new_run_dir(spark, "vectors")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    close = [(a, b) for a in range(72) for b in range(a) if groups[a] == groups[b] and unit[a] @ unit[b] >= 0.98]
    assert [got[i].component_id for i in range(72)] == smallest_linked(72, close)
    assert [got[i].n_links for i in range(72)] == [sum(i in pair for pair in close) for i in range(72)]
    assert close and all(got[i].n_links == 0 and got[i].component_id == i for i in [*range(100, 106), 200])
    assert vectors.linked_vectors(docs.where("vec_id < 0"), new_run_dir(spark, "vectors")).count() == 0
