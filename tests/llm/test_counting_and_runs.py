"""Token counts, whitening and periodic runs against libraries and brute force, on rows made up for the tests."""

import hashlib
import os
import random
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import periodic, queries, token_counts, whitening
from sluice.llm.spectral import eigenvectors

TEXTS = [None, "", " \n ", "It's  a TEST, they'll\n\n see: 12 x 345!", "a <|endoftext|><|endoftext|> b", "日本語" * 40,
         "𐵀ͱ \x1c࢏ Σας…! é\x85", "a" * 3_000, "qxzjthecatsat" * 200, "word " * 5_000, "tail ", "tail ", " " * 70]


def spec() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.mark.parametrize("chars", [1 << 21, 50])
def test_token_counts_match_the_library(monkeypatch, chars):
    monkeypatch.setattr(token_counts, "CHARS_AT_ONCE", chars)
    library, counter = Tokenizer.from_str(spec()), token_counts.TokenCounter(spec(), most_words=chars)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert list(counter.count(TEXTS)) == expected and list(counter.count(TEXTS)) == expected


def test_settled_characters_are_split_as_in_the_library():
    splitter = Tokenizer.from_str(spec()).pre_tokenizer
    text = "".join(f"a{c}a1{c}1!{c}! " for c in map(chr, range(0xA7CE)) if not token_counts.UNSETTLED.match(c))
    assert [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)] == token_counts.WORDS.findall(text)


def test_token_count_column(spark):
    library = Tokenizer.from_str(spec())
    rows = spark.createDataFrame([*enumerate(TEXTS)], "n_tokens bigint, text string")
    found = {r[0]: r[1] for r in rows.select("n_tokens", token_counts.token_count("text", spec())).collect()}
    assert found == {i: len(library.encode(t or "").ids) for i, t in enumerate(TEXTS)}
    assert rows.where("n_tokens < 0").select(token_counts.token_count("text", spec())).count() == 0


def test_vocabularies_of_other_kinds_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())


@pytest.mark.parametrize("values", [[3, 1, 4, 1.5, 9], [2, 2, 2, 1], [5, 5], [0, 0, 0], [1, 0, -1], [1e6, 1, 1.001, 0],
                                    [1e-9, 1, 10], [7], list(range(40))])
def test_eigenvectors_rebuild_the_matrix(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    scale = max(np.abs(values)) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose((vectors * found) @ vectors.T, matrix, atol=1e-13 * scale, rtol=0)


def test_whitening_matches_an_eigenvalue_solver(spark):
    rng = np.random.default_rng(8)
    data = 1_000_000 + np.floor(rng.normal(size=(400, 6)) @ np.diag([90, 60, 40, 20, 5, 0]) @ np.eye(6)).astype(int)
    data[50:90] = data[49]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id bigint, vector array<bigint>")
    learnt = whitening.fit_whitening(rows, most_components=4)
    assert learnt.count == 400 and learnt.sums == data.sum(axis=0).tolist()
    variances, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    assert np.allclose(learnt.variances, variances[::-1][:4]) and learnt.explained.sum() < 1
    found = rows.select("vec_id", whitening.whiten("vector", learnt)).orderBy("vec_id").toPandas().iloc[:, 1]
    expected = (data - data.mean(axis=0)) @ (vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4]))
    assert np.allclose(np.abs(np.stack(found)), np.abs(expected), atol=1e-9)
    assert whitening.identity_error(rows, learnt) < 1e-9
    # a component without variance can't be scaled
    assert len(whitening.fit_whitening(rows).variances) == 5


def test_whitening_of_no_and_equal_vectors(spark):
    rows = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id bigint, vector array<bigint>")
    for own in (rows, rows.where("vec_id < 0")):
        learnt = whitening.fit_whitening(own)
        assert len(learnt.variances) == 0 and whitening.identity_error(own, learnt) == 0
        assert [r[0] for r in own.select(whitening.whiten("vector", learnt)).collect()] == [[]] * own.count()


def test_whitened_vectors_of_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(size=3).tolist(), "old") for i in range(30)]
    bad = [(90, None, None), (91, [1.0, None, 2.0], None), (92, [1.0, float("nan"), 2.0], None),
           (93, [float("inf"), 1.0, 2.0], None), (94, [1.0], None), (95, [], None)]
    rows = spark.createDataFrame(good + bad, "vec_id bigint, embedding array<float>, deviation string")
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert sorted(set(found["vec_id"])) == list(range(30)) and len(found) == 90 and set(found["n"]) == {30}
    x = np.floor(np.array([v for _, v, _ in good]).astype(np.float32).astype(float) * 64).astype(int) + 1_000_000
    expected = ((30 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(found["vec_id"], found["deviation"], strict=True)) == dict(enumerate(expected.tolist()))
    assert np.isclose(found.groupby("component")["explained"].first().sum(), 1)


def every_run(words: list, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period."""
    found = {}
    for period in range(1, len(words)):
        start = period
        while start < len(words):
            end = start
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            size = end - start + period
            if end > start and size >= max(least_words, least_repeats * period):
                found.setdefault((start - period, size), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repeating_words(rng: random.Random, size: int) -> list[str]:
    words, letters = [], "abcde"[: rng.choice([1, 2, 3, 5])]
    while len(words) < size:
        part = [rng.choice(letters) for _ in range(rng.randint(1, rng.choice([3, 12, 40])))]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 200)]
    return words


@pytest.mark.parametrize("least_words,least_repeats", [(24, 3), (1, 3), (7, 4)])
def test_runs_match_brute_force(least_words, least_repeats):
    rng = random.Random(6)
    for size in [0, 1, 30, 80, 200] * 60:
        words = repeating_words(rng, size)
        codes = np.array([ord(w) for w in words], np.int64)
        assert periodic.find_runs(codes, least_words, least_repeats) == every_run(words, least_words, least_repeats)


def test_run_digest_matches_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "a " * 40_000, "x " * 30 + "y " * 30, "é\x0bè\x0c" * 20, *["Same line of text. " * 9] * 2]
    texts += [rng.choice([" ", "\n", "  "]).join(repeating_words(rng, n)) for n in range(0, 200, 5)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in queries.run_digest(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words, 24, 3) if len(words) < 1_000 else [(0, len(words), 1)]
        gone = {at for s, n, p in runs for at in range(s + p, s + n)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None,) * 3
        milli = 1000 * best[1] // best[2] if runs else None
        assert tuple(found[i]) == (i, len(runs), *best, milli, digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                                   digest(" ".join(w for at, w in enumerate(words) if at not in gone)))
    assert queries.run_digest(docs.where(F.lit(False))).count() == 0
