"""Extraction, scoring, search, sharding, tokenising and packing, on small rows made up for the tests."""

import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import packing, pieces, quality, sharding, topk
from sluice.llm.html_text import extract_main_text, main_text
from sluice.plans.workspace import new_run_dir

TEXTS = [None, "", " \n ", "It's a TEST, they'll  see: 12 x 345!", "a <|endoftext|> b", "日本 🦄 Σας…! é\x1cy", "  lead",
         "word " * 5_000, "tail ", "tail "]


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
      <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>
      <article><h1>Title &amp; more</h1><p>First <b>bold</b>&nbsp;text<br>goes on<p>Be.</p><aside>See also</aside>
      <p>Last.</p></article><section id="comments"><p>Nice read, thank you all for it!</p></section>
      <footer>&copy; us</footer></body>"""
    assert main_text(page) == "Title & more\n\nFirst bold text goes on\n\nBe.\n\nLast."


def test_main_text_without_marked_article():
    body = "".join(f"<p>Sentence number {i} of a story that goes on for a while.</p>" for i in range(5))
    page = f'<div id="menu"><a href="/a">A</a></div><div>{body}</div><form>Name <input></form><p>x</p>'
    assert main_text(page).count("\n\n") == 4 and "Name" not in main_text(page)
    assert [main_text(x) for x in (None, "", "<", "<p", "plain", "<!-- open")] == ["", "", "<", "", "plain", ""]


def test_main_text_beside_marked_teasers():
    story = "".join(f"<p>Sentence number {i} of a story that goes on for a while.</p>" for i in range(5))
    cards = "".join(f'<article><a href="/{i}">Another story</a><p>Read it.</p></article>' for i in range(3))
    assert main_text(f"<body><div>{story}</div><div>{cards}</div></body>").count("Sentence number") == 5


def test_main_text_keeps_short_blocks_of_the_story():
    story = "".join(f"<p>Sentence number {i} of a story that goes on for a while.</p>" for i in range(5))
    page = (f'<body><div><h1>Title</h1><div class="share">Send</div>{story}<div class="ad">Buy</div><ul><li>The end.</li>'
            '</ul></div><div class="ad">Buy</div><div><p>Imprint</p></div></body>')
    text = main_text(page)
    assert text.startswith("Title\n\nSentence number 0") and text.endswith("\n\nThe end.")


def test_main_text_keeps_sections_named_after_their_subject():
    page = """<article class="post has-comments"><h1>On work</h1><section id="related-work"><p>Others did it.</p></section>
      <h2 id="search-methods" class="search">Search</h2><div class="social-history"><p>It was so.</p></div>
      <p>As <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a = 1</annotation></math> says.</p>
      <div class="wide share"><p>Send it</p></div></article>"""
    assert main_text(page) == "On work\n\nOthers did it.\n\nSearch\n\nIt was so.\n\nAs a=1 says."


def test_main_text_with_ends_left_out():
    assert main_text('<article><p>Start.<p class="ad">Buy<p>Text goes on.</article>') == "Start.\n\nText goes on."
    items = '<article><ul><li>One.<li class="promo">Buy<li>Two.<ul><li>Three.</ul><li>Four.</ul><p>End.</article>'
    assert main_text(items) == "One.\n\nTwo.\n\nThree.\n\nFour.\n\nEnd."
    assert main_text('<aside><p>See<div>also</div></aside><article><p>Text.') == "Text."


def test_main_text_of_a_page_within_one_form():
    story = "".join(f"<p>Sentence number {i} of a story that goes on for a while.</p>" for i in range(5))
    page = f'<body><form id="page"><nav><a href="/">Home</a></nav><div>{story}</div><button>Go</button></form></body>'
    assert main_text(page).count("Sentence number") == 5 and "Go" not in main_text(page)
    page = f"<article>{story}<form>Your name <input><label>Mail</label></form></article>"
    assert "name" not in main_text(page) and main_text(page).count("Sentence number") == 5


def test_main_text_without_furniture_named_by_parts():
    story = "".join(f"<p>Sentence number {i} of a story that goes on for a while.</p>" for i in range(5))
    names = ["ad-slot", "newsletter-signup", "cookie-banner", "social-links", "box js-promo_2", "comments-section"]
    page = "<article>" + "".join(f'<div class="{n}"><p>Gone {n}</p></div>' for n in names) + story
    page += '<section id="comments">' + "<p>Nice read, thank you all for it, I come back each day!</p>" * 30
    assert main_text(page + "</section></article>").split("\n\n") == main_text(f"<article>{story}</article>").split("\n\n")
    # a wrapper named after what it lacks holds the story itself
    assert main_text(f'<article><div class="ad-free">{story}</div></article>').count("Sentence number") == 5


def test_main_text_of_long_pages():
    page = "<article>" + "<p>A line of a long page." * 20_000
    assert main_text(page).count("A line") == 20_000


def test_main_text_column(spark):
    rows = spark.createDataFrame([(None,), ("<p>a</p>",)], "html string")
    assert [r[0] for r in rows.select(extract_main_text("html")).collect()] == ["", "a"]


def test_quality_separates_held_out_texts(spark):
    rng = np.random.default_rng(1)
    good = [" ".join(rng.choice(["the", "river", "runs", "to", "sea", "and", "rain", "falls"], 60)) for _ in range(80)]
    bad = [" | ".join(rng.choice(["buy", "$$$", "now", "###", "click", "free!!"], 60)) for _ in range(80)]
    texts = [t for pair in zip(good, bad, strict=True) for t in pair]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id bigint, text string")
    labels = docs.where("doc_id < 120").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    scorer = quality.fit_scorer(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score("text", scorer)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(120, 160))
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality.fit_scorer(docs, labels.where("doc_id < 0")).scores(["x", None]).tolist() == [0.5, 0.5]


def test_example_pieces_come_from_all_over_a_text(spark):
    texts = [None, "", "short", "x" * 40, "a" * 40 + "b" * 40 + "é" * 41]
    rows = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = [r[0] for r in rows.orderBy("id").select(quality.text_pieces(F.col("text"), 4, 10)).collect()]
    assert [f and f[0] for f in found[:4]] == texts[:4] or found[0] in (None, [None])
    assert [len(p) for p in found[4]] == [10] * 4 and found[4][0] == "a" * 10 and found[4][3] == "é" * 10


@pytest.mark.parametrize("shard_rows", [16_384, 37])
def test_top_k_matches_sorting_all_products(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    values = np.random.default_rng(4).integers(-3, 4, size=(150, 6))
    values[20:60] = values[19]
    data = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [None] * 6), (None, [1] * 6)]
    rows = spark.createDataFrame(data, "vec_id bigint, vector array<bigint>")
    got = topk.top_k(rows, rows.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect()
    expected = []
    for i in range(0, 150, 10):
        scores = values @ values[i]
        best = sorted((j for j in range(150) if j != i), key=lambda j, s=scores: (-s[j], j))[:5]
        expected += [(i, r, j, int(scores[j])) for r, j in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected


@pytest.mark.parametrize("ranked_rows", [50_000, 20])
def test_shards_are_equal_and_hold_the_mixture(spark, monkeypatch, ranked_rows):
    monkeypatch.setattr(sharding, "RANKED_ROWS", ranked_rows)
    data = [(i, None if i % 10 == 9 else f"s{i % 10 // 4}", "old") for i in range(403)] + [(None, "s0", "old")] * 2
    rows = spark.createDataFrame(data, "doc_id bigint, source string, shard string")
    found = sharding.interleave(rows, shards=4).toPandas()
    assert len(found) == 405
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and len(shard) in (101, 102)
        assert abs(shard["source"].isna().sum() - 10) <= 1
    assert sharding.interleave(rows.where("doc_id < 0")).count() == 0


def test_packing_keeps_every_id_once(spark):
    spec = vocabulary("word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(spec)
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id bigint, text string").repartition(3)
    found = packing.pack(docs, packing.word_tokenizer(spec), new_run_dir(spark, "pack"), capacity=64, most_open=2)
    found = found.toPandas()
    for i, text in enumerate(TEXTS):
        own = found[found["doc_id"] == i].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert set(own["doc_tokens"]) == {len(ids)}
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 64


def test_pieces_match_the_sentencepiece_library(spark):
    model = vocabulary("piece_bpe_32k.model").read_bytes()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id bigint, text string")
    found = pieces.encode_pieces(docs, model)
    rows = {r.doc_id: r for r in found.collect()}
    assert all(rows[i].ids == reference.encode(t or "") and rows[i].restored and rows[i].parity
               for i, t in enumerate(TEXTS))
    texts = {r[0]: r[1] for r in found.select("doc_id", pieces.decode_pieces(F.col("ids"), model)).collect()}
    assert texts == {i: t or "" for i, t in enumerate(TEXTS)}


def test_parity_follows_the_words_of_each_text():
    encoder = pieces.PieceEncoder(vocabulary("piece_bpe_32k.model").read_bytes())
    library = encoder.reference

    class OtherLibrary:
        """Stands for a library that encodes one word in its own way."""

        def encode(self, texts, num_threads):
            return [[0] if "river" in t.split(" ") else library.encode(t) for t in texts]

    encoder.reference = OtherLibrary()
    texts = ["the river runs", "rain falls", " a  river", None]
    for _ in range(2):
        assert [same for _, same in encoder.encode(texts)] == [False, True, False, True]
    encoder.table.most_parts = 0
    assert [same for _, same in encoder.encode(texts)] == [False, True, False, True]

    class OtherTexts:
        """Stands for a library that encodes some texts in its own way."""

        def encode(self, texts, num_threads):
            return [[0] if "river" in t else library.encode(t) for t in texts]

    # models that change white space themselves are compared text by text
    encoder.by_words, encoder.reference = False, OtherTexts()
    assert [same for _, same in encoder.encode(texts)] == [False, True, False, True]
