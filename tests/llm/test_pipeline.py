"""The whole way from documents to packed sequences, on small tables made up for the test."""

import random

import corpus_pipeline


def test_pipeline_drops_what_each_stage_finds(spark, tmp_path):
    rng = random.Random(7)
    good = lambda size: " ".join(rng.choice(["river", "rain", "runs", "slowly", "over", "old", "stones", "and", "moss",
                                             "until", "evening", "falls", "behind", "hills"]) for _ in range(size))
    passage, line = good(60), "A line that stands in several documents, word for word."
    texts = [f"{good(40)}\n{good(40)}" for _ in range(60)] + [" ".join(["$$$ buy!! now ###"] * 30) for _ in range(60)]
    texts[1] += f"\n{line}"
    texts[2] += f"\n{line}"
    texts[3] += f" {passage}"
    texts[4] += f" {passage}"
    texts[6] = texts[5]
    rows = [(i, t, "en", "made up", i) for i, t in enumerate(texts)] + [(900, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(len(texts))], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept, states = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        states.append({r.doc_id: r for r in kept.collect()})
    quality, lines, copies, passages = states
    assert set(quality) - {900} == set(range(60))
    assert line in lines[1].text and line not in lines[2].text
    # the copy had no line of its own
    assert 5 in copies and 6 not in copies
    assert passage in passages[3].text and passage not in passages[4].text
    assert all(passages[i].n_words == i for i in passages if i != 900)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces["doc_id"]) == set(passages)
    assert pieces.groupby("doc_id")["length"].sum().eq(pieces.groupby("doc_id")["doc_tokens"].first()).all()
