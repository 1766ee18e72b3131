"""Removing passages that documents repeat from earlier ones, word for word.

A passage counts as repeated when a window of consecutive words also starts
in a document with a smaller id. Each window is filed under an anchor, its
phrase of ``ANCHOR_WORDS`` words with the smallest hash, so equal windows
share their anchor. Only text around anchors found in two or more documents
goes on to the index shards, each distinct stretch of it once; there, an
FM-index finds all places of every window by backward search. Anchors with too
much text for one shard, as in a footer of very many documents, have their
windows grouped by a hash of all their words instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sluice.llm.fm_index import FMIndex
from sluice.llm.words import in_chunks, one_by_one
from sluice.plans.workspace import materialize

#: Words of an anchor, and words that one index should hold.
ANCHOR_WORDS, INDEXED_WORDS = 6, 500_000
#: Words around one anchor, over all documents, up to which they are indexed together.
SHARED_WORDS = 20_000
#: Rows cut out of long documents that are handed on together.
ROWS_AT_ONCE = 50_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and where each text's words end."""
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    words, ends = lists.flatten(), lists.offsets.to_numpy()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    coded = words.filter(pa.array(real)).dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    return hashes[coded.indices.to_numpy()], np.concatenate([[0], np.cumsum(real)])[ends]


def _anchors(texts: list[str], window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text with windows: its number, and runs of windows with the same anchor as anchor, start, windows."""
    hashes, ends = _word_hashes(texts)
    width = min(ANCHOR_WORDS, window)
    if len(hashes) < window:
        return
    grams = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        grams = (grams ^ hashes[i : i + len(grams)]) * MIX
        grams ^= grams >> np.uint64(29)
    # smallest phrase hash of every window, doubling the span covered
    least, span, choices = grams, 1, window - width + 1
    while span < choices:
        step = min(span, choices - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    for number, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        if end - start >= window:
            own = least[start : end - window + 1]
            begins = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            yield number, own[begins].view(np.int64), begins, np.diff(np.append(begins, len(own)))


def _anchor_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in one_by_one(batches):
        ids, done = batch.column(0).to_numpy(), 0
        for texts in in_chunks(batch.column(1).to_numpy(zero_copy_only=False)):
            found = [(np.full(len(a), ids[done + i]), a, b, n) for i, a, b, n in _anchors(texts, window)]
            done += len(texts)
            if found:
                own, anchors, starts, counts = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors), pa.array(own), pa.array(starts.astype(np.int32)),
                    pa.array(counts.astype(np.int32))], ["anchor", "id", "start", "windows"])


def _stretches(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Cut the text around each run of windows out of its document; of common anchors, a hash of each window."""
    columns = ["anchor", "content", "stretch", "id", "start"]
    for batch in one_by_one(batches):
        rows = []
        for own, text, runs in zip(batch["id"], batch["text"], batch["runs"], strict=True):
            words = text.encode("utf-8").split()
            for run in runs:
                # a common anchor's windows go apart, so that equal ones meet whatever is around them
                size = 1 if run["common"] else run["windows"]
                for start in range(run["start"], run["start"] + run["windows"], size):
                    part = b" ".join(words[start : start + size + window - 1])
                    content = xxhash.xxh3_64_intdigest(part) - (1 << 63)
                    rows.append((run["anchor"], content, None if run["common"] else part, own, start))
                    if len(rows) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)


def first_documents(stretches: list[bytes], ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each stretch the smallest id of a stretch that holds it too."""
    words = pa.array([w for s in stretches for w in (*s.split(), None)], pa.binary()).dictionary_encode()
    symbols = words.indices.fill_null(-1).to_numpy().astype(np.int64) + 1
    stops = np.flatnonzero(symbols == 0)
    begins = np.concatenate([[0], stops[:-1] + 1])
    counts = stops - begins - window + 1
    ends = np.cumsum(counts)
    places = np.repeat(begins - ends + counts, counts) + np.arange(ends[-1])
    owner = np.repeat(np.arange(len(stretches)), stops - begins + 1)
    firsts = ids[owner[places]]
    index = FMIndex(symbols, window)
    found, low, high = index.search(symbols, places, window)
    if len(found):
        low, which = np.unique(low, return_index=True)[0], np.unique(low, return_inverse=True)[1]
        tops = np.zeros(len(low), np.int64)
        tops[which] = high
        held = np.append(ids[owner[index.suffixes]], np.iinfo(np.int64).max)
        firsts[found] = np.minimum.reduceat(held, np.column_stack([low, tops]).ravel())[::2][which]
    return np.split(firsts, ends[:-1])


def _search_shards(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Index and search rows sorted by anchor, in shards that keep each anchor together."""

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        firsts = first_documents(rows["stretch"].tolist(), rows["id"].to_numpy(), window)
        return pd.DataFrame({"anchor": rows["anchor"], "content": rows["content"], "firsts": firsts})

    held, words = [], 0
    for batch in one_by_one(batches):
        held.append(batch)
        words += int(batch["stretch"].map(lambda s: s.count(b" ") + 2).sum())
        if words >= INDEXED_WORDS:
            rows = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
            if cut:
                yield searched(rows[:cut])
                held = [rows[cut:]]
                words = int(held[0]["stretch"].map(lambda s: s.count(b" ") + 2).sum())
    rows = pd.concat(held, ignore_index=True) if held else []
    if len(rows):
        yield searched(rows)


def remove_repeats(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 13) -> DataFrame:
    """Remove every word covered by a window of words that also starts in a document with a smaller id.

    ASCII white space separates words; all windows are judged on the input.
    Returns all columns of ``docs``, with the words that are left, and adds
    ``n_words`` (before) and ``n_removed``. A text that loses words has the
    others joined by single spaces, possibly none; other texts stay as they
    are, null included. Columns of ``docs`` named like an added one are replaced. Rows with a null id are neither changed nor searched.
    ``folder`` is a fresh shared folder.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    texts = texts.where("id IS NOT NULL AND text IS NOT NULL")
    runs = texts.mapInArrow(lambda batches: _anchor_rows(batches, window),
                            "anchor bigint, id bigint, start int, windows int")
    # counted before the shuffle, so that no task gets all rows of a common anchor
    around = F.sum(F.col("windows") + window).alias("words")
    shared = runs.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), around)
    shared = shared.where("low < high").select("anchor", (F.col("words") > SHARED_WORDS).alias("common"))
    runs = runs.join(materialize(shared, f"{folder}/shared"), "anchor")
    runs = runs.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "windows", "common")).alias("runs"))
    # of equal texts only the first is searched; the others repeat all of it
    equal = texts.select("id", F.md5("text").alias("digest"))
    copies = equal.join(equal.groupBy("digest").agg(F.min("id").alias("first")), "digest").where("id > first")
    copies = materialize(copies.select("id"), f"{folder}/copies")
    runs = runs.join(copies, "id", "left_anti")
    cut = texts.join(runs, "id").mapInPandas(
        lambda batches: _stretches(batches, window),
        "anchor bigint, content bigint, stretch binary, id bigint, start int")
    cut = materialize(cut, f"{folder}/stretches", compression="zstd")
    distinct = cut.where("stretch IS NOT NULL").groupBy("anchor", "content").agg(
        F.min("id").alias("id"), F.first("stretch").alias("stretch"))
    distinct = distinct.repartition("anchor").sortWithinPartitions("anchor")
    firsts = distinct.mapInPandas(lambda batches: _search_shards(batches, window),
                                  "anchor bigint, content bigint, firsts array<bigint>")
    windows = cut.where("stretch IS NULL").groupBy("anchor", "content").agg(F.min("id").alias("first"))
    firsts = firsts.unionByName(windows.select("anchor", "content", F.array("first").alias("firsts")))
    hits = cut.select("anchor", "content", "id", "start").join(firsts, ["anchor", "content"])
    places = F.transform("firsts", lambda first, i: F.when(first < F.col("id"), F.col("start") + i))
    hits = hits.select("id", F.filter(places, lambda p: p.isNotNull()).alias("places")).where(F.size("places") > 0)
    hits = hits.groupBy(F.col("id").alias("hit_id")).agg(F.flatten(F.collect_list("places")).alias("places"))
    hits = hits.withColumn("whole", F.lit(False)).unionByName(
        copies.select(F.col("id").alias("hit_id"), F.lit(None).cast("array<int>").alias("places"),
                      F.lit(True).alias("whole")))
    hits = materialize(hits, f"{folder}/hits")

    @pandas_udf("text string, n_words bigint, n_removed bigint")
    def without(texts: pd.Series, places: pd.Series, copies: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts, whole in zip(texts, places, copies, strict=True):
            words = (text or "").encode("utf-8").split()
            gone = 0
            if whole is True and len(words) >= window:
                gone, text = len(words), ""
            elif starts is not None and len(starts):
                turns = np.zeros(len(words) + 1, np.int64)
                np.add.at(turns, starts, 1)
                np.add.at(turns, np.asarray(starts) + window, -1)
                left = np.flatnonzero(np.cumsum(turns)[:-1] == 0).tolist()
                gone, text = len(words) - len(left), b" ".join([words[i] for i in left]).decode("utf-8")
            rows.append((text, len(words), gone))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    rest = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    both = rows.join(hits, F.col("id") == F.col("hit_id"), "left").withColumn("left", without("text", "places", "whole"))
    columns = [F.col("left.text").alias(c) if c == text_col else F.col("row")[c].alias(c)
               for c in docs.columns if c in rest or c == text_col]
    return both.select(*columns, "left.n_words", "left.n_removed")
