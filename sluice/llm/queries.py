"""Jobs that apply each operator to its table in a data set folder.

Every job takes the session and the folder, and works on the whole table.
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    html_text,
    lines,
    packing,
    periodic,
    pieces,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
    topk,
    vectors,
    whitening,
)
from sluice.plans.workspace import new_run_dir
from sluice.sources.tables import read_table

#: Share of labelled rows kept out of the fit (every fifth by checksum), and the score that counts as good.
HELD_OUT_PARTS, GOOD_SCORE = 5, 0.3


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; a few megabytes that go to every executor."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every page, without menus, adverts and other page furniture."""
    pages = read_table(spark, root, "pages").select("page_id", "url", html_text.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in three bits or fewer."""
    docs = read_table(spark, root, "documents")
    groups = simhash.simhash_groups(docs, new_run_dir(spark, "simhash"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds, as counts and a checksum."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = repeats.remove_repeats(docs, new_run_dir(spark, "repeats"), window=13)
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a compression classifier that never sees the held-out labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 0
    scorer = quality.fit_scorer(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th vector, on components scaled to integers."""
    rows = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.where(finite).select("vec_id", scaled.alias("vector"))
    return topk.top_k(rows, rows.where("vec_id % 50 = 0"), k=5)


def mixed_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row count and the same mixture of sources."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = sharding.interleave(rows, shards=16)
    return dealt.select("doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of token sequences of 2048 ids, with a checksum of each piece."""
    tokenizer = packing.word_tokenizer(vocabulary("word_bpe_49k.json").decode("utf-8"))
    pieces_ = packing.pack(read_table(spark, root, "documents"), tokenizer, new_run_dir(spark, "packing"))
    return pieces_.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                          "sequence_id", "offset")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, with proof that decoding restores it."""
    return pieces.encode_pieces(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or within two edits."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs, new_run_dir(spark, "lines"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the same label linked at a cosine of 0.98 or more, and which of each group is kept."""
    linked = vectors.linked_vectors(read_table(spark, root, "embeddings"), new_run_dir(spark, "vectors"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_tokens(spark: SparkSession, root: str, most_tokens: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``most_tokens``."""
    counted = token_counts.token_count("text", vocabulary("byte_bpe_50k.json").decode("utf-8"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    docs = read_table(spark, root, "documents").select("doc_id", size.alias("n_bytes"), counted.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > most_tokens)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 32 whitened components with the largest variance of every vector, on components scaled to whole numbers.

    ``deviation`` is the squared distance from the mean, times the squared
    number of vectors; null where it doesn't fit. Vectors of another length
    than most are left out, like those with null or non-finite components.
    """
    rows = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    # the condition guards the arithmetic as well, whatever order it runs in
    rows = rows.select("vec_id", F.when(finite, scaled).alias("vector")).where("vector IS NOT NULL")
    rows = rows.where(F.size("vector") == whitening.usual_width(rows, "vector"))
    learnt = whitening.fit_whitening(rows, "vector", most_components=32)
    exact = "decimal(38,0)"
    apart = F.zip_with("vector", F.array(*map(F.lit, learnt.sums)).cast("array<bigint>"),
                       lambda x, total: (x * F.lit(learnt.count) - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda total, gap: (total + gap * gap).cast(exact))
    # worked out once per vector, before its components become rows
    turned = rows.select("vec_id", deviation.try_cast("bigint").alias("deviation"),
                         whitening.whiten("vector", learnt).alias("components"))
    turned = turned.select("vec_id", "deviation", F.posexplode("components").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, learnt.explained.tolist())).cast("array<double>"), F.col("at"))
    return turned.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(learnt.count).cast("bigint").alias("n"),
                         "deviation", "whitened", explained.alias("explained"),
                         F.lit(whitening.identity_error(rows, learnt)).alias("identity_error"))


def run_digest(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Periodic runs of each document as counts and checksums, with the run that repeats most often.

    Of runs that repeat equally often the first counts, then the one of
    shorter period. Expects ``doc_id`` and the text.
    """
    found = docs.select("doc_id", periodic.periodic_runs(text_col, least_words=24, least_repeats=3).alias("found"))
    found = found.select("doc_id", "found.runs", "found.text")
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines_ = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                      F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines_, ""), 256).alias("runs_sha256"),
                         F.sha2("text", 256).alias("collapsed_sha256"))
    milli = F.floor(F.col("best.length") * 1000 / F.col("best.period"))
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", milli.alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
