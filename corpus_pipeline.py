"""From raw documents to packed token sequences, in five stages.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import lines, packing, quality, repeats, simhash
from sluice.llm.queries import GOOD_SCORE, vocabulary
from sluice.plans.workspace import materialize, new_run_dir
from sluice.sources.tables import read_table


#: Columns that stages add for their own decisions; those of the documents are set aside meanwhile.
COUNTS = ("n_lines", "n_repeated", "n_near", "n_words", "n_removed")


def set_aside(docs: DataFrame) -> DataFrame:
    """The documents with columns named like a stage's counts under other names."""
    return docs.withColumnsRenamed({c: f"document_{c}" for c in docs.columns if c in COUNTS})


def as_before(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names again."""
    names = zip(set_aside(docs).columns, docs.columns, strict=True)
    return kept.select(*(F.col(aside).alias(name) for aside, name in names))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels, rejects."""
    scorer = quality.fit_scorer(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score("text", scorer) >= GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines; documents that had nothing else go."""
    kept = lines.remove_repeated_lines(set_aside(docs), new_run_dir(spark, "lines"))
    left = (F.col("n_repeated") + F.col("n_near") == 0) | (F.trim("text") != "")
    return as_before(kept.where(F.coalesce(left, F.lit(True))), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = simhash.simhash_groups(docs, new_run_dir(spark, "simhash"), shingle_words=3, max_bits=3)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that an earlier document holds; documents that had nothing else go."""
    kept = repeats.remove_repeats(set_aside(docs), new_run_dir(spark, "repeats"), window=13)
    return as_before(kept.where("n_removed = 0 OR n_removed < n_words"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048 ids."""
    tokenizer = packing.word_tokenizer(vocabulary("word_bpe_49k.json").decode("utf-8"))
    return packing.pack(docs, tokenizer, new_run_dir(spark, "packing"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/stage_{number}")
    return docs
