"""Text quality from how well zstandard dictionaries of good and bad text fit.

Two dictionaries are built from labelled text. A text like the good examples
compresses better with their dictionary than with the other; the difference,
normalised by the sizes, is calibrated into a probability on labelled texts
that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sluice.llm.words import one_by_one

#: Size of a dictionary, and compression level.
DICTIONARY_BYTES, LEVEL = 128 << 10, 3
SIZES = "struct<raw: bigint, bad: bigint, good: bigint>"


def text_pieces(text: Column, pieces: int, piece_chars: int) -> Column:
    """A text in ``pieces`` parts of ``piece_chars`` characters, spread evenly from its start to its end.

    A text with no more characters than they hold together is one part.
    """
    length = F.char_length(text)
    start = lambda i: F.floor((length - piece_chars) * i / max(1, pieces - 1)).cast("int") + 1
    spread = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring(text, start(i), F.lit(piece_chars)))
    return F.when(length <= pieces * piece_chars, F.array(text)).otherwise(spread)


def _dictionary(texts: list[str]) -> bytes:
    """Dictionary content from parts of example texts; the parts themselves if they are too few to train on."""
    parts = [t.encode("utf-8", "replace") for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(parts)[-DICTIONARY_BYTES:]


class CompressionScorer:
    """Probability that a text is good, from its compressed sizes."""

    def __init__(self, bad: bytes, good: bytes) -> None:
        self.contents, self.weights, self.base = (bad, good), None, 0.5
        self._tools: list | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}

    def _sizes(self, text: str | None) -> tuple[int, int, int]:
        if self._tools is None:
            dicts = [zstandard.ZstdCompressionDict(c) for c in self.contents]
            for d in dicts:
                d.precompute_compress(level=LEVEL)
            self._tools = [zstandard.ZstdCompressor(dict_data=d, level=LEVEL, write_content_size=False,
                                                    write_dict_id=False) for d in dicts]
        raw = (text or "").encode("utf-8", "replace")
        return len(raw), *(len(tool.compress(raw)) for tool in self._tools)

    def sizes(self, texts) -> np.ndarray:
        """Bytes of each text, and compressed with the dictionaries of bad and of good text."""
        return np.array([self._sizes(t) for t in texts], np.int64).reshape(-1, 3)

    @staticmethod
    def _features(sizes: np.ndarray) -> np.ndarray:
        raw, bad, good = sizes.astype(float).T
        gain, rate, length = 10 * (bad - good) / (bad + good), good / (raw + 1), np.log1p(raw)
        return np.column_stack([np.ones_like(raw), gain, rate, length, gain**2, rate**2, length**2,
                                gain * length, gain * rate])

    def calibrate(self, sizes: np.ndarray, labels: np.ndarray, rounds: int = 50) -> None:
        """Fit a logistic curve over the size difference, the compression rate and the length, given ``sizes``."""
        self.base = float(labels.mean()) if len(labels) else 0.5
        if len(set(labels.tolist())) < 2:
            return
        rows = self._features(sizes)
        middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        middle[0], spread[0] = 0, 1
        rows = (rows - middle) / spread
        weights = np.zeros(rows.shape[1])

        def loss(own: np.ndarray) -> float:
            return float(np.logaddexp(0, (1 - 2 * labels) * (rows @ own)).sum() + own @ own / 2)

        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (rows * (chance * (1 - chance))[:, None]) + np.eye(len(weights))
            step = np.linalg.solve(slope, rows.T @ (labels - chance) - weights)
            # a full step can overshoot where the curve is flat
            while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
                step = step / 2
            weights = weights + step
        self.weights = (middle, spread, weights)

    def scores(self, texts) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.base)
        middle, spread, weights = self.weights
        return 1 / (1 + np.exp(-np.clip((self._features(self.sizes(texts)) - middle) / spread @ weights, -30, 30)))


def fit_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "quality", sample_rows: int = 6_000, pieces: int = 4,
               piece_chars: int = 500) -> CompressionScorer:
    """Fit a scorer on labelled documents.

    ``labels`` holds ids and 0/1 labels; rows where either is null are left
    out. At most ``sample_rows`` of them, in a fixed pseudo-random order, are
    used. About half of them make the dictionaries, each text with ``pieces``
    parts of ``piece_chars`` characters from all over it, so that their
    product with ``sample_rows`` bounds what reaches the driver. The others
    calibrate the score; their whole texts are compressed by tasks. With one
    class or no labels every score is that class's share, or 0.5.
    """
    picked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    picked = picked.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # the sample has at most sample_rows short rows
    rows = texts.join(F.broadcast(picked), "id").withColumn("half", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)))
    examples = rows.where("half = 0").select("id", "label", text_pieces(F.col("text"), pieces, piece_chars).alias("parts"))
    parts = [(r["label"], r["parts"] or []) for r in sorted(examples.collect(), key=lambda r: r["id"])]
    scorer = CompressionScorer(*(_dictionary([p for label, own in parts if label == c for p in own]) for c in (0, 1)))

    @pandas_udf(SIZES)
    def compressed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in one_by_one(batches):
            yield pd.DataFrame(scorer.sizes(batch.tolist()), columns=["raw", "bad", "good"])

    measured = rows.where("half = 1").select("id", "label", compressed("text").alias("sizes")).select(
        "id", "label", "sizes.*").toPandas().sort_values("id")
    scorer.calibrate(measured[["raw", "bad", "good"]].to_numpy(), measured["label"].to_numpy(float))
    return scorer


def quality_score(text, scorer: CompressionScorer):
    """Column with the probability (0 to 1) that each whole text is good; null and empty texts get one too."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in one_by_one(batches):
            yield pd.Series(scorer.scores(batch.tolist()), dtype="float64")

    return score(text)
