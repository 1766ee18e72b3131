"""Packing documents into token sequences of fixed length, in bounded space.

Each partition keeps a fixed number of open sequences and puts every piece
where it leaves the least room. When it fits nowhere, the fullest sequence is
closed. What is still open at the end of the partitions is joined into full
sequences by a last step.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.words import PartTable, encode_texts, in_chunks, kept, one_by_one
from sluice.plans.workspace import materialize

#: Rows handed on at once, and partitions whose open sequences are joined by one task.
ROWS_AT_ONCE, JOINED_PARTITIONS = 512, 16
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and treats words apart.

    Splitting at ASCII white space first gives the same ids as encoding whole
    texts. A word of letters with marks behind it is encoded in two parts, and
    many runs of letters in one call: in a vocabulary with word ends, the ids
    tell where each run stops.
    """

    marks = ".,;:!?%$#&*)"

    def __init__(self, spec: str, most_parts: int = 300_000) -> None:
        self.tokenizer, self.table = Tokenizer.from_str(spec), PartTable(self._encode_parts, most_parts)
        suffix = json.loads(spec)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if suffix and word.endswith(suffix)]] = True

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        runs = [p for p in parts if p.isalpha()]
        found = dict(zip(others := [p for p in parts if not p.isalpha()], self._each(others), strict=True))
        for at in range(0, len(runs), 1000):
            own = runs[at : at + 1000]
            ids = self._each([" ".join(own)])[0]
            stops = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(stops) == len(own):
                found.update((w, ids[a:b]) for w, a, b in zip(own, [0, *stops], stops, strict=False))
            else:
                found.update(zip(own, self._each(own), strict=True))
        return [found[p] for p in parts]

    def _cut(self, words: pa.Array) -> list[list[str]]:
        runs = pc.ascii_rtrim(words, characters=self.marks)
        plain = pc.utf8_is_alpha(runs)
        firsts = pc.if_else(plain, pc.ascii_lower(runs), words)
        lengths = pc.if_else(plain, pc.utf8_length(runs), pc.utf8_length(words))
        firsts, words, lengths = (x.to_numpy(zero_copy_only=False).tolist() for x in (firsts, words, lengths))
        return [firsts, [w[n:] for w, n in zip(words, lengths, strict=True)]]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; none for null."""
        for chunk in in_chunks(texts):
            yield from encode_texts(pc.ascii_split_whitespace(pa.array(chunk, pa.string())), self._cut, self.table)


def word_tokenizer(spec: str) -> Callable[[], Callable[[list], Iterator[np.ndarray]]]:
    """Builds the encoder of a tokenizer, given as its JSON text; packing tasks that follow each other share it."""
    return lambda: kept(spec, lambda: WordTokenizer(spec)).encode


class OpenSequences:
    """The open sequences of one partition; a sequence is a list of pieces with their offsets."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.open: list[tuple[int, list]] = []  # room left, pieces

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece best-fit; returns the sequence that had to be closed for it, if any."""
        closed = None
        fitting = [(room, i) for i, (room, _) in enumerate(self.open) if room >= length]
        if fitting:
            room, at = min(fitting)
            pieces = self.open.pop(at)[1]
        else:
            if len(self.open) >= self.most_open:
                closed = self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))[1]
            room, pieces = self.capacity, []
        pieces.append((*piece, self.capacity - room))
        if room == length:
            return self._both(closed, pieces)
        self.open.append((room - length, pieces))
        return closed

    @staticmethod
    def _both(closed: list | None, full: list) -> list:
        # a piece that opens a sequence never fills it, so only one of the two can be there
        return full if closed is None else closed


def _pack_partition(batches: Iterator[pd.DataFrame], build: Callable, capacity: int, most_open: int,
                    end_id: int) -> Iterator[pd.DataFrame]:
    encode, space = build(), OpenSequences(capacity, most_open)
    sequence, rows = TaskContext.get().partitionId() << 33, []
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "offset", "sequence_id", "open"]

    def close(pieces: list, still_open: bool = False) -> None:
        nonlocal sequence
        rows.extend((*piece, sequence, still_open) for piece in pieces)
        sequence += 1

    for batch in one_by_one(batches, keeps=True):
        for doc_id, own in zip(batch["doc_id"].tolist(), encode(batch["text"].tolist()), strict=True):
            ids = np.append(own, np.uint32(end_id)).astype("<u4")
            for start in range(0, len(ids), capacity):
                part = ids[start : start + capacity]
                piece = (doc_id, start, len(part), part.tobytes(), len(ids))
                done = [(*piece, 0)] if len(part) == capacity else space.place(piece, len(part))
                if done:
                    close(done)
            if len(rows) >= ROWS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows.clear()
    for _, pieces in space.open:
        close(pieces, still_open=True)
    yield pd.DataFrame(rows, columns=columns)


def _join_open(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Lay the pieces of open sequences end to end and cut the line into sequences."""
    out, filled = [], 0
    first = (int(rows["sequence_id"].min()) >> 33 << 33) + (1 << 32)
    for row in rows.sort_values(["sequence_id", "offset"]).itertuples():
        done = 0
        while done < row.length:
            take = min(row.length - done, capacity - filled % capacity)
            out.append((row.doc_id, row.start + done, take, row.ids[4 * done : 4 * (done + take)], row.doc_tokens,
                        first + filled // capacity, filled % capacity))
            done, filled = done + take, filled + take
    return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, build_encoder: Callable, folder: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 2048, most_open: int = 64, end_id: int = 1) -> DataFrame:
    """Pack the tokens of all documents, each followed by ``end_id``, into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Pieces of a
    sequence leave no gaps. Documents longer than ``capacity`` are cut at its
    multiples; what stays open at the end of partitions may be cut once more.
    A null or empty text consists of ``end_id`` alone; a null id stays null.
    ``folder`` is a fresh shared folder for the packed pieces.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    # ids go through pandas as text, so that a null doesn't turn the others into floats
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    packed = rows.mapInPandas(lambda batches: _pack_partition(batches, build_encoder, capacity, most_open, end_id),
                              PIECES.replace("doc_id bigint", "doc_id string") + ", open boolean")
    packed = materialize(packed, f"{folder}/pieces", compression="zstd")
    group = F.floor(F.shiftright("sequence_id", 33) / JOINED_PARTITIONS).alias("group")
    joined = packed.where("open").groupBy(group).applyInPandas(
        lambda rows: _join_open(rows, capacity), PIECES.replace("doc_id bigint", "doc_id string"))
    pieces = packed.where("NOT open").drop("open").unionByName(joined)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("bigint"))
