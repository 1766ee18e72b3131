"""SentencePiece encoding and decoding on the ``tokenizers`` library.

Reads a SentencePiece model file itself and rebuilds it: normaliser, white
space marker, pieces with scores (unigram or merges) and byte fallback. Every
distinct word is also encoded by the ``sentencepiece`` library once, so that
any difference between the two shows up in the result.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from sluice.llm.words import PartTable, encode_texts, in_chunks, kept, one_by_one

MARKER = "▁"
#: Piece types of the model file, and the model type of merged pairs.
UNKNOWN, USER_DEFINED, MERGES = 2, 4, 2
#: Texts encoded and decoded together.
ROWS_AT_ONCE = 1_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, data[at : at + size]
            at += size


class PieceModel:
    """The parts of a SentencePiece model file that encoding depends on."""

    def __init__(self, data: bytes) -> None:
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        normaliser: dict = {}
        for number, value in _fields(data):
            if number == 1:
                own = dict(_fields(value))
                score = struct.unpack("<f", own[2])[0] if 2 in own else 0.0
                self.pieces.append((own.get(1, b"").decode("utf-8"), score, own.get(3, 1)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normaliser = dict(_fields(value))
        self.merges = trainer.get(3, 1) == MERGES
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = normaliser.get(2, b"")
        self.add_prefix = bool(normaliser.get(3, 1))
        self.drop_extra_space = bool(normaliser.get(4, 1))
        self.ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        self.unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        #: No piece holds a marker behind another character, so words can be encoded apart.
        self.words_apart = not any(MARKER in p.lstrip(MARKER) for p, _, _ in self.pieces)

    def merge_rules(self) -> list[tuple[str, str]]:
        """Pairs to merge, best resulting piece first."""
        found = []
        for piece, score, kind in self.pieces:
            if kind == 1:
                for cut in range(1, len(piece)):
                    left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                    if left is not None and right is not None:
                        found.append((-score, left, right))
        return [(self.pieces[a][0], self.pieces[b][0]) for _, a, b in sorted(found)]

    def normalizer(self):
        """Steps before the white space marker is set, or None if texts stay as they are."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.drop_extra_space:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """A tokenizer for normalised text in which the marker stands for spaces."""
        if self.merges:
            model = models.BPE(vocab=self.ids, merges=self.merge_rules(), unk_token=self.pieces[self.unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.byte_fallback)
        made = Tokenizer(model)
        own = [AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == USER_DEFINED]
        if own:
            made.add_tokens(own)
        steps = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
        made.decoder = decoders.Sequence(steps + ([decoders.Strip(" ", 1, 0)] if self.add_prefix else []))
        return made


class PieceEncoder:
    """Encodes and decodes batches of texts with a SentencePiece model."""

    #: Runs of spaces belong to the word behind them. Words encoded in one call.
    spaced_words = regex.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
    words_at_once = 64

    def __init__(self, data: bytes, most_parts: int = 300_000) -> None:
        self.model = PieceModel(data)
        self.normalizer, self.tokenizer = self.model.normalizer(), self.model.tokenizer()
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.table = PartTable(self._encode_parts, most_parts)
        self.begins = np.array([p.startswith(MARKER) for p, _, _ in self.model.pieces])
        #: Whether words can be compared with the library one by one; if not, whole texts are.
        self.by_words = self.model.add_prefix and not self.model.drop_extra_space
        #: Words of the table that the library encodes otherwise.
        self.differing: set[str] = set()

    def _each(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _compare(self, groups: list[list[str]], found: dict[str, list[int]]) -> None:
        """Note the words that the library encodes otherwise; it sets the first marker itself."""
        texts = ["".join(g)[1:].replace(MARKER, " ") for g in groups]
        expected = self.reference.encode(texts, num_threads=1)
        for group, text, ids in zip(groups, texts, expected, strict=True):
            if text and ids != [i for p in group for i in found[p]]:
                if len(group) > 1:
                    self._compare([[p] for p in group], found)
                # words that only differ side by side all count
                if self.differing.isdisjoint(group):
                    self.differing.update(group)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        if not self.table.codes:
            self.differing.clear()
        single = [p for p in parts if p[:1] == MARKER and MARKER not in p[1:]] if self.model.words_apart else []
        known = set(single)
        others = [p for p in parts if p not in known]
        found = dict(zip(others, self._each(others), strict=True))
        groups = [single[i : i + self.words_at_once] for i in range(0, len(single), self.words_at_once)]
        joined = ["".join(g) for g in groups]
        for group, ids in zip(groups, self._each(joined), strict=True):
            # each of these words begins with the only marker in it
            starts = np.flatnonzero(self.begins[ids]).tolist()
            own = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            found.update(zip(group, own if len(own) == len(group) else self._each(group), strict=True))
        if self.by_words:
            self._compare(groups, found)
            self._compare([[p] for p in others if p[:1] == MARKER], found)
        return [found[p] for p in parts]

    def _with_parity(self, words: pa.ListArray, cut: Callable) -> list[tuple[np.ndarray, bool]]:
        """Ids of each text, and whether the library encodes all its words the same way."""
        ids = list(encode_texts(words, cut, self.table))
        if not self.differing:
            return [(i, True) for i in ids]
        known = words.flatten().dictionary_encode()
        differs = np.array([p in self.differing for p in cut(known.dictionary)[0]], bool)[known.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(differs)])[words.offsets.to_numpy()]
        return list(zip(ids, (np.diff(ends) == 0).tolist(), strict=True))

    def _spaced(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Ids and parity of texts of any form."""
        parts = []
        for text in texts:
            text = self.normalizer.normalize_str(text) if self.normalizer else text
            text = (MARKER if self.model.add_prefix and text else "") + text.replace(" ", MARKER)
            parts.append(self.spaced_words.findall(text) if self.model.words_apart else [text][: len(text)])
        ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(ends), pa.array([w for p in parts for w in p], pa.string()))
        return self._with_parity(words, lambda found: [found.to_numpy(zero_copy_only=False).tolist()])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, bool]]:
        """Ids of each text in turn, none for null, and whether the library encodes all its words the same way."""
        # single spaces between words need no look at the text itself
        able = self.model.words_apart and self.model.add_prefix and self.normalizer is None
        marked = lambda found: [[MARKER + w for w in found.to_numpy(zero_copy_only=False).tolist()]]
        for chunk in in_chunks(texts):
            plain = [able and t != "" and t[0] != " " and "  " not in t and MARKER not in t for t in chunk]
            easy = pc.split_pattern(pa.array([t for t, p in zip(chunk, plain, strict=True) if p], pa.string()), " ")
            first = self._with_parity(easy, marked)
            second = self._spaced([t for t, p in zip(chunk, plain, strict=True) if not p])
            found = iter(first), iter(second)
            found = [next(found[not p]) for p in plain]
            if not self.by_words:
                expected = self.reference.encode(chunk, num_threads=1)
                found = [(ids, ids.tolist() == own) for (ids, _), own in zip(found, expected, strict=True)]
            yield from found

    def decode(self, ids: list) -> list[str]:
        """The normalised text behind each list of ids."""
        return self.tokenizer.decode_batch([list(i) for i in ids], skip_special_tokens=False)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a SentencePiece model, given as the content of its file.

    Returns per row its id, ``ids`` (array of int, empty for null and empty
    texts), ``restored`` (whether decoding gives the text back, up to the
    model's normalisation) and ``parity`` (whether the ``sentencepiece``
    library encodes all words of the text the same way).
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(model, lambda: PieceEncoder(model))
        for batch in one_by_one(batches, keeps=True):
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_numpy(zero_copy_only=False)]
                found = list(encoder.encode(texts))
                ids = [i.astype(np.int32) for i, _ in found]
                clean = [encoder.normalizer.normalize_str(t) for t in texts] if encoder.normalizer else texts
                restored = [a == b for a, b in zip(encoder.decode(ids), clean, strict=True)]
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                flat = np.concatenate([*ids, np.empty(0, np.int32)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(restored),
                     pa.array([same for _, same in found])], ["id", "ids", "restored", "parity"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(encoded, "id bigint, ids array<int>, restored boolean, parity boolean")
    return out.withColumnRenamed("id", id_col)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text column for a column of id lists; null for null."""

    @pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = kept(model, lambda: PieceEncoder(model))
        for batch in one_by_one(batches, keeps=True):
            texts = iter(encoder.decode(batch.dropna().tolist()))
            yield pd.Series([None if i is None else next(texts) for i in batch], dtype=object)

    return decoded(ids)
