"""Texts in pieces that fit in memory, and their token ids, encoding each distinct word a single time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa

#: Characters of text whose words are looked up together.
CHARS_AT_ONCE = 1 << 21
Batch = TypeVar("Batch")


def _give_back() -> None:
    """Return unused memory to the system, as far as the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


#: What this worker keeps for further tasks that need it too, by key.
_kept: dict[object, object] = {}


def kept(key: object, build: Callable[[], Batch]) -> Batch:
    """What ``build`` returns, kept from task to task until one starts that keeps nothing or something else."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def one_by_one(batches: Iterator[Batch], keeps: bool = False) -> Iterator[Batch]:
    """The batches in turn, giving back the memory of used ones.

    Python workers outlive their tasks, so what earlier ones kept goes as
    well, unless this one ``keeps`` it.
    """
    if not keeps:
        _kept.clear()
    _give_back()
    for batch in batches:
        yield batch
        del batch
        _give_back()


def in_chunks(texts: list[str | None], most_chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Texts in order, in lists of about ``most_chars`` characters; null becomes empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


class PartTable:
    """Remembers the ids of word parts; afresh once it holds ``most_parts``."""

    def __init__(self, encode_parts: Callable[[list[str]], list[Sequence[int]]], most_parts: int) -> None:
        self.encode_parts, self.most_parts = encode_parts, most_parts
        self._reset()

    def _reset(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.empty(1 << 14, np.int64), np.empty(1 << 14, np.int64)

    @staticmethod
    def _put(held: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
        if at + len(new) > len(held):
            held = np.concatenate([held[:at], np.empty(at + 2 * len(new), held.dtype)])
        held[at : at + len(new)] = new
        return held

    def look_up(self, parts: list[str]) -> np.ndarray:
        """A code for each part, good until the next call."""
        if len(self.codes) > self.most_parts:
            self._reset()
        new = list(dict.fromkeys(p for p in parts if p not in self.codes))
        if new:
            found, known = self.encode_parts(new), len(self.codes)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            total = int(lengths.sum())
            self.ids = self._put(self.ids, self.used, np.fromiter(chain.from_iterable(found), np.uint32, total))
            self.starts = self._put(self.starts, known, self.used + np.cumsum(lengths) - lengths)
            self.lengths = self._put(self.lengths, known, lengths)
            self.used += total
            self.codes.update(zip(new, range(known, known + len(new)), strict=True))
        return np.fromiter(map(self.codes.__getitem__, parts), np.int64, len(parts))

    def ids_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids behind codes, one after the other, and where each code's ids end."""
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[codes] - ends + lengths, lengths)
        places += np.arange(len(places))
        return self.ids[places], ends


def encode_texts(words: pa.ListArray, cut: Callable[[pa.Array], list[list[str]]],
                 table: PartTable) -> Iterator[np.ndarray]:
    """Ids of each text, given its words.

    ``cut`` turns distinct words into lists of first parts, second parts and so
    on, which are encoded apart.
    """
    coded = words.flatten().dictionary_encode()
    columns = cut(coded.dictionary)
    size = len(coded.dictionary)
    codes = table.look_up([part for column in columns for part in column]).reshape(len(columns), size).T
    ids, ends = table.ids_of(codes[coded.indices.to_numpy()].ravel())
    ends = np.concatenate([[0], ends])[words.offsets.to_numpy() * len(columns)]
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield ids[start:end]
