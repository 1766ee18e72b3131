"""Token counts of a byte-level BPE vocabulary, by merging many words at a time.

Texts are split into words as the vocabulary's library does. The words that
a task hasn't met yet are laid end to end in one array of symbols. In every
round each word merges its pair of lowest rank, all words at the same time,
until no word has a pair left; the symbols that survive are its tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from sluice.llm.words import CHARS_AT_ONCE, in_chunks, one_by_one

#: How byte-level vocabularies split texts.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside the ranges whose class is the same in all versions of Unicode that libraries follow.
UNSETTLED = regex.compile(r"[^\x00-՗₠-ꟍ]")
#: Where no word of a long text can go on.
BREAK = re.compile(r"\S(?= )")
NO_PAIR = np.iinfo(np.int32).max


def symbol_of_byte(byte: int) -> str:
    """The printable character that stands for a byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in shown else chr(256 + byte - sum(b < byte for b in shown))


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library would with the given JSON text of a byte-level BPE."""

    def __init__(self, spec: str, most_words: int = 500_000) -> None:
        parts = json.loads(spec)
        model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
        plain = not any(model.get(x) for x in ("dropout", "ignore_merges", "continuing_subword_prefix",
                                               "end_of_word_suffix"))
        if (model["type"] != "BPE" or not plain or split.get("type") != "ByteLevel" or split["add_prefix_space"]
                or not split.get("use_regex", True) or parts["normalizer"]
                or any(t[x] for t in added for x in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        self.splitter = Tokenizer.from_str(spec).pre_tokenizer
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.counts, self.most_words = {}, most_words
        self._read_merges(model)

    def _read_merges(self, model: dict) -> None:
        ids, size = model["vocab"], max(model["vocab"].values()) + 1
        letters = [symbol_of_byte(b) for b in range(256)]
        self.byte_ids, self.size = np.array([ids[c] for c in letters], np.int64), size
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, both = (np.array([ids[x] for x in own], np.int64) for own in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        made = np.full(size, len(merges))
        made[self.byte_ids] = -1
        made[both[::-1]] = np.arange(len(merges))[::-1]
        if (np.maximum(made[left], made[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before one that makes its parts")
        keys = left * size + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.both = keys[order], order.astype(np.int32), both
        # bytes that are neighbours in no token; words fall apart there
        code = {c: b for b, c in enumerate(letters)}
        self.touch = np.zeros((256, 256), bool)
        self.touch[[code[a[-1]] for a, _ in merges], [code[b[0]] for _, b in merges]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR) if len(self.keys) else np.full(len(keys), NO_PAIR)

    def merged_sizes(self, words: list[str]) -> np.ndarray:
        """How many symbols are left of each word."""
        raw = [w.encode("utf-8") for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        # a sequence is a stretch of a word that merges on its own
        first = np.ones(len(data), bool)
        first[1:] = ~self.touch[data[:-1], data[1:]]
        first[(ends - sizes)[sizes > 0]] = True
        symbols = self.byte_ids[data]
        word = np.repeat(np.arange(len(raw)), sizes)
        rank = np.full(len(data), NO_PAIR, np.int32)
        inner = np.flatnonzero(~first[1:])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(first)
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(rank, starts)
            going = np.repeat(lowest < NO_PAIR, lengths)
            # finished sequences leave the arrays
            lowest = np.repeat(lowest, lengths)[going]
            symbols, word, rank, first = symbols[going], word[going], rank[going], first[going]
            merge = np.flatnonzero(rank == lowest)
            # in a row of equal symbols every other pair merges, from the left
            opens = np.append(True, np.diff(merge) > 1)[: len(merge)]
            place = np.arange(len(merge))
            merge = merge[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
            symbols[merge] = self.both[rank[merge]]
            sizes -= np.bincount(word[merge], minlength=len(sizes))
            left = np.ones(len(symbols), bool)
            left[merge + 1] = False
            merge = merge - np.arange(len(merge))
            symbols, word, rank, first = symbols[left], word[left], rank[left], first[left]
            # only pairs beside a new symbol have a new rank
            stale = np.concatenate([merge, merge[merge > 0] - 1])
            paired = stale[stale + 1 < len(symbols)]
            paired = paired[~first[paired + 1]]
            rank[stale] = NO_PAIR
            rank[paired] = self._rank(symbols[paired], symbols[paired + 1])
        return sizes

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text without special tokens, in lists of bounded size."""
        start = 0
        while start < len(text):
            stop = BREAK.search(text, start + CHARS_AT_ONCE) if len(text) - start > CHARS_AT_ONCE else None
            part = text[start : stop.end() if stop else len(text)]
            start += len(part)
            if UNSETTLED.search(part):
                yield [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)]
            else:
                yield WORDS.findall(part)

    def count(self, texts: list[str | None]) -> Iterator[int]:
        """Number of tokens of each text in turn; 0 for null."""
        for chunk in in_chunks(texts):
            if len(self.counts) > self.most_words:
                self.counts = {}
            totals, waiting, held = [0] * len(chunk), [], 0
            for number, text in enumerate(chunk):
                parts = self.special.split(text)
                totals[number] = len(parts) - 1
                for part in parts:
                    for words in self._words(part):
                        waiting.append((number, words))
                        held += len(words)
                        if held > CHARS_AT_ONCE:
                            self._add(waiting, totals)
                            waiting, held = [], 0
            self._add(waiting, totals)
            yield from totals

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        new = [w for w in set().union(*(words for _, words in waiting)) if w not in self.counts]
        self.counts.update(zip(new, self.merged_sizes(new).tolist(), strict=True))
        for number, words in waiting:
            totals[number] += sum(map(self.counts.__getitem__, words))


def token_count(text: Column | str, spec: str) -> Column:
    """Column with the number of tokens of each whole text.

    ``spec`` is the JSON text of a byte-level BPE vocabulary. Nothing is added
    or cut off; strings of special tokens within a text count as those
    tokens, as in the library. Null and empty texts have 0 tokens.
    """

    @pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(spec)
        for batch in one_by_one(batches):
            yield pd.Series(list(counter.count(batch.tolist())), dtype="int64")

    return count(text)
