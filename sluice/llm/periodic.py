"""Runs of words that repeat with a fixed period, as stuck templates and generators leave them.

A run of period q matches itself q words further on: it lies on a diagonal of
the table of equal word pairs. Words are taken in order. Each word carries on
the diagonals of its earlier occurrences, and a diagonal that ends long enough
is a run. Only an earlier occurrence that the next words share can lie on such
a diagonal, and of those the nearest is enough; so a word has few of them,
however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sluice.llm.words import in_chunks, one_by_one

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def earlier_occurrences(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lags and shared words of earlier occurrences that diagonals can follow, in order of place.

    A word's earlier occurrence at lag q counts if the next words agree too:
    ``shared`` words for lags up to ``shared``, and the next higher
    ``shared * 2**k`` for longer ones.
    """
    names, span, found = words.astype(np.int64), 1, []
    places = np.arange(len(words))
    while len(places):
        order = np.argsort(names[places], kind="stable")
        ordered, own = places[order], names[places][order]
        same = own[1:] == own[:-1]
        lags = (ordered[1:] - ordered[:-1])[same]
        if span >= shared:
            fits = (lags <= span) & ((lags > span // 2) | (span == shared))
            found.append((ordered[1:][same][fits], lags[fits], np.full(int(fits.sum()), span)))
        # stretches of words that occur once are part of no longer stretch that repeats
        group = np.cumsum(np.append(True, ~same))
        repeated = np.append(same, False) | np.append(False, same)
        names = np.full(len(words), -1)
        names[ordered[repeated]] = group[repeated]
        places = np.flatnonzero((names[:-span] >= 0) & (names[span:] >= 0)) if span < len(words) else places[:0]
        pairs = names[places] * (int(group[-1]) + 1) + names[places + span]
        names[places] = pairs
        span *= 2
    if not found:
        return (np.empty(0, np.int64),) * 3
    places, lags, spans = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(places, kind="stable")
    return places[order], lags[order], spans[order]


def find_runs(words: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, given numbers that stand for words."""
    shared = 1
    while 4 * shared <= least_words:
        shared *= 2
    runs, active = [], {}  # lag -> first place of the diagonal, place it has reached, words shared from there

    def end(lag: int, first: int, last: int, span: int) -> None:
        length = last - first + span + lag
        if length >= max(least_words, least_repeats * lag):
            runs.append((first - lag, length, lag))

    for place, lag, span in zip(*(x.tolist() for x in earlier_occurrences(words, shared)), strict=True):
        first, last, _ = active.get(lag, (place, place - 1, span))
        if last < place - 1:
            end(lag, *active[lag])
            first = place
        active[lag] = (first, place, span)
    for lag, diagonal in active.items():
        end(lag, *diagonal)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(texts: list[str], least_words: int, least_repeats: int) -> pa.StructArray:
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    flat, ends = lists.flatten(), lists.offsets.to_numpy()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    words, ends = flat.filter(pa.array(real)), np.append(0, np.cumsum(real))[ends]
    coded = words.dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    # equal words of different texts are different words here
    found = find_runs(coded.indices.to_numpy() + text * len(coded.dictionary), least_words, least_repeats)
    starts, lengths, periods = np.array(found, np.int64).reshape(-1, 3).T
    marks = np.bincount(starts + periods, minlength=len(words) + 1) - np.bincount(
        starts + lengths, minlength=len(words) + 1)
    kept = np.cumsum(marks)[:-1] == 0
    places = np.append(0, np.cumsum(kept))[ends].astype(np.int32)
    left = pc.binary_join(pa.ListArray.from_arrays(places, words.filter(pa.array(kept)).cast(pa.string())), " ")
    inside = np.searchsorted(starts, ends).astype(np.int32)
    starts = starts - ends[np.searchsorted(ends, starts, side="right") - 1]
    runs = pa.ListArray.from_arrays(inside, pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(lengths), pa.array(periods)], fields=list(RUN)))
    return pa.StructArray.from_arrays([pa.array(np.diff(ends)), runs, left], ["n_words", "runs", "text"])


def periodic_runs(text: Column | str, least_words: int = 24, least_repeats: int = 3) -> Column:
    """Column with the periodic runs of each whole text and the text without their repeats.

    Words lie between ASCII white space. A run is a stretch of words with
    smallest period q that can't be extended in either direction and has at
    least ``least_words`` words and ``least_repeats`` (3 or more) times q.
    The fields are ``n_words``, ``runs`` (``start`` from 0, ``length``,
    ``period``, by start and then period) and ``text``: the words, joined by
    spaces, without those that any run holds after its first q words. A null
    or empty text has no words, no runs and an empty text.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")

    @arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in one_by_one(batches):
            parts = [_collapse(texts, least_words, least_repeats)
                     for texts in in_chunks(batch.to_numpy(zero_copy_only=False))]
            yield pa.concat_arrays(parts) if parts else _collapse([], least_words, least_repeats)

    return find(text)
