"""Stretches of words that repeat with a fixed period, found by a dictionary of basic factors.

The dictionary names every factor (words in a row) whose length is a power
of two, so that equal factors of a text have equal names.  A stretch of
period q repeats the factor at its start q words later.  So for each length
the occurrences that follow within twice that length propose periods.
Where they lie close together they form an arithmetic progression, whose
inner members all have the same word before them; only its first one can
begin a stretch or its repetition, which keeps proposals about as few as
words.  Names of falling lengths then extend each proposal to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reefer.llm.text import STEP, WordHasher, Words, mix, text_blocks

LEAST_WORDS = 12

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.large_string())])


class Factors:
    """Names of the factors of each power-of-two length that occur more than once in their text."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        self.ends = np.repeat(bounds[1:], sizes)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        at, key = np.arange(len(words)), mix(words + text * np.uint64(STEP))
        while len(at):
            _, name, count = np.unique(key, return_inverse=True, return_counts=True)
            again = count[name] > 1
            at, name = at[again], name[again]
            if not len(at):
                break
            self.levels.append((at, name))
            size = 1 << len(self.levels)  # of the next factors: two of these in a row
            second = np.minimum(np.searchsorted(at, at + size // 2), len(at) - 1)
            whole = (at[second] == at + size // 2) & (at + size <= self.ends[at])
            key = name[whole] * np.int64(len(count)) + name[second[whole]]
            at = at[whole]

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many words from ``x`` on equal those from ``y`` on, two different places of one text."""
        total = np.zeros(len(x), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            at, name = self.levels[level]
            i, j = (np.minimum(np.searchsorted(at, p + total), len(at) - 1) for p in (x, y))
            same = (at[i] == x + total) & (at[j] == y + total) & (name[i] == name[j])
            total += same.astype(np.int64) << level
        return total


def proposals(words: np.ndarray, bounds: np.ndarray, factors: Factors) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stretch may begin, each with its period."""
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for level, (at, name) in enumerate(factors.levels):
        size = 1 << level
        order = np.argsort(name, kind="stable")
        at, name = at[order], name[order]
        key = name * np.int64(4 * len(words) + 4) + at  # rising; a name's occurrences are far from the next name's
        first = np.ones(len(at), bool)  # of its progression
        first[1:] = key[1:] - key[:-1] > size // 2
        own = np.flatnonzero(first)
        for low, high, back in ((size, 2 * size, False), (1 - 2 * size, 1 - size, True)):
            a, b = np.searchsorted(key, key[own] + low), np.searchsorted(key, key[own] + high)
            count = b - a
            partner = np.repeat(a - (np.cumsum(count) - count), count) + np.arange(count.sum())
            one = np.repeat(own, count)
            if back:
                one, partner = one[~first[partner]], partner[~first[partner]]
            i, j = np.minimum(at[one], at[partner]), np.maximum(at[one], at[partner])
            left = np.maximum(i - 1, 0)
            new = (words[left] != words[j - 1]) | (factors.ends[left] != factors.ends[i]) | (i == 0)
            starts.append(i[new])
            periods.append((j - i)[new])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """``start, length, period`` of every run, by start and period; text i has the words ``bounds[i]:bounds[i + 1]``.

    Periods are the smallest ones; a run has at least ``least`` words and
    two periods, and no word beside it continues it.
    """
    factors = Factors(words, bounds)
    start, period = proposals(words, bounds, factors)
    length = period + factors.common(start, start + period)
    long = length >= np.maximum(least, 2 * period)
    runs = np.stack([start[long], length[long], period[long]], axis=1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period span the same words.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(data: np.ndarray, words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that any run holds after its first period."""
    n = len(words.hashes)
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    bounds = np.searchsorted(kept, words.bounds)
    size = words.ends[kept] - words.starts[kept] + 1
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    size[last] -= 1  # no space after a text's last word
    ends = np.cumsum(size)
    out = np.r_[data, np.uint8(32)][np.repeat(words.starts[kept] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
    spaces = np.ones(len(kept), bool)
    spaces[last] = False
    out[ends[spaces] - 1] = 32
    offsets = np.r_[0, ends][bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out))


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``runs`` holds ``start, length, period``, in words from 0, of every
    longest stretch of at least ``least`` words that repeats its first
    ``period`` words at least once in full; periods are the smallest ones.
    ``collapsed`` is the text without the repetitions, its words joined by
    single spaces.  Words are parted by ASCII white space, and case counts.
    NULL and empty texts have no words.  Rows are independent of each other;
    a text needs memory in proportion to its length.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for rows in batches:
            for low, high, data, offsets in text_blocks(rows.column(1)):
                words = hasher.words(data, offsets)
                runs = find_runs(words.hashes, words.bounds, least)
                cuts = np.searchsorted(runs[:, 0], words.bounds)
                text = np.repeat(words.bounds[:-1], np.diff(cuts))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, 0] - text), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
                yield pa.RecordBatch.from_arrays([rows.column(0)[low:high].cast(pa.int64()), pa.array(np.diff(words.bounds)),
                                                  pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), fields), collapse(data, words, runs)], schema=FOUND)

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
