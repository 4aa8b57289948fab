"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text is binned, and the model is a lookup table per
feature and per chosen pair of features.  Cyclic boosting learns them:
shallow trees on one feature (or pair) after the other each correct the
tables a little.  A score is a sum of table entries, so every document can
be scored in one pass and every score can be explained.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.tables import batch
from reefer.llm.text import WordHasher, runs, text_blocks

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE = 60, 0.15
LABELLED_ROWS = 20_000  # at most so many labelled documents are learned from

UPPER, LOWER, DIGIT = (np.zeros(256, bool) for _ in range(3))
UPPER[65:91], LOWER[97:123], DIGIT[48:58] = True, True, True
SYMBOL = np.zeros(256, bool)
SYMBOL[33:127] = True
SYMBOL &= ~(UPPER | LOWER | DIGIT)
STOP = np.zeros(256, bool)
STOP[[33, 44, 46, 59, 63]] = True  # ! , . ; ?
FEATURES = ("words", "word_length", "upper", "digits", "symbols", "stops", "lines", "different_words", "repeated_runs", "commonest_word")


def text_features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """A row of ``FEATURES`` for each text; shares are of bytes or words, and 0 for empty texts."""
    words = hasher.words(data, offsets)
    size, n = np.diff(offsets), np.diff(words.bounds)
    out = np.zeros((len(size), len(FEATURES)))
    total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
    part = lambda x, whole: x / np.maximum(whole, 1)
    letters = total(UPPER[data] | LOWER[data])
    out[:, 0] = np.log1p(n)
    out[:, 1] = part(np.diff(np.r_[0, np.cumsum(words.ends - words.starts)][words.bounds]), n)
    out[:, 2] = part(total(UPPER[data]), letters)
    out[:, 3] = part(total(DIGIT[data]), size)
    out[:, 4] = part(total((SYMBOL & ~STOP)[data]), size)
    out[:, 5] = part(total(STOP[data]), n)
    out[:, 6] = part(total(data == 10), n)
    three = runs(words.hashes, 3)
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b > a:
            s = np.sort(words.hashes[a:b])
            first = np.flatnonzero(np.r_[True, s[1:] != s[:-1], True])
            out[i, 7], out[i, 9] = (len(first) - 1) / (b - a), np.diff(first).max() / (b - a)
        if b - a > 3:
            s = np.sort(three[a:b - 2])
            out[i, 8] = (s[1:] == s[:-1]).mean()
    return out


def best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the split of neighbouring bins that helps most."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + 1) + (gradient.sum() - g)**2 / (weight.sum() - w + 1) if len(g) else np.zeros(1)
    k = int(np.argmax(gain))
    return float(gain[k]), k + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton steps of a tree of up to four leaves over the bins of one feature, or two."""
    out = np.zeros_like(gradient)

    def grow(cell: tuple[slice, ...], depth: int) -> None:
        g, w = gradient[cell], weight[cell]
        options = [(*best_cut(g.sum(axis=other), w.sum(axis=other)), k) for k in range(g.ndim) if g.shape[k] > 1
                   for other in [tuple(j for j in range(g.ndim) if j != k)]]
        gain, at, axis = max(options, default=(0, 0, 0))
        if depth == 0 or gain <= g.sum()**2 / (w.sum() + 1) + 1e-9:
            out[cell] = g.sum() / (w.sum() + 1)
            return
        low, high = list(cell), list(cell)
        middle = cell[axis].start + at
        low[axis], high[axis] = slice(cell[axis].start, middle), slice(middle, cell[axis].stop)
        grow(tuple(low), depth - 1)
        grow(tuple(high), depth - 1)

    grow(tuple(slice(0, n) for n in gradient.shape), 2)
    return out


class AdditiveModel(NamedTuple):
    cuts: np.ndarray  # of each feature, between its bins
    base: float
    tables: np.ndarray  # of each feature
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = binned(features, self.cuts)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        wide = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[wide[:, a], wide[:, b]]
        return 1 / (1 + np.exp(-total))


def binned(features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(c, x, "right") for c, x in zip(cuts, features.T)], axis=1)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of all features in turn, then those of the pairs that explain most of the rest."""
    count = features.shape[1]
    if not len(labels):
        return AdditiveModel(np.zeros((count, BINS - 1)), 0.0, np.zeros((count, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    cuts = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = binned(features, cuts)
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    tables, total = np.zeros((count, BINS)), np.full(len(labels), base)

    def step(cell: np.ndarray, shape: tuple[int, ...], table: np.ndarray) -> None:
        p = 1 / (1 + np.exp(-total))
        sums = [np.bincount(cell, x, int(np.prod(shape))).reshape(shape) for x in (labels - p, p * (1 - p))]
        change = RATE * np.clip(shallow_tree(*sums), -4, 4)
        table += change
        total[:] += change.reshape(-1)[cell]

    for _ in range(ROUNDS):
        for k in range(count):
            step(bins[:, k], (BINS,), tables[k])
    wide, rest = bins * PAIR_BINS // BINS, labels - 1 / (1 + np.exp(-total))
    cells = {(a, b): wide[:, a] * PAIR_BINS + wide[:, b] for a, b in combinations(range(count), 2)}
    gain = {k: (np.bincount(c, rest, PAIR_BINS**2)**2 / (np.bincount(c, minlength=PAIR_BINS**2) + 1)).sum() for k, c in cells.items()}
    pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 2):
        for k, pair in enumerate(pairs):
            step(cells[pair], (PAIR_BINS, PAIR_BINS), pair_tables[k])
    return AdditiveModel(cuts, base, tables, pairs, pair_tables)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``rows`` labels are used, those whose doc_id hashes lowest.
    NULL labels are left out.  Without labels every score is one half.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in batches:
            for low, high, data, offsets in text_blocks(part.column(1)):
                yield batch(pa.schema([("quality", pa.int32()), ("features", pa.list_(pa.float64()))]), part.column(0)[low:high],
                            text_features(data, offsets, hasher).tolist())

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(measure, "quality int, features array<double>").collect()
    found.sort()  # the same model whatever the order in which rows arrive
    return fit(np.array([r[1] for r in found]).reshape(-1, len(FEATURES)), np.array([r[0] for r in found], float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs`` (doc_id, text; other columns are ignored).

    The score is the probability that a document is good.  NULL counts as
    the empty text, which is scored like any other.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in batches:
            for low, high, data, offsets in text_blocks(rows.column(1)):
                yield batch(pa.schema([("doc_id", pa.int64()), ("score", pa.float64())]), rows.column(0)[low:high],
                            model.scores(text_features(data, offsets, hasher)))

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
