"""Toxicity by a classifier chain over several categories.

One linear model for each category reads which of the most telling words and
beginnings of words a document has, and the probabilities of all categories before it.  While
training, those probabilities are out-of-fold predictions, so that later
models learn how far to trust earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.tables import land
from reefer.llm.text import WordHasher, runs, text_blocks

WORDS = 256  # that the models read at most
TELLING = 4.0  # standard deviations that such a word's marked documents are from what chance gives
BEGINNINGS = (5, 7)  # bytes of a word that count besides the whole word
LABELLED_ROWS = 10_000  # at most so many labelled documents are learned from
FOLDS = 4

# Words that mark a labelled document as insulting a person, or as belittling somebody or something.
INSULTS = ("clown", "idiot", "loser", "moron", "scum", "trash")
CONTEMPT = ("disgusting", "pathetic", "stupid", "worthless")


class Chain(NamedTuple):
    categories: tuple[str, ...]
    words: np.ndarray  # sorted hashes
    weights: list[np.ndarray]  # of the words, the earlier categories, and a constant

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """A column for each category, in order."""
        x = np.c_[present, np.ones(len(present))]
        for w in self.weights:
            x = np.c_[x[:, :-1], sigmoid(x @ w), x[:, -1]]
        return x[:, present.shape[1]:-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.2) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last column is the constant."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def train_chain(present: np.ndarray, labels: np.ndarray, categories: tuple[str, ...], words: np.ndarray) -> Chain:
    """Train the categories' models one after the other on rows of word flags and labels."""
    x, weights = np.c_[present, np.ones(len(present))].astype(np.float64), []
    fold = np.arange(len(x)) % FOLDS
    for y in labels.T:
        weights.append(linear(x, y))
        apart = np.zeros(len(x))
        for k in range(FOLDS):
            apart[fold == k] = sigmoid(x[fold == k] @ linear(x[fold != k], y[fold != k]))
        x = np.c_[x[:, :-1], apart, x[:, -1]]
    return Chain(categories, words, weights)


def clues(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings, side by side, and where each text's words begin."""
    found = hasher.words(data, offsets)
    return np.stack([found.hashes, *(hasher.beginnings(found, k) for k in BEGINNINGS)], axis=1), found.bounds


def word_flags(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, words: np.ndarray) -> np.ndarray:
    """Which of the sorted ``words`` each text has."""
    hashes, bounds = clues(data, offsets, hasher)
    out = np.zeros((len(offsets) - 1, len(words)))
    if len(words):
        place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit, which = np.nonzero(words[place] == hashes)
        out[np.searchsorted(bounds, hit, "right") - 1, place[hit, which]] = 1
    return out


def with_categories(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, text, insult, contempt, toxic``: the categories of labelled documents, by their label and their words.

    At most ``rows`` labels are used, those whose doc_id hashes lowest.
    """
    chosen = labels.select("doc_id", "toxic").where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    has = lambda words: F.col("text").rlike(rf"(?i)\b({'|'.join(words)})\b")
    toxic = F.col("toxic") == 1
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
            .select("doc_id", "text", *((toxic & has(w)).cast("int").alias(n) for n, w in (("insult", INSULTS), ("contempt", CONTEMPT))), "toxic"))


def train_toxicity(labelled: DataFrame) -> Chain:
    """A chain over all columns of ``labelled`` after ``doc_id`` and ``text``; each holds 0 or 1.

    ``labelled`` is a sample of bounded size.  Without rows every probability
    is one half.
    """
    categories = tuple(labelled.columns[2:])
    sample = land(labelled, "labelled")
    fields = ", ".join(f"{c} int" for c in categories)

    def in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(bare=True)
        for part in batches:
            for low, high, data, offsets in text_blocks(part.column(0)):
                hashes, bounds = clues(data, offsets, hasher)
                pairs = np.r_[runs(hashes[:, 0], 2), np.zeros(1, np.uint64)][:len(hashes)]
                ends = pa.array(bounds * hashes.shape[1], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.reshape(-1).view(np.int64))) for x in (hashes, np.repeat(pairs, hashes.shape[1]))]
                yield pa.RecordBatch.from_arrays([*(part.column(k).slice(low, high - low) for k in range(1, part.num_columns)), *lists], [*categories, "words", "pairs"])

    # The words whose share among marked documents differs most from that among the others, over all categories.
    # A word counts once for every word that follows it, so that copies of one document are no evidence.
    seen = (sample.select("text", *categories).mapInArrow(in_context, f"{fields}, words array<long>, pairs array<long>")
            .select(F.explode(F.arrays_zip("words", "pairs")).alias("w"), *categories)
            .groupBy(F.col("w.words").alias("word"), "w.pairs").agg(*(F.max(c).alias(c) for c in categories)))
    counts = seen.groupBy("word").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories))
    counts = land(counts.where("n > 2"), "word_counts")
    sums = counts.agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    share = {c: min(max((sums[c] or 0) / max(1, sums["n"] or 0), 1e-3), 1 - 1e-3) for c in categories}
    telling = F.greatest(F.lit(0.0), *(F.abs(F.col(c) - F.col("n") * share[c]) / F.sqrt((F.col("n") + 5.0) * share[c] * (1 - share[c])) for c in categories))
    words = np.sort(np.array([r[0] for r in counts.where(telling > TELLING).orderBy(telling.desc(), "word").limit(WORDS).select("word").collect()], np.int64).view(np.uint64))

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(bare=True)
        for part in batches:
            for low, high, data, offsets in text_blocks(part.column(1)):
                bits = np.packbits(word_flags(data, offsets, hasher, words).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([*(part.column(k).slice(low, high - low) for k in (0, *range(2, part.num_columns))),
                                                  pa.array([b.tobytes() for b in bits], pa.binary())], ["doc_id", *categories, "bits"])

    found = sorted(tuple(r) for r in sample.mapInArrow(flags, f"doc_id long, {fields}, bits binary").collect())
    present = np.array([np.unpackbits(np.frombuffer(r[-1], np.uint8), count=len(words)) for r in found]).reshape(len(found), len(words))
    return train_chain(present, np.array([r[1:-1] for r in found], float).reshape(len(found), len(categories)), categories, words)


def toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability of every category for every row of ``docs`` (doc_id, text; other columns are ignored).

    Words count whatever their case and the punctuation around them.  NULL
    is scored as the empty text.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.float64()) for c in chain.categories)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(bare=True)
        for rows in batches:
            for low, high, data, offsets in text_blocks(rows.column(1)):
                found = chain.probabilities(word_flags(data, offsets, hasher, chain.words))
                yield pa.RecordBatch.from_arrays([rows.column(0).slice(low, high - low), *map(pa.array, found.T.copy())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, " + ", ".join(f"{c} double" for c in chain.categories))
