"""Benchmark passages in documents, found by spaced-seed hashing.

Fixed masks hash six words out of a window and ignore the others, so a
passage is still found when words in it were replaced.  The windows of all
documents are joined to those of the benchmark by hash; the words around
every hit then decide how much of the benchmark item is really there.  Items
shorter than the longest mask are looked up as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.membership import KeyFilter
from reefer.llm.tables import batch, land
from reefer.llm.text import STEP, WordHasher, mix, runs, text_blocks

# 1: the word counts, 0: any word will do.
MASKS = ("1110111", "1111011", "11011011", "1100110011")
SHORT = max(map(len, MASKS))  # items of fewer words have to agree in all of them
LEAST_WORDS = 13
LEAST_SHARE = 0.8


def masked(hashes: np.ndarray, mask: int) -> np.ndarray:
    """A hash of every window of the text under the mask of that number."""
    n = max(0, len(hashes) - len(MASKS[mask]) + 1)
    total = np.full(n, mask + 1, np.uint64)
    for k, used in enumerate(MASKS[mask]):
        if used == "1":
            total = total * np.uint64(STEP) + hashes[k:k + n]
    return mix(total)


def windows_of(hashes: np.ndarray, shape: int) -> tuple[int, np.ndarray]:
    """Width and hashes of all windows under a mask (its number) or of all ``-shape`` words in a row."""
    return (-shape, runs(hashes, -shape) ^ np.uint64(-shape)) if shape < 0 else (len(MASKS[shape]), masked(hashes, shape))


def overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """Words that agree when the item starts at ``shift``, and where in ``words`` they begin.

    All of them count if they are most of the item; else those of the best
    stretch, in which a different word costs two equal ones.
    """
    low, high = max(0, shift), min(len(words), shift + len(item))
    same = words[low:high] == item[low - shift:high - shift]
    if same.sum() >= LEAST_SHARE * len(item):
        return int(same.sum()), low + int(np.argmax(same))
    score = np.r_[0, np.cumsum(np.where(same, 1, -2))]
    lowest = np.minimum.accumulate(score)
    end = int(np.argmax(score - lowest))
    begin = int(np.flatnonzero(score[:end + 1] == lowest[end])[-1])
    return int(same[begin:end].sum()), low + begin


def item_words(benchmark: DataFrame) -> DataFrame:
    """``item_id, n_words, words`` of every different item with words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in batches:
            for low, high, data, offsets in text_blocks(rows.column(1)):
                words = hasher.words(data, offsets)
                parts = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                yield batch(pa.schema([("item_id", pa.int64()), ("n_words", pa.int64()), ("words", pa.binary())]), rows.column(0)[low:high],
                            [len(p) for p in parts], [p.tobytes() for p in parts])

    words = benchmark.select("item_id", "text").mapInArrow(split, "item_id long, n_words long, words binary")
    return words.where("n_words > 0").groupBy("n_words", "words").agg(F.min("item_id").alias("item_id"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_words, at_word``: which documents hold which benchmark items.

    A document holds an item when, aligned with it, 13 words or four fifths
    of the item agree, with at most one other word among three.  A-Z count
    as a-z.  ``n_words`` is the number of words that agree and ``at_word``
    the first one's place in the document, from 0.  Of equal items the
    smallest item_id is named.  Items of fewer than ten words are held where
    all their words stand in a row, so everyday phrases among them are found
    in many documents.  NULL and empty texts hold nothing and are held by
    nothing; without documents or items the result is empty.  Further columns
    are ignored.
    """
    items = land(item_words(benchmark), "items")
    longest = items.agg(F.max("n_words")).first()[0] or 0
    shapes = [-r["n_words"] for r in items.where(f"n_words < {SHORT}").select("n_words").distinct().collect()] + list(range(len(MASKS)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for item_id, words in zip(rows.column(0).to_pylist(), rows.column(1)):
                words = np.frombuffer(words.as_buffer(), np.uint64)
                for shape in range(len(MASKS)) if len(words) >= SHORT else (-len(words),):
                    _, found = windows_of(words, shape)
                    yield batch(pa.schema([("window", pa.int64()), ("item_id", pa.int64()), ("item_at", pa.int64())]),
                                found.view(np.int64), [item_id] * len(found), np.arange(len(found)))

    seeds = land(items.select("item_id", "words").mapInArrow(windows, "window long, item_id long, item_at long"), "seeds")
    known = KeyFilter(seeds.select("window"))
    regions = pa.schema([("doc_id", pa.int64()), ("base", pa.int64()), ("windows", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("words", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in batches:
            for low, _, data, offsets in text_blocks(rows.column(1)):
                words = hasher.words(data, offsets)
                hits, keys = [], []
                for shape in shapes:
                    width, h = windows_of(words.hashes, shape)
                    i = known.passing(h)
                    doc = np.searchsorted(words.bounds, i, "right") - 1
                    i = i[i + width <= words.bounds[doc + 1]]
                    hits.append(i)
                    keys.append(h[i])
                at, key = np.concatenate(hits), np.concatenate(keys)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, key = at[order], key[order].view(np.int64)
                doc = np.searchsorted(words.bounds, at, "right") - 1
                cuts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] - at[:-1] > longest)])
                out = []
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                    first, end = words.bounds[doc[a]], words.bounds[doc[a] + 1]
                    begin = max(first, at[a] - longest)
                    out.append((rows.column(0)[low + int(doc[a])].as_py(), int(begin - first), key[a:b], at[a:b] - begin,
                                words.hashes[begin:min(end, at[b - 1] + 2 * longest)].tobytes()))
                yield batch(regions, *map(list, zip(*out)))

    found = land(docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, base long, windows array<long>, places array<long>, words binary"), "regions")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for doc_id, base, item_id, shift, words, item in zip(*(rows.column(k) for k in range(6))):
                item = np.frombuffer(item.as_buffer(), np.uint64)
                n, at = overlap(np.frombuffer(words.as_buffer(), np.uint64), item, shift.as_py())
                if n >= (min(LEAST_WORDS, LEAST_SHARE * len(item)) if len(item) >= SHORT else len(item)):
                    out.append((doc_id.as_py(), item_id.as_py(), n, base.as_py() + at))
            yield batch(pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "n_words", "at_word")]), *(map(list, zip(*out)) if out else [[]] * 4))

    hits = found.select("doc_id", "base", F.explode(F.arrays_zip("windows", "places")).alias("hit")).select(
        "doc_id", "base", F.col("hit.windows").alias("window"), F.col("hit.places").alias("place"))
    aligned = hits.join(seeds, "window").select("doc_id", "base", "item_id", (F.col("place") - F.col("item_at")).alias("shift")).distinct()
    return (aligned.join(found.select("doc_id", "base", "words"), ["doc_id", "base"]).join(items.select("item_id", F.col("words").alias("item")), "item_id")
            .select("doc_id", "base", "item_id", "shift", "words", "item")
            .mapInArrow(verify, "doc_id long, item_id long, n_words long, at_word long")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", (-F.col("at_word")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "best.n_words", (-F.col("best.back")).alias("at_word")))
