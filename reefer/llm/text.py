"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Its 64-bit hash depends on nothing but its
bytes, so hashes from different tasks and runs can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
BLOCK_BYTES = 1 << 20


class Words(NamedTuple):
    hashes: np.ndarray  # uint64 of every word
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    starts: np.ndarray  # byte positions in the block
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: first and last row, bytes, and each text's offsets.

    NULL reads as the empty text.  A longer text forms a run of its own, so
    memory is bounded by the limit and the longest single text.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


class WordHasher:
    """Finds and hashes words; ``lower`` makes A-Z equal to a-z.

    With ``bare`` ASCII punctuation parts words as white space does.
    """

    def __init__(self, lower: bool = True, bare: bool = False):
        self.apart = SPACE | PUNCTUATION if bare else SPACE
        self.codes = CODES.copy()
        if lower:
            self.codes[65:91] = CODES[97:123]
        self.up = self.down = np.ones(1, np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        if len(self.up) < n + 1:
            self.up = np.r_[np.uint64(1), np.full(n, STEP, np.uint64)].cumprod(dtype=np.uint64)
            self.down = np.r_[np.uint64(1), np.full(n, pow(STEP, -1, 2**64), np.uint64)].cumprod(dtype=np.uint64)
        solid = np.r_[False, ~self.apart[data], False]
        change = solid[1:] != solid[:-1]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        inside = np.unique(cuts[solid[cuts] & solid[cuts + 1]])  # texts that touch without white space between them
        edges = np.flatnonzero(change)
        if len(inside):
            edges = np.sort(np.r_[edges, inside, inside])
        starts, ends = edges[::2], edges[1::2]
        sums = self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        return Words(hashes, np.searchsorted(starts, offsets), starts, ends)

    def beginnings(self, words: Words, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words found last."""
        ends = np.minimum(words.starts + size, words.ends)
        return mix((self.sums[ends] - self.sums[words.starts]) * self.down[words.starts] + np.uint64(size << 40))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(STEP) + hashes[k:k + n]
    return mix(total)


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted: hashes of ``size`` words in a row.

    A text of fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    every, out = runs(words.hashes, size), []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            s = np.sort(every[a:b - size + 1])
            out.append(s[np.r_[True, s[1:] != s[:-1]]])
        else:
            out.append(runs(words.hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else every[:0])
    return out
