"""Canonical length-limited Huffman coding of integer ids with NumPy."""

from __future__ import annotations

import numpy as np

STRIDE = 256  # ids between two bit-offset checkpoints


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits per id (0 for ids that never occur) that minimise the total size under a limit.

    Package-merge: on every level the ids and the pairs of the level before
    compete by weight; an id's length is the number of levels it is bought on.
    """
    ids = np.flatnonzero(counts)
    ids = ids[np.argsort(counts[ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    if len(ids) > 1 << longest:
        raise ValueError(f"{len(ids)} ids do not fit codes of {longest} bits")
    weights = counts[ids].astype(np.float64)
    level, single = weights, [np.ones(len(ids), bool)]
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.r_[weights, pairs]
        order = np.argsort(both, kind="stable")
        level = both[order]
        single.append(order < len(ids))
    need = 2 * len(ids) - 2
    for own in reversed(single):
        bought = int(own[:need].sum())
        lengths[ids[:bought]] += 1
        need = 2 * (need - bought)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: by length, then by id, counting upwards."""
    out = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        longest = int(lengths[order[-1]])
        steps = np.uint64(1) << (longest - lengths[order].astype(np.int64)).astype(np.uint64)
        at = np.r_[np.uint64(0), np.cumsum(steps)[:-1]]
        out[order] = at >> (longest - lengths[order].astype(np.int64)).astype(np.uint64)
    return out


def encode(ids: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, highest first, and the bit offset of every ``STRIDE``-th id."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    if not len(ids):
        return b"", at
    out = np.zeros(int(ends[-1] >> 6) + 1, np.uint64)
    word, room = at >> 6, 64 - (at & 63) - size  # room below 0: the code runs into the next word
    over = np.flatnonzero(room < 0)
    high = code[ids] << np.maximum(room, 0).astype(np.uint64)
    high[over] = code[ids[over]] >> (-room[over]).astype(np.uint64)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    out[word[first]] = np.add.reduceat(high, first)
    out[word[over] + 1] += code[ids[over]] << (64 + room[over]).astype(np.uint64)
    return out.astype(">u8").tobytes()[:int(ends[-1] + 7 >> 3)], at[::STRIDE]


class Decoder:
    """Table-driven decoding; every entry holds an id and the length of its code."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(1, int(lengths.max(initial=0)))
        if self.bits > 24:
            raise ValueError("codes of over 24 bits are not supported")
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        entries = order.astype(np.int64) << 5 | lengths[order]
        self.table = np.zeros(1 << self.bits, np.int64)
        filled = np.repeat(entries, 1 << (self.bits - lengths[order].astype(np.int64)))
        self.table[:len(filled)] = filled

    def decode(self, blocks: list[tuple[np.ndarray, np.ndarray, int]]) -> list[np.ndarray]:
        """The ids of independent blocks (bytes, checkpoints, number of ids), all checkpoints side by side."""
        begins = np.cumsum([0] + [len(data) for data, _, _ in blocks])
        data = np.concatenate([d for d, _, _ in blocks] + [np.zeros(STRIDE * 3 + 8, np.uint8)]).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.concatenate([marks.astype(np.int64) + 8 * begin for begin, (_, marks, _) in zip(begins, blocks)])
        out = np.zeros((STRIDE, len(at)), np.uint32)
        low, mask = 32 - self.bits, (1 << self.bits) - 1
        for k in range(STRIDE):
            entry = self.table[window[at >> 3] >> (low - (at & 7)) & mask]
            out[k] = entry >> 5
            at += entry & 31
        ids = np.ascontiguousarray(out.T)
        rows = np.cumsum([0] + [len(marks) for _, marks, _ in blocks])
        return [ids[a:b].reshape(-1)[:n] for a, b, (_, _, n) in zip(rows, rows[1:], blocks)]
