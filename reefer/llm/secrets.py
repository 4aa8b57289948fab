"""Secrets in texts: patterns, and a character network for what they miss.

Patterns find assignments of passwords and tokens, access keys and long hex
strings.  Every other long string with a digit is a candidate.  A small
convolutional network reads it with the characters around it and decides
whether it looks like what the patterns find.
"""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.tables import batch, land

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMES = ("passw", "secret", "token", "api")  # one of them stands in every assignment
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # shorter runs never count
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[^\W\d]{6,}")

WIDTH, AROUND = 96, 24  # characters that the network reads; so many stand before the candidate
CLASSES, REACH, FILTERS = 12, 5, 16
BLOCK = 50_000  # examples that a task trains on at a time
RECALL = 0.98  # of held-out findings that the threshold must keep

# Classes of characters: 0 nothing, 1 a-f, 2 g-z, 3 A-Z, 4 digits, 5 white space, 6 quotes, 7 : and =, 8 + / _ -, 9 other ASCII, 10 beyond.
CLASS = np.full(128, 9, np.uint8)
for number, characters in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n\v\f", "\"'`", ":=", "+/_-"), 1):
    CLASS[[ord(c) for c in characters]] = number


class Finder(NamedTuple):
    """The network's filters, its last layer, and the score from which a candidate counts."""

    filters: np.ndarray
    bias: np.ndarray
    last: np.ndarray
    slope: float
    offset: float
    threshold: float


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the patterns find, in order."""
    lower = text.lower()  # looking for plain words first spares most texts the slow pattern
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6] if any(n in lower for n in NAMES) else []
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def windows_of(text: str, start: int, end: int) -> list[str]:
    """Windows over a whole string: of a long one, each starts 24 characters after the one before."""
    return [window(text, k, end) for k in range(start, max(start + 1, end - AROUND), AROUND)]


def window(text: str, start: int, end: int) -> str:
    """Up to 48 characters from ``start`` on and what stands around them, filled up to ``WIDTH``."""
    left, right = text[max(0, start - AROUND):start], text[start:start + WIDTH - AROUND] if end - start > WIDTH - 2 * AROUND else text[start:end + AROUND]
    return left.rjust(AROUND, "\0") + right.ljust(WIDTH - AROUND, "\0")


def classes(windows: list[str]) -> np.ndarray:
    """Character classes of ``windows``, one row each."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "replace"), np.uint32).reshape(-1, WIDTH)
    return np.where(codes == 0, 0, np.where(codes < 128, CLASS[np.minimum(codes, 127)], 10)).astype(np.uint8)


def answers(windows: np.ndarray, filters: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """What each filter answers to every ``REACH`` characters in a row: windows, places, filters.

    Sums over three and over two characters are looked up in tables.
    """
    f, w = filters.reshape(REACH, CLASSES, FILTERS), windows.astype(np.intp)
    three = (f[0][:, None, None] + f[1][:, None] + f[2]).reshape(-1, FILTERS)
    two = (f[3][:, None] + f[4] + bias).reshape(-1, FILTERS)
    found = three.take((w[:, :-4] * CLASSES + w[:, 1:-3]) * CLASSES + w[:, 2:-2], axis=0)
    found += two.take(w[:, 3:-1] * CLASSES + w[:, 4:], axis=0)
    return np.maximum(found, 0, out=found)


def halves(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Answers before the candidate, and from there on."""
    return found[:, :AROUND - REACH + 1], found[:, AROUND - REACH + 1:]


def logits(windows: np.ndarray, filters: np.ndarray, bias: np.ndarray, last: np.ndarray) -> np.ndarray:
    out = [np.zeros(0)]
    for k in range(0, len(windows), 256):
        best = np.concatenate([h.max(axis=1) for h in halves(answers(windows[k:k + 256], filters, bias))], axis=1)
        out.append(best @ last[:-1] + last[-1])
    return np.concatenate(out)


def layers(state: np.ndarray) -> list[np.ndarray]:
    """Filters, bias and last layer as parts of one array."""
    return [state[:-3 * FILTERS - 1].reshape(-1, FILTERS), state[-3 * FILTERS - 1:-2 * FILTERS - 1], state[-2 * FILTERS - 1:]]


def descend(state: np.ndarray, speed: np.ndarray, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
    """One pass over all ``windows``, which changes ``state`` and ``speed`` (Adagrad).

    Both labels weigh the same in every step; the rarer one takes turns more often.
    """
    few, many = sorted((rng.permutation(np.flatnonzero(labels == v)) for v in (0, 1)), key=len)
    steps = max(1, len(many) // min(224, max(32, len(many) // 100)))
    few = np.resize(few, max(len(few), 32 * steps)) if len(few) else few
    (filters, bias, last), step = layers(state), np.zeros_like(state)
    to_filters, to_bias, to_last = layers(step)
    for parts in zip(np.array_split(few, steps), np.array_split(many, steps)):
        rows = np.concatenate(parts)
        weight = np.concatenate([np.full(len(p), 0.5 / max(1, len(p)), np.float32) for p in parts])
        own = windows[rows]
        found = halves(answers(own, filters, bias))
        places = np.concatenate([found[0].argmax(axis=1), found[1].argmax(axis=1) + AROUND - REACH + 1], axis=1)
        best = np.concatenate([f.max(axis=1) for f in found], axis=1)
        error = (1 / (1 + np.exp(-np.clip(best @ last[:-1] + last[-1], -40, 40))) - labels[rows]) * weight
        back = error[:, None] * last[:-1] * (best > 0)
        seen = own[np.arange(len(rows))[:, None, None], places[:, :, None] + np.arange(REACH)]
        inputs = (np.arange(REACH) * CLASSES + seen) * FILTERS + (np.arange(2 * FILTERS) % FILTERS)[:, None]
        to_filters[:] = np.bincount(inputs.ravel(), np.repeat(back.ravel(), REACH), filters.size).reshape(filters.shape)
        to_bias[:] = back.sum(axis=0).reshape(2, -1).sum(axis=0)
        to_last[:] = np.r_[error @ best, error.sum()]
        speed += step**2
        state -= 0.1 * step / np.sqrt(speed)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and labels of a task's rows, about ``BLOCK`` at a time."""
    held, n = [], 0
    for part in batches:
        held, n = [*held, part], n + part.num_rows
        if n >= BLOCK:
            yield arrays(held)
            held, n = [], 0
    if n:
        yield arrays(held)


def arrays(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    windows = b"".join(w for p in parts for w in p.column(0).to_pylist())
    return np.frombuffer(windows, np.uint8).reshape(-1, WIDTH), np.concatenate([p.column(1).to_numpy() for p in parts])


def train_finder(rows: DataFrame, counts: dict[tuple[int, bool], int], recall: float = RECALL) -> Finder | None:
    """Train on the ``rows`` of ``examples``; those held out calibrate the scores and set the threshold.

    The examples are dealt out at random.  In every round each task goes on
    from the same network through all of its examples, and the mean of what
    the tasks arrive at is the next network.  A label with few examples is
    repeated so that no task lacks it.

    Scores become probabilities by a logistic fit in which both labels weigh
    the same.  Of the thresholds from one half on that keep ``recall`` of
    the held-out findings, the lowest with the best precision is taken.
    None if a label has no examples to train on or none held out.
    """
    if not all(counts.get((label, held)) for label in (0, 1) for held in (False, True)):
        return None
    own = [counts[label, False] for label in (0, 1)]
    tasks = -(-sum(own) // BLOCK)
    passes = min(12, max(3, 300_000 // sum(own)))
    times = F.when(F.col("label") == int(np.argmin(own)), -(-32 * tasks // min(own)) if tasks > 1 else 1).otherwise(1)
    dealt = rows.where("not held").select("order", "window", "label", F.explode(F.sequence(F.lit(1), times)).alias("time"))
    dealt = dealt.withColumn("order", F.xxhash64("order", "time")).repartition(tasks, "order").sortWithinPartitions("order", "window")
    dealt = land(dealt.select("window", "label"), "dealt-examples")

    rng = np.random.default_rng(3)
    state = np.concatenate([rng.normal(0, 0.3, REACH * CLASSES * FILTERS), np.zeros(FILTERS), rng.normal(0, 0.3, 2 * FILTERS + 1)]).astype(np.float32)
    speed = np.full_like(state, 1e-8)
    # With one task there is nothing to average between the passes.
    for round_ in range(passes if tasks > 1 else 1):
        def train(batches: Iterator[pa.RecordBatch], start=(state, speed), seed=round_) -> Iterator[pa.RecordBatch]:
            (state, speed), n, rng = (x.copy() for x in start), 0, np.random.default_rng(seed)
            for windows, labels in blocks(batches):
                for _ in range(1 if tasks > 1 else passes):
                    descend(state, speed, windows, labels, rng)
                n += len(labels)
            if n:
                yield batch(pa.schema([("n", pa.int64()), ("found", pa.binary())]), [n], [np.concatenate([state, speed]).tobytes()])

        found = sorted(dealt.mapInArrow(train, "n long, found binary").collect())
        mean = np.average([np.frombuffer(r["found"], np.float32) for r in found], axis=0, weights=[r["n"] for r in found])
        state, speed = np.split(mean.astype(np.float32), 2)

    parts = layers(state)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, labels in blocks(batches):
            yield batch(pa.schema([("step", pa.int64()), ("label", pa.int64())]), np.rint(np.clip(logits(windows, *parts), -40, 40) * 20).astype(np.int64), labels)

    scores = rows.where("held").select("window", "label").mapInArrow(score, "step long, label long").groupBy("step", "label").count().orderBy("step", "label").collect()
    value, truth = np.array([r["step"] / 20 for r in scores]), np.array([r["label"] for r in scores])
    weight = np.array([0.5 * r["count"] / counts[r["label"], True] for r in scores])
    slope, offset = 1.0, 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(slope * value + offset, -40, 40)))
        slope -= 0.1 * float(((p - truth) * value) @ weight + 1e-3 * slope)
        offset -= 0.1 * float((p - truth) @ weight)
    p = 1 / (1 + np.exp(-np.clip(slope * value + offset, -40, 40)))
    options = [t for t in np.linspace(0.5, 0.99, 50) if 2 * weight[(truth == 1) & (p >= t)].sum() >= recall] or [0.5]
    precision = [weight[(truth == 1) & (p >= t)].sum() / max(weight[p >= t].sum(), 1e-12) for t in options]
    return Finder(*parts, slope, offset, float(options[int(np.argmax(precision))]))


def everyday(rng: random.Random, words: list[str]) -> str:
    """A harmless string with digits, as texts have them: number, UUID, ISBN, or a dated name or path from ``words``."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    year, month, day = str(rng.randrange(1980, 2040)), f"{rng.randrange(1, 13):02}", f"{rng.randrange(1, 29):02}"
    word, other = rng.choice(words), rng.choice(words)
    return rng.choice([
        lambda: digits(rng.randrange(16, 25)),
        lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        lambda: f"978-{digits(1)}-{digits(3)}-{digits(5)}-{digits(1)}",
        lambda: f"{word}-{other}-{year}-{month}-{day}",
        lambda: f"{word}_{year}{month}{day}_{digits(6)}",
        lambda: f"/{year}/{month}/{day}/{word}-{other}-{rng.choice(words)}",
        lambda: f"{word}/{other}{digits(rng.randrange(1, 4))}/{rng.choice(words)}",
    ])()


def examples(docs: DataFrame) -> tuple[DataFrame, dict[tuple[int, bool], int]]:
    """Labelled windows of all documents (order, window, label, held), and their number by label and by whether they are held out.

    Label 1 is what the patterns find.  Harmless strings, label 0, stand in
    the place of every 16th long word.  One in four is that word; the others
    are ``everyday`` strings with digits, since every string that the
    network judges has one.  Documents with an odd doc_id lose the
    characters before the string, so that the string itself has to tell.
    ``order`` is a hash of document and place; one window in four is held out by it.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("window", pa.binary()), ("label", pa.int64())])

    def table(owners: list[tuple[int | None, int]], found: list[str], labels: list[int]) -> pa.RecordBatch:
        return batch(schema, [o[0] for o in owners], [o[1] for o in owners], [row.tobytes() for row in classes(found)], labels)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            owners, found, labels = [], [], []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                spans, rng, old = base_spans(text), random.Random(doc_id or 0), len(found)
                found += [window(text, ASSIGN.match(text, start).start(2) if kind == 0 else start, end) for start, kind, end in spans]
                labels += [1] * len(spans)
                places = [m.span() for k, m in enumerate(WORD.finditer(text)) if k % 16 == 0]
                words = [text[a:b] for a, b in places]
                for start, end in places:
                    if not any(a < end + AROUND and start - AROUND < b for a, _, b in spans):
                        string = text[start:end] if rng.random() < 0.25 else everyday(rng, words)
                        before = text[max(0, start - AROUND):start]
                        found += windows_of(before + string + text[end:end + AROUND], len(before), len(before) + len(string))
                labels += [0] * (len(found) - len(labels))
                owners += [(doc_id, k) for k in range(len(found) - old)]
                if (doc_id or 0) % 2:
                    found[old:] = ["\0" * AROUND + w[AROUND:] for w in found[old:]]
                if len(found) >= 10_000:
                    yield table(owners, found, labels)
                    owners, found, labels = [], [], []
            yield table(owners, found, labels)

    rows = docs.where("text is not null").select("doc_id", "text").mapInArrow(collect, "doc_id long, place long, window binary, label long")
    order = F.xxhash64("doc_id", "place")
    rows = land(rows.select(order.alias("order"), "window", "label", (F.pmod(order, F.lit(4)) == 3).alias("held")), "examples")
    return rows, {(r["label"], r["held"]): r["count"] for r in rows.groupBy("label", "held").count().collect()}


def find_secrets(docs: DataFrame, finder: Finder | None) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by
    start; its kind ``model`` is what only the network found.
    ``base_sha256`` is the SHA-256 of the list without that kind.  NULL
    counts as the empty text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS[:3]), ("base_sha256", pa.string()), ("spans", pa.string())])
        for rows in batches:
            for low in range(0, rows.num_rows, 256):
                spans, seen, owners = [], [], []
                for k, text in enumerate(rows.column(1)[low:low + 256].to_pylist()):
                    spans.append(base_spans(text or ""))
                    for m in CANDIDATE.finditer(text or "") if finder else ():
                        if not any(a < m.end() and m.start() < b for a, _, b in spans[k]):
                            parts = windows_of(text, *m.span())
                            seen += parts
                            owners += [(k, *m.span())] * len(parts)
                base = [",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in s) for s in spans]
                counts = [[sum(kind == k for _, kind, _ in s) for s in spans] for k in range(3)]
                if seen:
                    score = 1 / (1 + np.exp(-np.clip(finder.slope * logits(classes(seen), finder.filters, finder.bias, finder.last) + finder.offset, -40, 40)))
                    for k, a, b in {owner for owner, p in zip(owners, score) if p >= finder.threshold}:
                        spans[k].append((a, 3, b))
                yield batch(schema, rows.column(0)[low:low + 256], *counts, [hashlib.sha256(b.encode()).hexdigest() for b in base],
                            [",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(s)) for s in spans])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
