"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np
import pytest

from reefer.llm import periodic_runs
from reefer.llm.text import WordHasher

SPACE = " \t\n\v\f\r"


def split(text):
    return [w for w in "".join(" " if c in SPACE else c for c in text or "").split(" ") if w]


def plain(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - k >= max(least, 2 * q):
                found.setdefault((k, end + q - k), q)
            k = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def texts():
    draw = random.Random(4)
    out = [None, "", " \n", "a", "a " * 11, "a " * 12, "a " * 500, "ab " * 40 + "b " + "ab ba " * 30, "A a " * 9,
           " x y " * 9, ("ab " * 9 + "a ") * 2 + "a b " * 12 + "b " + "a b " * 15]
    # Squares of words that are themselves periodic: many runs with one centre.
    out += ["a b " * n + "a " + "a b " * m for n, m in ((7, 9), (20, 20), (3, 30))]
    fib = ["a", "a b"]
    while len(fib) < 13:
        fib.append(f"{fib[-1]} {fib[-2]}")
    thue = "a"
    for _ in range(9):
        thue += thue.translate(str.maketrans("ab", "ba"))
    out += [fib[-1], " ".join(thue)]
    for _ in range(300):
        letters = draw.choice(["ab", "abc", "abcdefghij"])
        words = []
        while len(words) < draw.choice([5, 40, 200]):
            piece = draw.choices(letters, k=draw.choice([1, 2, 3, 5, 8, 13, 21]))
            words += (piece * 9)[:draw.randrange(1, 4 * len(piece) + 1)]
        out.append(draw.choice([" ", "\n", "\t  "]).join(words))
    return out


def test_runs_equal_plain_search(spark):
    rows = list(enumerate(texts()))
    # The extra columns have names that the result uses too.
    docs = spark.createDataFrame([(k, "x", t, 1) for k, t in rows], "doc_id int, runs string, text string, n_words int")
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(rows)
    for k, text in rows:
        words = split(text)
        want = plain(words)
        assert [tuple(r) for r in found[k]["runs"]] == want, text
        assert found[k]["n_words"] == len(words)
        assert found[k]["collapsed"] == collapsed(words, want)


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", ["a " * 300_000, "a b c a b d " * 60_000, "a b " * 100_000 + "a " + "a b " * 100_000])
def test_proposals_grow_with_the_text(text):
    data = np.frombuffer(text.encode(), np.uint8)
    words = WordHasher(lower=False).words(data, np.array([0, len(data)]))
    starts, _ = periodic_runs.proposals(words.hashes, words.bounds, periodic_runs.Factors(words.hashes, words.bounds))
    assert len(starts) < 2 * len(words.hashes)
    assert len(periodic_runs.find_runs(words.hashes, words.bounds)) < len(words.hashes)
