import random
import re

import numpy as np
import pyarrow as pa

from reefer.llm.graph import components
from reefer.llm.membership import KeyFilter
from reefer.llm.text import WordHasher, shingle_sets, text_blocks

ODD = ["", None, " \t\n", "a", "One two  three\vfour", "x" * 5000, "é ü z \x1c q", "a b c d e f g", "A B C D E F G", "end", "start here"]


def hashed(texts, limit, **options):
    hasher, out, sets = WordHasher(**options), [], []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), limit):
        words = hasher.words(data, offsets)
        out += [words.hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        sets += [s.tolist() for s in shingle_sets(words)]
    return out, sets


def test_words_match_a_plain_split_in_blocks_of_any_size():
    plain = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) for t in ODD]
    names = {}
    for limit in (1, 40, 1 << 20):
        words, sets = hashed(ODD, limit)
        assert [len(w) for w in words] == [len(p) for p in plain]
        for found, expected in zip(words, plain):
            for h, w in zip(found, expected):
                assert names.setdefault(w, h) == h
        assert [len(s) for s in sets] == [max(min(1, len(p)), len({tuple(p[i:i + 5]) for i in range(len(p) - 4)})) for p in plain]
    assert len(set(names.values())) == len(names)


def test_bare_words_ignore_punctuation_and_case_can_count():
    words, _ = hashed(["(Stop!) stop, STOP", "stop stop stop"], 100, bare=True)
    assert words[0] == words[1]
    words, _ = hashed(["Stop", "stop"], 100, lower=False)
    assert words[0] != words[1]


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = list(range(100, 160))
    edges = list(zip(chain, chain[1:])) + [(7, k) for k in range(8, 30)] + [(3, 3), (50, 51), (51, 50), (50, 51)]
    rng.shuffle(edges)
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {k: 100 for k in chain} | {k: 7 for k in range(7, 30)} | {50: 50, 51: 50}
    assert found == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_key_filter_never_loses_a_key(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 2000)
    known = KeyFilter(spark.createDataFrame([(int(k),) for k in keys[:1000]], "key long"))
    passing = set(known.passing(keys.view(np.uint64)).tolist())
    assert passing >= set(range(1000)) and len(passing) < 1010
