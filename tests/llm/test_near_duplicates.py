import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from reefer.llm.near_duplicates import common_counts, near_duplicates, rare_keys, rare_links, signatures
from reefer.llm.vector_duplicates import near_vectors


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choices(words, k=120) for _ in range(25)]
    passage = rng.choices(words, k=40)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  two"), (5, "one two three"), (6, "x " * 4000)]
    for i in range(300):
        text = list(rng.choice(base[:5] if i % 3 else base))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 9])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((100 + i, " ".join(text + passage * (i % 4 == 0))))
    table = spark.createDataFrame([(d, t, "same name", 1) for d, t in rows], "doc_id long, text string, component_id string, n_shingles int")
    found = {r["doc_id"]: r for r in near_duplicates(table).collect()}

    sets = {d: shingles(t) for d, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = smallest_reachable(sets, links)
    assert len(links) > 500
    assert {d: r["component_id"] for d, r in found.items()} == root
    assert all(r["n_shingles"] == len(sets[d]) and r["kept"] == (root[d] == d) for d, r in found.items())


def test_links_among_many_texts_that_share_most_words(spark):
    common = [f"c{i}" for i in range(170)]
    rows = []
    for i in range(600):  # two texts of one number are linked, others only resemble each other
        own = [f"o{i}x{k}" for k in range(60)]
        rows += [(2 * i, " ".join(common + own)), (2 * i + 1, " ".join(common + own[:28] + [f"p{i}x{k}" for k in range(32)]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    a, b, c = (shingles(rows[k][1]) for k in (0, 1, 2))
    assert 0.75 <= len(a & b) / len(a | b) < 0.77 and len(a & c) / len(a | c) < 0.7
    assert {r["doc_id"]: r["component_id"] for r in found} == {d: d - d % 2 for d, _ in rows}


def test_common_values_of_all_pairs():
    rng = np.random.default_rng(3)
    x, y = ([np.unique(rng.integers(0, 20000, n).astype(np.uint64)) for n in sizes] for sizes in ((1, 900, 7000), (5000, 3, 9000, 40)))
    assert common_counts(x, y).tolist() == [[len(np.intersect1d(a, b)) for b in y] for a in x]
    assert common_counts(x[:1], [x[0] + np.uint64(1)]).tolist() == [[0]]


def test_tiles_of_a_crowded_region_give_the_same_links(spark):
    texts = [" ".join(f"c{k}" for k in range(100)) + f" own{i // 2} more{i // 2} last{i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = signatures(docs).withColumn("component", F.when(F.col("doc_id") < 30, 0).otherwise(F.col("doc_id")))
    links = lambda **more: {tuple(r) for r in rare_links(rows, docs, **more).collect()}
    whole = {(a, b) for a in (0, *range(30, 40)) for b in range(30, 40) if a < b}
    assert links(window=16) == links(window=16, tile=900) == links(window=16, tile_docs=7) == whole
    assert links(window=39) == set()


def test_rare_shingles_of_linked_sets_meet(spark):
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 2**62, n, dtype=np.uint64)) for n in rng.integers(1, 60, 60)]
    rows = []
    for i, s in enumerate(sets):
        size = len(s)
        gone = (size - -(-3 * size // 4)) if i % 2 else 0  # as many as a link allows
        rows += [(2 * i, i, s.tobytes()), (2 * i + 1, i, rng.permutation(s)[gone:].tobytes())]
    keys = {}
    for r in rare_keys(spark.createDataFrame(rows, "doc_id long, component long, shingles binary")).collect():
        keys.setdefault(r["doc_id"], set()).add(r["key"])
    assert all(len(keys[2 * i]) == len(s) // 4 + 1 and keys[2 * i] & keys[2 * i + 1] for i, s in enumerate(sets))


def test_many_short_texts_with_one_greeting(spark):
    draw = random.Random(1)
    rows = [(i, f"good morning to you all {draw.randrange(4000)}") for i in range(20_000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    first = {}
    for i, text in rows:
        first.setdefault(text, i)
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: first[text] for i, text in rows}


def test_repeated_rows_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(2, "A b c d e f")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(table).collect()) == [(1, 2, 1, True)] * 3 + [(2, 2, 1, False)]
    assert near_duplicates(table.limit(0)).count() == 0


def test_vectors_match_double_precision(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 24)).astype(np.float32)
    for i in range(200, 400):  # some pairs on either side of the threshold
        x[i] = x[i % 40] + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.22, 0.25, 0.4])
    odd = {900: None, 901: [], 902: [0.0] * 24, 903: [None] + [1.0] * 23, 904: [float("nan")] + [1.0] * 23, 905: [float("inf")] * 24, 906: [1.0, 2.0], 907: [2.0, 4.0]}
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(i, v, 1) for i, v in odd.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(near)))] + [(906, 907)]
    root = smallest_reachable([r[0] for r in rows], links)
    for tile in (4096, 50):
        found = {r["vec_id"]: r for r in near_vectors(table, tile=tile).collect()}
        assert {i: r["component_id"] for i, r in found.items()} == root
        assert [found[i]["n_links"] for i in range(400)] == near.sum(axis=1).tolist()
        assert found[906]["n_links"] == found[907]["n_links"] == 1 and found[902]["n_links"] == 0
        assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())
    assert near_vectors(table.limit(0)).count() == 0
