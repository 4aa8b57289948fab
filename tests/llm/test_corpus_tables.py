import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reefer.llm import contamination, mixing, preferences, url_rules


def targets(sizes, weights):
    """Share all sizes by weight; whatever exceeds three times a size is shared again among the others."""
    out, full = [], set()
    while True:
        rest, weight = sum(sizes) - sum(3 * sizes[i] for i in full), sum(w for i, w in enumerate(weights) if i not in full)
        out = [3 * s if i in full else rest * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        more = {i for i, s in enumerate(sizes) if out[i] > 3 * s} - full
        if not more:
            return out
        full |= more


@pytest.mark.parametrize("sizes, weights, want", [
    ([100, 100, 100], [1, 2, 3], [50, 100, 150]), ([1000, 10, 100], [1, 2, 3], [780, 30, 300]), ([0, 0], [1, 2], [0, 0]),
    ([5, 90, 1, 1, 400, 0], [1, 2, 3, 1, 2, 3], [15, 238, 3, 3, 238, 0])])
def test_targets_stop_at_three_times_their_source(spark, sizes, weights, want):
    sources = spark.createDataFrame(list(zip(range(9), sizes, map(float, weights))), "number int, words long, weight double")
    assert [r["target"] for r in mixing.fill_targets(sources).orderBy("number").collect()] == pytest.approx(want)
    assert targets(sizes, weights) == pytest.approx(want)


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(6)
    names = ["a", "é", "b", None]
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 30, 200, 900])), rng.choices(names, [60, 3, 20, 17])[0]) for i in range(1500)]
    rows += [(5000, None, "a"), (5001, "", None), (5002, " x\ty\x1cz ", "b")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")
    sizes = docs.select("doc_id", "source", mixing.n_words(docs["text"]).alias("size"))
    mix = mixing.plan_mix(sizes)
    found = {r["doc_id"]: r for r in mixing.mix_report(sizes, mix).collect()}
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert all(found[d]["size"] == words(t) for d, t, _ in rows)
    ordered = ["a", "b", "é", None]
    total = [sum(words(t) for _, t, s in rows if s == name) for name in ordered]
    for name, size, target in zip(ordered, total, targets(total, [1, 2, 3, 1])):
        own = [found[d] for d, _, s in rows if s == name]
        assert own[0]["source_size"] == size and own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) < 0.01 * target + 5
        assert all(r["taken"] in {k * r["size"] for k in range(4)} for r in own)
    again = mixing.mix_report(sizes, mixing.plan_mix(sizes)).collect()
    assert {r["doc_id"]: r for r in again} == found
    drawn = mixing.draw_mix(docs, mix)
    assert drawn.columns[:4] == docs.columns and mixing.draw_mix(drawn, mix).columns == drawn.columns
    copies = drawn.select("doc_id", "mix_copy", "mix_shard").collect()
    assert len(set(r[:2] for r in copies)) == len(copies) == sum(r["taken"] // r["size"] for r in found.values() if r["size"]) + sum(
        r["doc_id"] >= 5000 and not found[r["doc_id"]]["size"] for r in copies)
    shards = [r["n"] for r in mix.draws.groupBy("mix_shard").agg(F.count("*").alias("n")).collect()]
    assert len(shards) == mixing.LEAST_SHARDS and max(shards) - min(shards) <= 1


def test_quotas_are_split_exactly():
    quotas, rooms = np.array([900, 50, 3, 0, 47]), np.array([140, 150, 0, 10, 300, 250, 150])
    table = np.zeros((7, 5), int)
    for shard, places, n in mixing.split_quotas(quotas, rooms, np.random.default_rng(1)):
        table[shard, places] = n
    assert (table.sum(axis=0) == quotas).all() and (table.sum(axis=1) == rooms).all()


def test_thousands_of_sources(spark):
    sizes = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 5000).alias("source"), (F.col("id") % 90 + 10).alias("size"))
    found = mixing.mix_report(sizes, mixing.plan_mix(sizes)).toPandas()
    by = found.groupby(found["doc_id"] % 5000).agg({"taken": "sum", "target": "first", "size": "max"})
    assert len(found) == 9000 and (abs(by["taken"] - by["target"]) <= by["size"]).all()


def test_empty_mix(spark):
    sizes = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_report(sizes, mixing.plan_mix(sizes)).count() == 0
    sizes = spark.createDataFrame([(1, None, 0), (2, "a", 0)], "doc_id long, source string, size long")
    assert sorted(tuple(r) for r in mixing.mix_report(sizes, mixing.plan_mix(sizes)).collect()) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]


URLS = [
    ("http://x.net/a", "x.net", "/a", "net/", "block"),
    ("http://x.net", "x.net", "", None, "allow"),
    ("HTTP://WWW.Example.NET/en/1?u=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
    ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
    ("http://a.org/fr/#/x", "a.org", "/fr/", "org/fr/", "allow"),
    ("http://casino-win.org/fr/", "casino-win.org", "/fr/", "org/fr/", "allow"),
    ("http://casino-win.com/", "casino-win.com", "/", None, "block"),
    ("http://casinos.com/", "casinos.com", "/", None, "allow"),
    ("x.net/a", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("a://b://c.net/", "b:", "//c.net/", None, "allow"),
]


def test_url_verdicts(spark):
    rules = [url_rules.site_rule(*r) for r in (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))]
    rules.append(url_rules.word_rule("casino", "block"))
    rows = URLS * 2 + [("http://x.net/" + "long/" * 9000, "x.net", "/" + "long/" * 9000, "net/", "block")]
    table = spark.createDataFrame([(i, r[0], "other") for i, r in enumerate(rows)], "page_id long, url string, verdict string")
    found = url_rules.judge_urls(table, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [r[1:] for r in rows]
    assert url_rules.judge_urls(table.limit(0), rules).count() == 0
    assert "Python" not in url_rules.judge_urls(table, rules)._jdf.queryExecution().toString().replace("applySchemaToPythonRDD", "")


def test_passages_with_replaced_words_are_found(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    prose = lambda n: rng.choices(words, k=n)
    items = {i: prose(n) for i, n in enumerate([10, 14, 30, 60, 400])}
    rows, expected = [(900, None), (901, ""), (902, " ".join(prose(30000)))], set()
    for i, item in items.items():
        for k in range(4):
            copy = list(item)
            for at in range(4, len(copy), 7) if k % 2 else ():
                copy[at] = "other"
            rows.append((10 * i + k, " ".join(prose(k * 50) + copy + prose(20)).upper()))
            expected.add((10 * i + k, i))
    rows += [(500 + i, " ".join(prose(40) + items[3][:8] + prose(40))) for i in range(5)]
    rows.append((600, " ".join(prose(40) + items[4][100:130] + prose(40))))
    docs = spark.createDataFrame([(*r, 1) for r in rows + rows[-1:]], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t), 1) for i, t in items.items()] + [(50, " ".join(items[2]), 1), (51, "w1 w2", 1), (52, None, 1)], "item_id long, text string, doc_id int")
    found = contamination.contaminated(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected | {(600, 4)}
    assert {r["at_word"] for r in found if r["doc_id"] == 600} == {40}
    assert contamination.contaminated(docs.limit(0), bench).count() == contamination.contaminated(docs, bench.limit(0)).count() == 0


def test_items_of_every_length_against_all_places(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(40)]
    bench = [(i, " ".join(draw.choices(words, k=1 + i % 16))) for i in range(120)]
    docs = []
    for i in range(150):
        text = draw.choices(words, k=draw.choice([0, 2, 30, 90]))
        for _ in range(draw.choice([0, 1, 3])):
            at, item = draw.randrange(len(text) + 1), draw.choice(bench)[1].upper().split()
            if len(item) >= 15 and draw.random() < 0.5:
                item[7] = "other"
            text[at:at] = item
        docs.append((i, "\t".join(text)))
    found = {(r["doc_id"], r["item_id"]): r for r in contamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")).collect()}
    first = {}
    for i, text in bench:
        first.setdefault(text, i)
    want = {}
    for d, text in docs:
        held = text.lower().split()
        for text, i in first.items():
            item = text.split()
            same = max((sum(a == b for a, b in zip(held[k:k + len(item)], item)) for k in range(len(held) - len(item) + 1)), default=0)
            if same >= (len(item) if len(item) < 10 else min(13, 0.8 * len(item))):
                want[d, i] = same
    assert len({i for _, i in want}) > 60 and any(same < len(bench[i][1].split()) for (_, i), same in want.items())
    assert {k: r["n_words"] for k, r in found.items()} == want


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns for the test.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?"), (1, 3, "assistant", "Because."), (2, 0, "user", None), (3, 0, "user", "Alone")]
    rejected = chosen[:3] + [(1, 3, "assistant", "No."), (1, 4, "user", "Oh"), (1, 4, "user", "Oh"), (2, 0, "user", None), (4, 0, None, "x" * 40000)]
    schema = "pair_id long, turn long, role string, text string, prompt int"
    table = lambda rows: spark.createDataFrame([(*r, 1) for r in rows], schema)
    found = {r["pair_id"]: r for r in preferences.preference_pairs(table(chosen), table(rejected)).collect()}
    one = found[1]
    assert one["common_turns"] == 3 and one["prompt"].count("<|im_start|>") == 3
    trained = lambda r, k: [r[k][s["start"]:s["end"]] for s in r[f"{k}_spans"]]
    assert trained(one, "chosen") == ["Because.<|im_end|>\n"] and trained(one, "rejected") == ["No.<|im_end|>\n"]
    assert one["rejected"].endswith("<|im_start|>user\nOh<|im_end|>\n")
    assert (found[2]["common_turns"], found[2]["chosen"], found[2]["rejected"]) == (1, "", "")
    assert found[3]["common_turns"] == 0 and found[3]["rejected"] == "" and found[3]["chosen_spans"] == []
    assert len(found[4]["rejected"]) > 40000
    assert preferences.preference_pairs(table([]), table([])).count() == 0
