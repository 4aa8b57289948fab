"""The Merkle manifest against a tree built node by node in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reefer.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The top of ``nodes`` and every node's siblings, level by level."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(where):
            run = at // 8 * 8
            paths[k].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])))
        where = [at // 8 for at in where]
        nodes = [digest("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0], leaf(r))):
        groups.setdefault(r[2], []).append(r)
    tops = {lang: climb([leaf(r) for r in own]) for lang, own in groups.items()}
    root, above = climb([top for top, _ in tops.values()])
    return {(r[0], leaf(r)): (tops[lang][0], root, tops[lang][1][k] + above[n])
            for n, (lang, own) in enumerate(groups.items()) for k, r in enumerate(own)}


@pytest.fixture(scope="module")
def rows():
    sizes = {"en": 1 + 512 * 9, "de": 513, "fr": 512, None: 65, "é": 9, "es": 8, "it": 1}  # with extra columns whose names the tree also uses
    out = [(k * 7 + n, "web" if k % 3 else None, lang, k if k % 5 else None, None if k % 11 == 0 else f"Text Ä {k}" * (k % 4), "x")
           for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    return out + [(3 * 7 + 5, "again", "es", 1, "A repeated id", "x")]


def test_manifest_equals_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.verify(docs.repartition(5), manifest.build_manifest(docs)).collect()
    want = plain(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], [tuple(s) for s in r["path"]]) == want[r["doc_id"], r["leaf"]]
    assert sorted(r["doc_id"] for r in found if not r["verified"]) == [26]  # one of the two rows with this id


def test_changed_and_missing_documents_are_found(spark, rows):
    docs = spark.createDataFrame(rows[:-1], SCHEMA)
    kept = manifest.build_manifest(docs)
    now = docs.where("doc_id != 14").withColumn("text", F.when(F.col("doc_id") % 10 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in manifest.verify(now, kept).collect()}
    changed = {r[0] for r in rows[:-1] if r[0] == 14 or (r[0] % 10 == 0 and r[4] and r[4].lower() != r[4])}
    assert {k for k, r in found.items() if not r["verified"]} == changed
    assert found[14]["folded_root"] is None
    lowered = next(r for r in rows if r[0] in changed - {14})
    node = leaf((*lowered[:4], lowered[4].lower()))
    for left, right in found[lowered[0]]["path"]:
        node = digest(left + node + right)
    assert found[lowered[0]]["folded_root"] == node


def test_few_documents(spark):
    one = spark.createDataFrame([(5, None, None, None, None, None)], SCHEMA)
    (r,) = manifest.verify(one, manifest.build_manifest(one)).collect()
    assert r["leaf"] == r["subroot"] == r["root"] == digest("1:5----") and r["path"] == [] and r["verified"]
    assert manifest.verify(one.limit(0), manifest.build_manifest(one.limit(0))).count() == 0
