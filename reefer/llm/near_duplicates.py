"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is the set of its distinct five-word shingles.  Its signature
is cut into trees: short sequences of MinHash values.  Sorting all
documents by one tree's sequence puts similar ones next to each other, the
longer their common prefix the more alike they are, so every order offers
each document's nearest rows as candidates.  How deep a common prefix has
to be adapts to the region: among few similar documents rows three values
deep come into the window, among many only those that agree further.

Work happens in passes, so that a large group of near copies costs little:
the first links direct neighbours in a few orders; the next ones look at all
orders and wider, but only at pairs that are not connected yet.  Where more
rows share a prefix than a pass looks at, it takes direct neighbours and
those that agree further.  The last pass finds what is missing there without
MinHash: it sorts each set by how rare its shingles are.  Linked sets share
one of their rarest quarter, so only documents that do are compared, and
only across components.  Candidates are always confirmed on full shingle
sets, so a link is never wrong; a link at the threshold is missed with a
probability of about one in a hundred thousand, when its texts share no
prefix in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.graph import components
from reefer.llm.membership import KeyFilter
from reefer.llm.tables import batch, land
from reefer.llm.text import WordHasher, shingle_sets, text_blocks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES, DEPTH, LEAST_DEPTH = 24, 8, 3
# Orders, and following rows in each, that the passes look at.
PASSES = ((4, 1), (TREES, 1), (TREES, 16))
TILE, TILE_DOCS = 1 << 18, 2000  # most shingles and documents that are compared with as many others at a time
RARITY_BITS = 18  # shingles are counted by so many bits of their hash

SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_1", pa.int64()), ("set_2", pa.int64()),
                        ("trees", pa.binary())])
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def minhash_trees(sets: list[np.ndarray], trees: int = TREES, depth: int = DEPTH) -> np.ndarray:
    """Big-endian bytes of each non-empty set's trees: the tree's number, then ``depth`` values of 16 bits."""
    out = np.zeros((len(sets), trees, depth + 1), ">u2")
    out[:, :, 0] = np.arange(trees)
    if not sets:
        return out
    at = np.cumsum([0] + [len(s) for s in sets[:-1]])
    x = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(5)
    y = np.empty_like(x)
    for k in range(trees * depth):
        factor, shift = rng.integers(0, 2**32, 2, dtype=np.uint32)
        np.multiply(x, factor | np.uint32(1), out=y)
        np.add(y, shift, out=y)
        least = np.minimum.reduceat(y, at)
        out[:, k // depth, 1 + k % depth] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """Size, a 128-bit fingerprint and the MinHash trees of every document's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in batches:
            for low, high, data, offsets in text_blocks(rows.column(1)):
                sets = shingle_sets(hasher.words(data, offsets), SHINGLE_WORDS)
                full = [s for s in sets if len(s)]
                trees = iter(minhash_trees(full))
                yield batch(SIGNATURES, rows.column(0)[low:high], [len(s) for s in sets],
                            [int(s.sum().view(np.int64)) if len(s) else 0 for s in sets],
                            [int(np.bitwise_xor.reduce(s * (s | np.uint64(1))).view(np.int64)) if len(s) else 0 for s in sets],
                            [next(trees).tobytes() if len(s) else None for s in sets])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_1 long, set_2 long, trees binary")


def neighbours(rows: DataFrame, trees: int, window: int) -> DataFrame:
    """Candidate pairs ``a < b`` of ``rows`` (doc_id, n_shingles, component, trees) from their sorted tree orders.

    A row's candidates are the ``window`` rows after it, as long as they
    share at least ``LEAST_DEPTH`` values and no more than these rows share
    as many.  In a more crowded region that leaves the next row and those
    with a longer common prefix.  Pairs of one component, and pairs whose
    sizes rule the similarity out, are left out.
    """
    width = 2 * (DEPTH + 1)

    def pairs_of(keys: np.ndarray, ids: np.ndarray, n: int) -> pa.RecordBatch:
        """Pairs of the first ``n`` rows with later ones."""
        common = []  # values that a row shares with the s-th one after it
        for s in range(1, window + 2):
            m = max(0, min(n, len(keys) - s))
            common.append(np.zeros(n, np.int64))
            common[-1][:m] = np.cumprod(keys[:m] == keys[s:s + m], axis=1).sum(axis=1)
        found = [np.zeros((2, 0), np.int64)]
        for s in range(1, window + 1):
            i = np.flatnonzero((common[s - 1] > LEAST_DEPTH) & ((s == 1) | (common[window] < common[s - 1])))
            (a, n_a, c), (b, n_b, d) = ids[:, i], ids[:, i + s]
            ok = (c != d) & (100 * np.minimum(n_a, n_b) >= SIMILARITY_PERCENT * np.maximum(n_a, n_b))
            found.append(np.stack([np.minimum(a, b)[ok], np.maximum(a, b)[ok]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return batch(PAIRS, pairs[0], pairs[1])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = np.zeros((0, DEPTH + 1), np.uint16), np.zeros((3, 0), np.int64)
        for rows in batches:
            keys = np.r_[keys, np.frombuffer(b"".join(rows.column(0).to_pylist()), np.uint16).reshape(-1, DEPTH + 1)]
            ids = np.c_[ids, [rows.column(k).to_numpy() for k in (1, 2, 3)]]
            ready = max(0, len(keys) - window - 1)
            yield pairs_of(keys, ids, ready)
            keys, ids = keys[ready:], ids[:, ready:]
        yield pairs_of(keys, ids, len(keys))

    forest = rows.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "*").select(
        F.expr(f"substring(trees, tree * {width} + 1, {width})").alias("key"), "doc_id", "n_shingles", "component")
    return forest.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(scan, "a long, b long").distinct()


def shingles_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``ids`` (one column), and by chance of a few others."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in batches:
            # Texts do not travel: those that nobody asks for end here.
            rows = rows.take(pa.array(wanted.passing(rows.column(2).to_numpy().view(np.uint64))))
            for low, high, data, offsets in text_blocks(rows.column(1)):
                found = shingle_sets(hasher.words(data, offsets), SHINGLE_WORDS)
                yield batch(pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())]), rows.column(0)[low:high], [s.tobytes() for s in found])

    wanted = KeyFilter(ids.distinct().select(F.xxhash64(*ids.columns).alias("key")))
    return land(docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(sets, "doc_id long, shingles binary"), "shingles")


def common_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``x`` shares with each set of ``y``."""
    out = np.zeros((len(x), len(y)), np.float32)
    shared = np.intersect1d(np.concatenate(x), np.concatenate(y))
    sides = []
    for sets in (x, y):
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(shared, values), max(0, len(shared) - 1))
        known = np.flatnonzero(shared[place] == values) if len(shared) else np.zeros(0, np.int64)
        order = known[np.argsort(place[known], kind="stable")]
        sides.append((place[order], owner[order], len(sets)))
    for low in range(0, len(shared), 4096):
        parts = []
        for place, owner, n in sides:
            a, b = np.searchsorted(place, (low, low + 4096))
            parts.append(np.zeros((n, min(4096, len(shared) - low)), np.float32))
            parts[-1][owner[a:b], place[a:b] - low] = 1
        out += parts[0] @ parts[1].T
    return out


def crowded(rows: DataFrame, window: int) -> DataFrame:
    """``doc_id, component`` of the ``rows`` that share a prefix with more than ``window`` others, of several components."""
    width = 2 * (DEPTH + 1)
    member = rows.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "*").select(
        F.expr(f"xxhash64(substring(trees, tree * {width} + 1, {2 * (LEAST_DEPTH + 1)}))").alias("prefix"), "doc_id", "component")
    full = member.groupBy("prefix").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    return member.join(full.where(f"n > {window + 1} and low < high").select("prefix"), "prefix").select("doc_id", "component").distinct()


def rare_keys(texts: DataFrame) -> DataFrame:
    """``key, doc_id, component, n``: the rarest quarter, and one more, of the shingles of each row of ``texts`` (doc_id, component, shingles).

    Two sets that share three quarters of their union have one of these in
    common.  That holds for any one order of all shingles, so it does no harm
    that rarity is counted by a few bits of their hashes: the driver and
    every task hold a table of fixed size.
    """
    shift = np.uint64(64 - RARITY_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for rows in batches:
            held = np.frombuffer(b"".join(rows.column(0).to_pylist()), np.uint64)
            total += np.bincount((held >> shift).astype(np.int64), minlength=len(total))
        found = np.flatnonzero(total)
        yield batch(pa.schema([("place", pa.int64()), ("n", pa.int64())]), found, total[found])

    counts = texts.select("shingles").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(1 << RARITY_BITS, np.int64)
    table[counts["place"]] = counts["n"]
    seen = texts.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("key", "doc_id", "component", "n")])
        for rows in batches:
            for doc_id, component, s in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), rows.column(2)):
                s = np.frombuffer(s.as_buffer(), np.uint64)
                keys = s[np.lexsort((s, seen.value[(s >> shift).astype(np.int64)]))[:len(s) // 4 + 1]]
                yield batch(schema, keys.view(np.int64), np.full(len(keys), doc_id), np.full(len(keys), component), np.full(len(keys), len(s)))

    return texts.select("doc_id", "component", "shingles").mapInArrow(choose, "key long, doc_id long, component long, n long")


def rare_links(rows: DataFrame, docs: DataFrame, window: int, tile: int = TILE, tile_docs: int = TILE_DOCS) -> DataFrame:
    """Links ``a < b`` between components of the crowded ``rows`` (as for ``neighbours``), found by their rarest shingles.

    Each rare shingle that several components hold has a leader: of the
    documents with it, the one whose hash is lowest.  All documents that share
    such a shingle with a leader form a region, so near copies, which share
    many, meet in few regions instead of once for every shingle.  In a region
    full sets are compared, one side being outside its largest component.
    Both sides are dealt out in tiles of bounded size.
    """
    texts = crowded(rows, window)
    texts = land(texts, "crowded")
    texts = land(texts.join(shingles_of(texts.select("doc_id"), docs), "doc_id"), "crowded_sets")
    keys = land(rare_keys(texts), "rare_keys")
    leaders = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id")).alias("first"))
    member = keys.join(leaders.where("low < high").select("key", F.col("first.doc_id").alias("region")), "key").select("region", "doc_id", "component", "n").distinct()
    member = land(member, "regions")
    parts = member.groupBy("region", "component").agg(F.sum("n").alias("size"), F.count("*").alias("docs"))
    regions = parts.groupBy("region").agg(F.sum("size").alias("size"), F.sum("docs").alias("docs"), F.max(F.struct("size", "component", "docs")).alias("most"))
    tiles = lambda size, n: F.greatest(F.ceil(size / tile), F.ceil(n / tile_docs))
    regions = regions.select("region", F.col("most.component").alias("largest"), tiles(F.col("size"), F.col("docs")).alias("rights"),
                             tiles(F.col("size") - F.col("most.size"), F.col("docs") - F.col("most.docs")).alias("lefts"))
    member = member.join(regions, "region").join(texts.select("doc_id", "shingles"), "doc_id")
    part = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = member.where("component != largest").select("region", part("lefts").alias("i"), every("rights").alias("j"), F.lit(True).alias("is_left"), "component", "shingles")
    right = member.select("region", every("lefts").alias("i"), part("rights").alias("j"), F.lit(False).alias("is_left"), "component", "shingles")

    def compare(group: pa.Table) -> pa.Table:
        is_left, component = group["is_left"].to_numpy(), group["component"].to_numpy()
        if is_left.all() or not is_left.any():
            return PAIRS.empty_table()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        sides = [np.flatnonzero(is_left), np.flatnonzero(~is_left)]
        common = common_counts(*([sets[k] for k in side] for side in sides)).astype(np.int64)
        n, m = (np.array([len(sets[k]) for k in side]) for side in sides)
        i, j = np.nonzero(100 * common >= SIMILARITY_PERCENT * (n[:, None] + m - common))
        a, b = component[sides[0][i]], component[sides[1][j]]
        # Components are connected already, so one link between two of them is enough.
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        return pa.Table.from_batches([batch(PAIRS, pairs[0], pairs[1])])

    return left.unionByName(right).groupBy("region", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keep = []
            for x, y in zip(rows.column(2), rows.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = land(pairs, "pairs")
    found = shingles_of(pairs.select("a").union(pairs.select("b")), docs)
    return (pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text; other columns are ignored).

    A-Z count as a-z.  Documents are linked when their shingle sets share at
    least three quarters of their union; ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks its bearer.  Texts that
    are NULL, empty or only white space have no shingles and are linked
    with nothing; texts of one to four words are one shingle.  Equal texts
    are always linked.  Rows that repeat a doc_id count as one document with
    several texts.  An empty table gives an empty result.
    """
    signed = land(signatures(docs), "signatures")
    same = ["n_shingles", "set_1", "set_2"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    one = signed.join(classes.withColumnRenamed("first_id", "doc_id"), ["doc_id", *same]).select("doc_id", "n_shingles", "trees")
    one = land(one, "classes")

    near, joined = None, one.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("found")).limit(0)
    looks = [lambda rows, t=trees, w=window: confirmed(neighbours(rows, t, w), docs) for trees, window in PASSES]
    for look in [*looks, lambda rows: rare_links(rows, docs, PASSES[-1][1])]:
        rows = one.join(joined.toDF("doc_id", "found"), "doc_id", "left").withColumn("component", F.coalesce("found", "doc_id"))
        more = land(look(rows), "near")
        near = more if near is None else near.unionByName(more)
        joined = components(near)

    groups = classes.join(joined.toDF("first_id", "found"), "first_id", "left").select(*same, F.coalesce("found", "first_id").alias("group"))
    return signed.join(groups, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"),
        (F.coalesce("group", "doc_id") == F.col("doc_id")).alias("kept"))
