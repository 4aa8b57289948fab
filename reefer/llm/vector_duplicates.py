"""Near-duplicate vectors by int8 tile products with exact error bounds.

All different vectors meet in pairs of tiles.  Their products are taken on
8-bit numbers first; each vector knows how far its 8-bit form is off, which
bounds the error of every product.  Only pairs that could reach the
threshold within that bound are computed in double precision.

Every pair is compared, so the work grows with the square of the number of
different vectors.  It is spread over tile pairs, each of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.graph import components
from reefer.llm.tables import batch, land

LEAST_COSINE = 0.95
TILE = 4096
STRIP = 256  # rows of a tile that are multiplied at once
LINKS = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit form of unit vectors, its scale, and the length of what it leaves out."""
    scale = np.abs(x).max(axis=1, initial=1e-300) / 127
    q = np.rint(x / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(x - q * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12


def tile_links(x: np.ndarray, y: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the rows of ``x`` and ``y`` whose cosine is at least ``least``; in one tile each pair once."""
    a, b = (v / np.linalg.norm(v, axis=1)[:, None] for v in (x, y))
    (p, s, e), (q, t, f) = quantised(a), quantised(b)
    # Whole products of 8-bit numbers are exact in single precision up to about 1,000 dimensions.
    kind = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64
    p, q = p.astype(kind), np.ascontiguousarray(q.astype(kind).T)
    for low in range(0, len(x), STRIP):
        rows = slice(low, low + STRIP)
        product = p[rows] @ q
        # u.v is off by at most |u - u'| |v'| + |u| |v - v'|, with |v'| at most 1 + |v - v'|.
        need = (least - 1e-9 - e[rows, None] * (1 + f) - f) / (s[rows, None] * t)
        i, j = np.nonzero(product >= need)
        i += low
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 16):
            u, v = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            near = np.einsum("ij,ij->i", a[u], b[v]) >= least
            yield u[near], v[near]


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``i, j``."""
    root = np.arange(n)
    while len(i):
        least = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, root[i], least)
        np.minimum.at(root, root[j], least)
        root = root[root]
        if (root == before).all():
            break
    return root


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding; other columns are ignored).

    Two vectors are linked when their cosine is at least ``least``.
    ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest vec_id reachable and ``kept`` marks its bearer.  Vectors
    that are NULL, empty, all zero or hold a NULL, NaN or infinity are
    linked with nothing, as are vectors of different lengths.  Equal vectors
    are compared once for all their copies.
    """
    value = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.coalesce(F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.transform(value, lambda v: v + 0.0)).alias("value"))
    rows = rows.select("vec_id", "value", F.xxhash64("value").alias("h1"), F.hash("value").alias("h2"))
    same = land(rows.where("value is not null").groupBy("h1", "h2", "value").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    tiles = max(1, -(-same.count() // tile))

    mine = F.pmod(F.xxhash64("first_id"), F.lit(tiles)).cast("int")
    pairs = same.select("first_id", "copies", "value", mine.alias("tile")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    pairs = pairs.select(F.size("value").alias("width"), F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "first_id", "copies", "value")

    def compare(group: pa.Table) -> pa.Table:
        order = np.argsort(group["first_id"].to_numpy(), kind="stable")
        group = group.take(pa.array(order)).combine_chunks()
        low, high, own = (group[c].to_numpy() for c in ("low", "high", "tile"))
        ids, copies = group["first_id"].to_numpy(), group["copies"].to_numpy()
        value = group["value"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        one = low[0] == high[0]
        left, right = (np.arange(len(ids)),) * 2 if one else (np.flatnonzero(own == low[0]), np.flatnonzero(own == high[0]))
        links, ends = np.zeros(len(ids), np.int64), [(np.zeros(0, np.int64),) * 2]
        root = np.arange(len(ids))
        for i, j in tile_links(value[left], value[right], least, one) if len(left) and len(right) else ():
            i, j = left[i], right[j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            apart = root[i] != root[j]
            ends.append((i[apart], j[apart]))
            root = roots(len(ids), *map(np.concatenate, zip(*ends)))
        found = np.flatnonzero(links)
        return pa.table([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[root[found]])], schema=LINKS)

    found = land(pairs.groupBy("width", "low", "high").applyInArrow(compare, "vec_id long, links long, root long"), "links")
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("first_id", "found")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = same.select("h1", "h2", "value", "first_id", "copies").join(links, "first_id", "left").join(joined, "first_id", "left").select(
        "h1", "h2", F.col("value").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("found", "first_id").alias("group"))
    return rows.join(groups, (rows["h1"] == groups["h1"]) & (rows["h2"] == groups["h2"]) & (rows["value"] == groups["v"]), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"),
        (F.coalesce("group", "vec_id") == F.col("vec_id")).alias("kept"))
