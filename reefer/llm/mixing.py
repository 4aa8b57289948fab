"""Mix sources to target weights with exact quotas for every output shard.

Every source is cut into blocks by a hash of the document id, and its blocks
stand in a permuted order.  As many of them as fill the source's target are
its quota.  A splitting tree then halves the range of output shards again
and again.  At every fork a multivariate hypergeometric draw decides how
many blocks of each source go left, so that all quotas are met exactly and
every shard looks like the whole.  The tree first splits groups of sources,
then every group's share among its sources, as one Spark task each.  A shard
draws its number of blocks from where the shard before it stopped in the
source's order, and shuffles their documents.  The driver sees groups of
sources and shards, never sources or documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefer.llm.tables import land, numbered

BLOCKS = 1024  # of each source
MOST_COPIES = 3
SHARD_WORDS = 50_000_000
LEAST_SHARDS, MOST_SHARDS = 8, 4096
GROUPS = 256  # of sources, that the first part of the tree splits
WEIGHTS = (1.0, 2.0, 3.0)
MIX_COLUMNS = ("mix_copy", "mix_shard", "mix_place")


class Mix(NamedTuple):
    blocks: DataFrame  # source, block, source_size, target, times: every block and how often it is taken
    draws: DataFrame  # source, block, mix_copy, mix_shard


def n_words(text: Column) -> Column:
    """Runs of characters other than space, tab, line breaks and form feed; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def block_of(seed: int) -> Column:
    """The block of a document in its source."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")


def fill_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (words, weight) with a ``target``: all words shared by weight; what exceeds ``most`` times a source's words goes to the others."""
    full, rate = F.col("words") * most, None
    while True:
        capped = F.lit(False) if rate is None else full < F.col("weight") * rate
        total, held, weight = sources.agg(F.sum("words"), F.sum(F.when(capped, full)), F.sum(F.when(~capped, F.col("weight")))).first()
        new = ((total or 0) - (held or 0)) / weight if weight else rate or 0.0
        if rate is not None and new <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.least(full, F.col("weight") * rate).cast("double"))
        rate = new


def split_quotas(quotas: np.ndarray, rooms: np.ndarray, rng: np.random.Generator, first: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """How many blocks each shard gets: its number, places in ``quotas``, and their blocks, where there are any.

    ``rooms`` are the blocks that the shards from ``first`` on hold in all.
    """
    own = np.flatnonzero(quotas)
    if len(rooms) == 1:
        yield first, own, quotas[own]
    elif len(own):
        half = len(rooms) // 2
        left = rng.multivariate_hypergeometric(quotas[own], int(rooms[:half].sum()), method="marginals")
        for part, some, start in ((left, rooms[:half], first), (quotas[own] - left, rooms[half:], first + half)):
            for shard, places, blocks in split_quotas(part, some, rng, start):
                yield shard, own[places], blocks


def choose_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` (number, order, size, words, target) with ``times``: how often each is taken to come near its source's target.

    A target takes its source whole as often as it can.  What is left is
    filled in the permuted order, then with later blocks that still fit, and
    at last with one more if that comes nearer.
    """
    source = Window.partitionBy("number")
    inorder = source.orderBy("order", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.when(F.col("words") > 0, F.least(F.floor(F.col("target") / F.col("words")), F.lit(MOST_COPIES))).otherwise(0)
    blocks = blocks.withColumn("whole", whole).withColumn("room", F.col("target") - F.col("whole") * F.col("words")).withColumn("extra", F.lit(False))
    for _ in range(3):
        fits = ~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("room"))
        blocks = blocks.withColumn("run", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(inorder)).withColumn("new", fits & (F.col("run") <= F.col("room")))
        blocks = (blocks.withColumn("room", F.col("room") - F.sum(F.when(F.col("new"), F.col("size")).otherwise(0)).over(source))
                  .withColumn("extra", F.col("extra") | F.col("new")))
    least = F.min(F.when(~F.col("extra") & (F.col("size") > 0), F.struct("size", "order", "block"))).over(source)
    nearer = (F.col("whole") < MOST_COPIES) & (F.col("least.size") < 2 * F.col("room")) & (F.col("least.block") == F.col("block"))
    taken = F.col("extra") | F.coalesce(nearer, F.lit(False))
    times = F.when(F.col("size") > 0, F.col("whole") + taken.cast("int")).otherwise(0)
    return blocks.withColumn("least", least).withColumn("times", times.cast("int")).drop("whole", "room", "extra", "run", "new", "least")


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> Mix:
    """Targets and block draws for ``sizes`` (doc_id, source, size).

    Sources, in code-point order with NULL last, take the weights in turn.
    An empty table gives an empty mix.
    """
    spark = sizes.sparkSession
    blocks = land(sizes.groupBy("source", block_of(seed).alias("block")).agg(F.sum("size").alias("size")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("size").alias("words")).withColumn("all", F.lit(0)).withColumn("unnamed", F.col("source").isNull())
    sources = numbered(sources, "all", ("unnamed", "source")).withColumnRenamed("place", "number")
    sources = land(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))), "sources")
    sources = fill_targets(sources).select(F.col("source").alias("name"), "number", "words", "target")
    blocks = blocks.join(sources, blocks["source"].eqNullSafe(sources["name"])).drop("name").withColumn("order", F.xxhash64(F.lit(seed + 1), "number", "block"))
    blocks = land(choose_blocks(blocks), "quotas")

    group = F.pmod(F.xxhash64("number"), F.lit(GROUPS)).cast("int").alias("group")
    totals = blocks.groupBy(group).agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.col("size")).alias("words")).toPandas()
    quotas = np.zeros(GROUPS, np.int64)
    quotas[totals["group"]] = totals["n"]
    shards = int(min(MOST_SHARDS, max(LEAST_SHARDS, totals["words"].sum() // SHARD_WORDS, 1), max(1, quotas.sum())))
    even = np.diff(np.arange(shards + 1) * int(quotas.sum()) // shards)
    rooms = np.zeros((GROUPS, shards), np.int64)
    for shard, places, n in split_quotas(quotas, even, np.random.default_rng(seed)):
        rooms[places, shard] = n
    held = spark.sparkContext.broadcast(rooms)

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        parts = list(split_quotas(rows["quota"].to_numpy(np.int64), held.value[key[0]], np.random.default_rng([seed, key[0]])))
        return pd.DataFrame({"number": np.concatenate([rows["number"].to_numpy()[places] for _, places, _ in parts]),
                             "mix_shard": np.concatenate([np.full(len(n), shard, np.int32) for shard, _, n in parts]), "n": np.concatenate([n for _, _, n in parts])})

    own = blocks.where("times > 0").groupBy("number").agg(F.sum("times").alias("quota"))
    shares = own.select("number", "quota", group).groupBy("group").applyInPandas(split, "number long, mix_shard int, n long")
    upto = F.sum("n").over(Window.partitionBy("number").orderBy("mix_shard"))
    places = shares.withColumn("upto", upto).select("number", "mix_shard", F.explode(F.sequence(F.col("upto") - F.col("n"), F.col("upto") - 1)).alias("k"))
    drawn = blocks.where("times > 0").select("number", "source", "block", "order", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("mix_copy"))
    drawn = drawn.withColumn("k", F.row_number().over(Window.partitionBy("number").orderBy("mix_copy", "order", "block")).cast("long") - 1)
    draws = land(drawn.join(places, ["number", "k"]).select("source", "block", "mix_copy", "mix_shard"), "draws")
    return Mix(blocks.select("source", "block", F.col("words").alias("source_size"), "target", "times"), draws)


def draw_mix(docs: DataFrame, mix: Mix, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``mix_shard``, ``mix_copy`` and ``mix_place``.

    A document can be taken up to three times and is always taken whole.
    Rows come shuffled within their shards; further columns stay, but for
    those of an earlier mix.  Rerunning gives the same mix.
    """
    kept = [c for c in docs.columns if c not in MIX_COLUMNS]
    draws = mix.draws.select(F.col("source").alias("s"), F.col("block").alias("b"), "mix_copy", "mix_shard")
    docs = docs.select(*kept, F.struct("source", block_of(seed).alias("block")).alias("from_"))
    rows = docs.join(draws, docs["from_.source"].eqNullSafe(draws["s"]) & (docs["from_.block"] == draws["b"]))
    place = F.xxhash64(F.lit(seed), "mix_shard", "doc_id", "mix_copy").alias("mix_place")
    return (rows.select(*kept, "mix_copy", "mix_shard", place)
            .repartitionByRange("mix_shard", "mix_place").sortWithinPartitions("mix_shard", "mix_place"))


def mix_report(sizes: DataFrame, mix: Mix, seed: int = 1) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document of ``sizes``: what the mix takes of it, repeats counted."""
    # The draws themselves tell how often a block is taken.
    times = mix.draws.groupBy("source", "block").agg(F.count("*").alias("n"))
    blocks = mix.blocks.alias("b").join(times.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")) & (F.col("b.block") == F.col("t.block")), "left").select(
        F.col("b.source").alias("s"), F.col("b.block").alias("b"), "source_size", "target", F.coalesce("n", F.lit(0)).alias("n"))
    rows = sizes.select("doc_id", "size", "source", block_of(seed).alias("block"))
    return (rows.join(blocks, rows["source"].eqNullSafe(blocks["s"]) & (rows["block"] == blocks["b"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("n")).alias("taken")))
