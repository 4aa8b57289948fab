"""A Merkle tree over a dataset, to show that a document is as it was.

Every document is a leaf: the SHA-256 of its fields.  Eight neighbouring
nodes hash to their parent, language by language, and the languages'
subroots hash to one root.  An aligned block of 512 nodes keeps each of its
levels as one string of digests.  Fixed-width substrings of it are the
inputs of the next level, and what stands beside a node is its part of the
proof.  The blocks' tops are the nodes of the next, much smaller table,
until one node remains.  No task sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefer.llm.tables import land, numbered

FAN, DIGEST, LEVELS = 8, 64, 3
BLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: str) -> Column:
    """SHA-256 over ``fields``, each as its number of UTF-8 bytes, a colon and its value; ``-`` stands for NULL."""
    values = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def parents(level: Column) -> Column:
    """The digests of every ``FAN`` digests in a row."""
    run = FAN * DIGEST
    last = F.floor((F.length(level) - 1) / run).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda k: F.sha2(F.substring(level, k * run + 1, F.lit(run)), 256)), "")


def siblings(level: Column, k: Column) -> Column:
    """What stands before and after the ``k``-th digest in its run."""
    place = k % FAN
    return F.struct(F.substring(level, (k - place) * DIGEST + 1, place * DIGEST).alias("left"),
                    F.substring(level, (k + 1) * DIGEST + 1, (FAN - 1 - place) * DIGEST).alias("right"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def grow(nodes: DataFrame) -> DataFrame:
    """Blocks of the trees over ``nodes`` (tree, place, size, node, and doc_id to keep).

    A block holds its ``nodes``, its levels, the ``path`` from its top to
    the tree's ``root``, and that root.
    """
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "node", "doc_id"))).alias("nodes"))
    for k in range(LEVELS + 1):
        # A level exists while the one below it has more than one node in the whole tree.
        blocks = blocks.withColumn(f"level_{k}", F.when(F.col("size") > FAN**(k - 1), parents(F.col(f"level_{k - 1}"))) if k else F.array_join("nodes.node", ""))
    top = F.coalesce(*(F.col(f"level_{k}") for k in range(LEVELS, -1, -1)))
    blocks = land(blocks.withColumn("top", top), "blocks")
    steps = "array<struct<left:string,right:string>>"
    tall = blocks.where(F.col("size") > BLOCK)
    if tall.isEmpty():
        return blocks.withColumn("path", F.array().cast(steps)).withColumnRenamed("top", "root")
    above = proofs(grow(tall.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                    F.col("top").alias("node"), F.lit(None).cast("long").alias("doc_id"))))
    above = above.select(F.col("tree").alias("t"), F.col("place").alias("b"), "path", F.col("root").alias("r"))
    return (blocks.join(above, blocks["tree"].eqNullSafe(above["t"]) & (blocks["block"] == above["b"]), "left")
            .withColumn("path", F.coalesce("path", F.array().cast(steps))).withColumn("root", F.coalesce("r", "top")).drop("t", "b", "r", "top"))


def proofs(blocks: DataFrame, *columns: str) -> DataFrame:
    """``tree, root``, further ``columns``, the fields of ``nodes``, and the ``path`` to the root of every node in ``blocks``."""

    def prove(node: Column, k: Column) -> Column:
        steps = [F.when(F.col(f"level_{n + 1}").isNotNull(), siblings(F.col(f"level_{n}"), F.floor(k / FAN**n).cast("int"))) for n in range(LEVELS)]
        return F.struct(node.alias("node"), F.concat(F.filter(F.array(*steps), lambda s: s.isNotNull()), F.col("path")).alias("path"))

    return blocks.select("tree", "root", *columns, F.explode(F.transform("nodes", prove)).alias("n")).select("tree", "root", *columns, "n.node.*", "n.path")


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The tree over ``docs``, a row for each block of 512 documents: the table to keep for later checks.

    Leaves cover ``fields``, which include ``doc_id`` and ``lang``; further
    columns are ignored.  Documents of a language, NULL being one, stand in
    ascending order of doc_id; rows that repeat an id are leaves of their
    own, in order of their digests.  A single document is its language's
    subroot, a single subroot the root.  An empty table gives no rows.
    """
    leaves = docs.select("doc_id", F.col("lang").cast("string").alias("tree"), leaf_digest(*fields).alias("node"))
    blocks = grow(numbered(leaves, "tree", ("doc_id", "node")))
    tops = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("node"))
    tops = numbered(tops, "tree", ("lang",)).withColumn("doc_id", F.lit(None).cast("long"))
    tops = land(tops, "subroots")
    whole = proofs(grow(tops.drop("lang"))).join(tops.select("place", "lang"), "place").select("lang", F.col("path").alias("up"), F.col("root").alias("all"))
    return land(blocks.join(whole, blocks["tree"].eqNullSafe(whole["lang"]))
                .select("tree", "block", "nodes", *(f"level_{k}" for k in range(LEVELS + 1)), F.concat("path", "up").alias("path"),
                        F.col("root").alias("subroot"), F.col("all").alias("root")), "manifest")


def verify(docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check ``docs`` against the ``manifest`` of an earlier state: a row for every document that it lists.

    ``doc_id, leaf, subroot, root`` and ``path``, the siblings from leaf to
    root, come from the manifest.  ``folded_root`` is the root that the
    document leads to as it is now, and ``verified`` tells whether they
    agree.  A document that is gone has a NULL ``folded_root`` and is not
    verified; those that came later are left out.  Of rows that repeat an id
    the one with the smallest digest counts.
    """
    now = docs.select(F.col("doc_id").alias("id"), leaf_digest(*fields).alias("leaf")).groupBy("id").agg(F.min("leaf").alias("leaf"))
    listed = manifest.select(F.col("tree").alias("t"), F.col("block").alias("b"), F.posexplode("nodes.doc_id").alias("k", "doc_id"))
    now = (listed.join(now, listed["doc_id"].eqNullSafe(now["id"]), "left").groupBy("t", "b")
           .agg(F.array_sort(F.collect_list(F.struct("k", "leaf"))).alias("now")))
    blocks = manifest.join(now, manifest["tree"].eqNullSafe(now["t"]) & (manifest["block"] == now["b"])).withColumn(
        "nodes", F.transform("nodes", lambda n, k: F.struct(n["doc_id"].alias("doc_id"), n["node"].alias("leaf"), F.col("now")[k]["leaf"].alias("now"))))
    return (proofs(blocks, "subroot").select("doc_id", "leaf", "subroot", "root", "path", fold(F.col("now"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
