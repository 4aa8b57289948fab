"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.tables import land


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every vertex that has an edge to another one.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and
    loops do not matter.  The component is its smallest vertex.  Each pass
    points every vertex at its smallest neighbour's smallest neighbour and
    contracts the edges accordingly, which about halves every path, so a
    chain of n vertices takes about log2(n) passes.  Only minima of groups
    are taken: no vertex's neighbours are gathered in one place.
    """
    edges = land(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    found = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("up"))
        step = land(up.join(up.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").select("id", "top"), "step")
        found = step.withColumnRenamed("top", "component") if found is None else land(
            found.join(step.withColumnRenamed("id", "component"), "component", "left")
            .select("id", F.coalesce("top", "component").alias("component")), "found")
        edges = land(edges.join(step.toDF("a", "a_top"), "a").join(step.toDF("b", "b_top"), "b").where("a_top != b_top")
                     .select(F.least("a_top", "b_top").alias("a"), F.greatest("a_top", "b_top").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return found
