"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefer.session import run_dir


def land(df: DataFrame, name: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The copy outlives lost executors and cuts the lineage.  It stays until
    the cluster expires its checkpoint folder.
    """
    path = run_dir(df.sparkSession, name)
    (df.repartition(partitions) if partitions else df).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of ``columns`` (arrays or lists) cast to ``schema``."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, schema.types)],
                                      schema=schema)


def numbered(rows: DataFrame, group: str, order: tuple[str, ...]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``size``.

    Rows are dealt out by ranges of group and order, so a large group
    spreads over tasks; only one count per task and group is added up.
    """
    rows = land(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    own = Window.partitionBy("g")
    parts = rows.groupBy(F.col(group).alias("g"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "g", "part", (F.sum("n").over(own.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(own).alias("size"))
    return (rows.join(parts, rows[group].eqNullSafe(parts["g"]) & (part == parts["part"]))
            .select(*(rows[c] for c in rows.columns if c != "at"), (F.col("at") + F.col("shift")).alias("place"), "size"))
