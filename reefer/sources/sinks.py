"""Tables that are replaced in one step: full rebuilds and slice-replacing writes.

A table is a folder.  Every write goes to a new subfolder of ``_builds``; a
small file in ``_versions`` then names the subfolders that make up the
table from now on.  Readers follow the newest such file, so they see the
table before the write or after it, never in between, and a write that
stops halfway changes nothing for them.  Subfolders that no recent version
names can be expired by the cluster's storage rules; nothing is deleted
here.

Writes use the REBALANCE hint so adaptive execution sizes the output tasks
(splitting a hot plant-day, merging small ones) instead of one task per
partition value, then sort within each task so every file holds few
partition values and is clustered for data skipping.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


class Version(NamedTuple):
    number: int
    folders: list[str]  # below _builds
    schema: T.StructType


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that makes its path objects."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def current_version(spark: SparkSession, path: str) -> Version | None:
    """What the table at ``path`` consists of now; None before its first write."""
    fs, make = _files(spark, path)
    names = [f.getPath().getName() for f in fs.globStatus(make(f"{path}/_versions/*.json")) or []]
    if not names:
        return None
    source = fs.open(make(f"{path}/_versions/{max(names)}"))
    try:
        found = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()
    return Version(int(max(names)[:-5]), found["folders"], T.StructType.fromJson(found["schema"]))


def _switch(spark: SparkSession, path: str, before: Version | None, folders: list[str], schema: T.StructType) -> DataFrame:
    """Make ``folders`` the table, if no one else has changed it since ``before``."""
    fs, make = _files(spark, path)
    number = before.number + 1 if before else 1
    draft = make(f"{path}/_versions/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    try:
        out.write(bytearray(json.dumps({"folders": folders, "schema": schema.jsonValue()}).encode()))
    finally:
        out.close()
    final = make(f"{path}/_versions/{number:09d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job has written to {path} in the meantime")
    return read_table(spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its newest version has it; later writes do not change what the result reads."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    if not version.folders:
        return spark.createDataFrame([], version.schema)
    builds = f"{path}/_builds"
    table = spark.read.schema(version.schema).option("basePath", builds).parquet(*(f"{builds}/{f}" for f in version.folders))
    return table.select(version.schema.fieldNames())


def _write(df: DataFrame, path: str, folder: str, partition_by: list[str], cluster_by: list[str] | None, dealt: bool = False) -> None:
    out = df if dealt else df.hint("rebalance", *partition_by)
    out = out.sortWithinPartitions(*partition_by, *(cluster_by or [])) if partition_by or cluster_by else df
    out.write.mode("error").partitionBy(*partition_by).parquet(f"{path}/_builds/{folder}")


def _slices(spark: SparkSession, path: str, folder: str, depth: int) -> list[str]:
    """Folders of ``folder`` for each value of the table's ``depth`` partition columns."""
    fs, make = _files(spark, path)
    more = depth - folder.count("/")
    found = fs.globStatus(make(f"{path}/_builds/{folder}" + "/*=*" * more)) or []
    return ["/".join(f.getPath().toString().split("/")[-depth - 1:]) for f in found]


def _new_build() -> str:
    return f"build_id={uuid.uuid4().hex[:16]}"


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None,
                      dealt: bool = False) -> DataFrame:
    """Replace the whole table by ``df``, partitioned by ``partition_by`` and sorted by ``cluster_by`` within each file.

    ``dealt`` says that each task of ``df`` holds few values of
    ``partition_by`` already, so that its rows need not be shuffled again.
    """
    spark, build = df.sparkSession, _new_build()
    before = current_version(spark, path)
    _write(df, path, build, partition_by, cluster_by, dealt)
    return _switch(spark, path, before, [build], df.schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table without partitions by ``df``."""
    return write_partitioned(df, path, [])


def replace_slices(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None,
                   within: Column | None = None, dealt: bool = False) -> DataFrame:
    """Replace the slices (values of ``partition_by``) present in ``df``; every other slice stays as it is.

    With ``within``, a condition on the partition columns, ``df`` stands for
    everything it covers: slices of the table that fit it but have no rows in
    ``df`` go.  Rerunning a slice with the same rows leaves the table
    unchanged.  ``dealt`` is as in ``write_partitioned``.
    """
    spark, build, depth = df.sparkSession, _new_build(), len(partition_by)
    before = current_version(spark, path)
    _write(df, path, build, partition_by, cluster_by, dealt)
    old = [s for f in (before.folders if before else []) for s in _slices(spark, path, f, depth)]
    new = _slices(spark, path, build, depth)
    gone = {s.split("/", 1)[1] for s in new}
    if within is not None and old:
        values = spark.createDataFrame([(s, *(v.split("=", 1)[1] for v in s.split("/")[1:])) for s in old], ["slice_", *partition_by])
        typed = values.select("slice_", *(values[c].cast(df.schema[c].dataType).alias(c) for c in partition_by))
        gone |= {r["slice_"].split("/", 1)[1] for r in typed.where(within).select("slice_").collect()}
    return _switch(spark, path, before, [s for s in old if s.split("/", 1)[1] not in gone] + new, df.schema)


def replace_slice(df: DataFrame, path: str, column: str, value: str, cluster_by: list[str]) -> DataFrame:
    """Make ``df`` the whole slice ``column = value`` of the table at ``path``, also when it has no rows.

    ``value`` is text without characters that folder names escape.  Returns
    the table with all its slices.
    """
    spark, name = df.sparkSession, f"{column}={value}"
    before = current_version(spark, path)
    folder = f"{_new_build()}/{name}"
    _write(df, path, folder, [], cluster_by)
    old = [s for f in (before.folders if before else []) for s in _slices(spark, path, f, 1)]
    return _switch(spark, path, before, [s for s in old if s.split("/", 1)[1] != name] + [folder], T.StructType([*df.schema.fields, T.StructField(column, T.StringType())]))
