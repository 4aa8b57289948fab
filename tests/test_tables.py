"""Tables stay whole while they are written, whether a write replaces all of them or a slice."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reefer.session import run_dir
from reefer.sources import sinks


def rows(df):
    return sorted(map(tuple, df.collect()))


def numbers(spark, low, high, month):
    return spark.range(low, high, numPartitions=4).select("id", F.lit(month).alias("month"), (F.col("id") % 2).alias("half"))


def stopped(df):
    """Fails in one task of several."""
    return df.withColumn("id", F.when(F.col("id") == 19, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))


def test_stopped_writes_change_nothing(spark):
    path = run_dir(spark, "table")
    writes = [
        lambda df: sinks.write_table(df, path),
        lambda df: sinks.write_partitioned(df, path, ["month"], ["id"]),
        lambda df: sinks.replace_slices(df, path, ["month"], ["id"], F.col("month") >= "2025-02"),
        lambda df: sinks.replace_slice(df.drop("month"), path, "month", "2025-02", ["id"]),
    ]
    for write in writes:
        first = rows(sinks.write_partitioned(numbers(spark, 0, 9, "2025-01").union(numbers(spark, 9, 12, "2025-02")), path, ["month"]))
        old = sinks.read_table(spark, path)
        with pytest.raises(PySparkException):
            write(stopped(numbers(spark, 0, 20, "2025-02")))
        assert rows(sinks.read_table(spark, path)) == first
        write(numbers(spark, 12, 20, "2025-02"))
        assert rows(old) == first  # who has the old version goes on reading it


def test_slices_are_replaced_added_and_emptied(spark):
    path = run_dir(spark, "table")
    sinks.write_partitioned(numbers(spark, 0, 4, "2025-01").union(numbers(spark, 4, 8, "2025-02")), path, ["half", "month"])
    sinks.replace_slices(numbers(spark, 10, 11, "2025-02").union(numbers(spark, 20, 21, "a b:c")), path, ["half", "month"])
    now = {(0, "2025-01", 0), (1, "2025-01", 1), (2, "2025-01", 0), (3, "2025-01", 1), (10, "2025-02", 0), (5, "2025-02", 1), (7, "2025-02", 1), (20, "a b:c", 0)}
    assert set(rows(sinks.read_table(spark, path).select("id", "month", "half"))) == now
    table = sinks.replace_slices(numbers(spark, 0, 0, "x"), path, ["half", "month"], None, F.col("half") == 1)
    assert set(rows(table.select("id", "month", "half"))) == {r for r in now if r[2] == 0}
    assert rows(sinks.write_partitioned(numbers(spark, 0, 0, "x"), path, ["half", "month"])) == []
    assert sinks.read_table(spark, path).schema["half"].dataType.simpleString() == "bigint"


def test_a_second_writer_is_noticed(spark):
    path = run_dir(spark, "table")
    sinks.write_table(numbers(spark, 0, 3, "x"), path)
    before = sinks.current_version(spark, path)
    sinks.write_table(numbers(spark, 0, 5, "x"), path)
    with pytest.raises(RuntimeError):
        sinks._switch(spark, path, before, [], before.schema)
    assert sinks.read_table(spark, path).count() == 5
    with pytest.raises(FileNotFoundError):
        sinks.read_table(spark, f"{path}/none")
