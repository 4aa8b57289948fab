"""Readers of the raw tables.

``raw_scan`` reads one table under its declared schema.  ``clean`` turns
NaN into NULL in every double column (Spark orders NaN above every number
and averages it into NaN, while the models treat it as missing) and, when
asked, keeps one row per distinct row, so rows that landed twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefer.sources.schemas import RAW


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_path(root: str, table: str) -> str:
    """``table_path`` as a pattern: a stream takes what it matches, be it one file or a folder of files."""
    return f"{root.rstrip('/')}/{{{table}}}.parquet"


def raw_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read raw table ``table`` below ``root`` with its declared schema."""
    return spark.read.schema(RAW[table]).parquet(table_path(root, table))


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every top-level double column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not cols:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(T.DoubleType())) for c in cols})


# Columns whose equality marks landed copies of one row, per table.  Removing repeats
# keeps one row for each of their values, so a job reads and shuffles these columns and
# those it uses.
REPEAT_KEYS = {
    "telemetry": ["plant_id", "room_id", "datetime"],
    "satellite": ["plant_id", "datetime"],
    "movements": ["movement_id"],
    "batches": ["plant_id", "fruit_type", "batch_id"],
}

TASK_ROWS = 400_000


def spread(df: DataFrame, *columns: str, ranges: bool = False, like: DataFrame | None = None) -> DataFrame:
    """Deal ``df`` out by ``columns`` (by ``ranges`` of them when asked), about ``TASK_ROWS`` rows to a task.

    Adaptive execution sizes tasks by compressed bytes.  Regular readings
    compress so well that a task could get tens of millions of them, which
    need gigabytes once a task sorts or groups them.  A small table is left
    to it.  Counting the rows of a file reads none of its columns; ``like``
    is counted instead of ``df`` when that has to be computed first.
    """
    tasks = -(-(df if like is None else like).count() // TASK_ROWS)
    number = [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []
    return (df.repartitionByRange if ranges else df.repartition)(*number, *columns)


def drop_repeats(df: DataFrame, key: list[str] | None = None, day: str | None = None, by_day: bool = False) -> DataFrame:
    """One row per distinct row; rows that are equal in ``key`` are copies of each other.

    Text columns join the key: copies agree in them too, and only values of
    fixed size can be aggregated by hash.  Rows with a time stay together by
    day, so that the hourly and daily sums that follow are small before they
    are shuffled.  With ``day``, the result keeps the day under this name,
    and windows over the days of the key need no shuffle of their own.
    ``by_day`` deals out ranges of days, for tables that are written by day.
    """
    if not (key and all(k in df.columns for k in key)):
        return df.distinct()
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in key]
    if "datetime" not in key:
        return df.repartition(*key).dropDuplicates([*key, *text])
    name = day or "_day"
    groups = [name, *(k for k in key if k != "datetime")]
    out = spread(df.withColumn(name, F.to_date("datetime")), *groups, ranges=by_day).dropDuplicates([*key, *text, name])
    return out if day else out.drop(name)


def clean(df: DataFrame, distinct: bool = True, key: list[str] | None = None, day: str | None = None, by_day: bool = False) -> DataFrame:
    """NaN as NULL, then one row per distinct row when ``distinct`` (see ``drop_repeats``)."""
    df = nan_to_null(df)
    return drop_repeats(df, key, day, by_day) if distinct else df


# Tables whose rows are unique by construction (a unique first column, or no row twice),
# so removing repeats would only cost a shuffle.
UNIQUE_ROWS = {"products", "facilities", "respiration", "weather_payloads", "elevation_cache", "ledger_state"}


def load(spark: SparkSession, root: str, table: str, distinct: bool | None = None, day: str | None = None) -> DataFrame:
    """A raw table with NaN as NULL and exact repeats removed; ``day`` names a column for the day of each row."""
    if distinct is None:
        distinct = table not in UNIQUE_ROWS
    return clean(raw_scan(spark, root, table), distinct, REPEAT_KEYS.get(table), day)
