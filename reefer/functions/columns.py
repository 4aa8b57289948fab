"""Time buckets, clipping and reproducible random numbers as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts) -> Column:
    """``ts`` truncated to the hour, staying ``timestamp_ntz`` whatever the session zone."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minute_start(ts) -> Column:
    """``ts`` truncated to the minute, staying ``timestamp_ntz``."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def month_start(d) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(d)), "month")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def micros(ts) -> Column:
    """Microseconds of a ``timestamp_ntz`` since the epoch, read as UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(ts))


def clip(x, lo=None, hi=None) -> Column:
    """Clip to [lo, hi], keeping NULL as NULL (greatest/least would turn NULL into a bound)."""
    c = col(x)
    out = c
    if lo is not None:
        out = F.when(c < lo, F.lit(lo) if not isinstance(lo, Column) else lo).otherwise(out)
    if hi is not None:
        out = F.when(c > hi, F.lit(hi) if not isinstance(hi, Column) else hi).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(col(a), F.when(col(b) != 0, col(b)))


def hash_uniform(seed, *parts) -> Column:
    """A reproducible uniform draw in (0, 1) from the md5 of ``seed`` and the key parts.

    It depends only on the values, never on partitioning or run, and the
    same expression in any SQL engine with md5 gives the same draw.
    """
    key = F.concat_ws("|", F.lit(str(seed)), *[col(p).cast("string") for p in parts])
    top = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(2**32))


def hash_normal(seed, *parts) -> Column:
    """A reproducible standard normal draw (Box-Muller over two hash uniforms)."""
    u1 = hash_uniform(f"{seed}:u1", *parts)
    u2 = hash_uniform(f"{seed}:u2", *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def hash_key(*parts) -> Column:
    """The key parts as ``hash_normals`` takes them; to be kept as a column, so that it is written out once per row."""
    return F.concat_ws("|", F.lit(""), *[col(p).cast("string") for p in parts])


def hash_normals(seeds: list[str], key) -> Column:
    """An array with the draw of ``hash_normal`` for each of ``seeds`` from the same ``key`` (see ``hash_key``).

    One expression runs over all seeds.  Written out once per seed, a dozen
    draws make generated code too long for the JVM to compile.
    """
    def uniform(seed: Column, name: str) -> Column:
        top = F.conv(F.substring(F.md5(F.concat(seed, F.lit(name), col(key))), 1, 8), 16, 10).cast("double")
        return (top + F.lit(0.5)) / F.lit(float(2**32))

    return F.transform(F.array(*map(F.lit, seeds)), lambda seed: F.sqrt(F.lit(-2.0) * F.log(uniform(seed, ":u1")))
                       * F.cos(F.lit(2.0 * math.pi) * uniform(seed, ":u2")))
