"""Respiration curves: the long form of the matrix, a Q10 fit per fruit and
the rate at any pulp temperature; plus grouped least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefer.sources.schemas import RESPIRATION_TEMPS


def respiration_long(wide: DataFrame) -> DataFrame:
    """One row per fruit and temperature, NULL cells kept."""
    cols = [f"r_{t}c" for t in RESPIRATION_TEMPS]
    long = wide.unpivot(["fruit"], cols, "column", "respiration")
    temp = F.regexp_extract("column", r"^r_(\d+)c$", 1).cast("double")
    return long.select("fruit", temp.alias("temperature_c"), F.col("respiration").cast("double").alias("respiration"))


def grouped_ols(points: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Least-squares slope and intercept of y on x per group; both 0 when x is constant."""
    return points.groupBy(*keys).agg(
        F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), 1)).alias("n"),
        F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept(y, x), F.lit(0.0)).alias("intercept"),
    )


def q10_fit(long: DataFrame) -> DataFrame:
    """Per fruit: reference temperature, Q10 and rate at the reference, and the valid range.

    Knots are the non-NULL cells.  T_ref is the knot nearest the middle of
    the knot range (ties to the lower); ln R is fitted on T - T_ref; the
    range extends half the median knot gap past the outer knots.
    """
    knots = long.where(F.col("respiration").isNotNull())
    w = Window.partitionBy("fruit")
    k = knots.withColumn("mid", (F.min("temperature_c").over(w) + F.max("temperature_c").over(w)) / 2.0)
    gap = F.col("temperature_c") - F.lag("temperature_c").over(w.orderBy("temperature_c"))
    k = k.withColumn("gap", gap)
    ref = k.groupBy("fruit").agg(
        F.min_by("temperature_c", F.struct(F.abs(F.col("temperature_c") - F.col("mid")), F.col("temperature_c"))).alias("t_ref_c"),
        F.count(F.lit(1)).cast("int").alias("n_knots"),
        F.min("temperature_c").alias("t_min"), F.max("temperature_c").alias("t_max"),
        F.coalesce(F.median("gap"), F.lit(0.0)).alias("g"),
    )
    fit = grouped_ols(
        k.join(ref.select("fruit", "t_ref_c"), "fruit").select(
            "fruit", (F.col("temperature_c") - F.col("t_ref_c")).alias("dx"), F.ln("respiration").alias("ly")),
        ["fruit"], "dx", "ly")
    fruits = long.select("fruit").distinct()
    return fruits.join(ref, "fruit", "left").join(fit.drop("n"), "fruit", "left").select(
        "fruit",
        F.coalesce("n_knots", F.lit(0)).cast("int").alias("n_knots"),
        "t_ref_c",
        F.exp(F.col("slope") * 10.0).alias("q10"),
        F.exp("intercept").alias("r_ref"),
        (F.col("t_min") - F.col("g") / 2.0).alias("t_lo_c"),
        (F.col("t_max") + F.col("g") / 2.0).alias("t_hi_c"),
    )


def curves(long: DataFrame) -> DataFrame:
    """Per fruit: its sorted knots, a table that finds the knot below a temperature, and the Q10 fit (one row per fruit).

    ``cells`` cuts the range of the knots into steps of ``cell_c``, the
    smallest gap between two of them, and names the last knot at or below
    the start of each.  A cell holds one more knot at most, so a temperature
    leads to its segment without a search.
    """
    knots = long.where(F.col("respiration").isNotNull()).groupBy("fruit").agg(
        F.sort_array(F.collect_list(F.struct(F.col("temperature_c").alias("t"), F.col("respiration").alias("r")))).alias("knots"))
    t = F.col("knots.t")
    gaps = F.zip_with(F.slice(t, F.lit(2), F.size(t)), t, lambda upper, lower: upper - lower)
    knots = knots.withColumn("cell_c", F.coalesce(F.array_min(F.filter(gaps, lambda g: g > 0)), F.lit(1.0)))
    last = F.floor((F.element_at(t, -1) - t[0]) / F.col("cell_c")).cast("int")
    below = F.transform(F.sequence(F.lit(0), last), lambda k: F.size(F.filter(t, lambda x: x <= t[0] + k * F.col("cell_c"))) - 1)
    return q10_fit(long).join(knots.withColumn("cells", below), "fruit", "left")


def with_rate(df: DataFrame, t: str, name: str) -> DataFrame:
    """Add the respiration at temperature ``t`` from the columns of ``curves``, which ``df`` carries.

    On a knot: its value.  Between adjacent knots: geometric interpolation
    R1*(R2/R1)^((T-T1)/(T2-T1)).  Outside the knots: the Q10 model at T
    clipped to the valid range.  Each step is a column of its own, used
    again by name; one nested expression would repeat the search for the
    segment dozens of times and take Spark seconds to plan.
    """
    t, near, at, lower, upper = F.col(t), F.col("_near"), F.col("_at"), F.col("_lower"), F.col("_upper")
    knot = lambda k: F.get("knots", k)
    df = df.withColumn("_near", F.get("cells", F.floor((t - knot(F.lit(0))["t"]) / F.col("cell_c")).cast("int")))
    df = df.withColumn("_at", F.when(knot(near)["t"] > t, near - 1).when(knot(near + 1)["t"] <= t, near + 1).otherwise(near))
    df = df.withColumns({"_lower": knot(at), "_upper": knot(at + 1)})
    c = F.when(t < F.col("t_lo_c"), F.col("t_lo_c")).when(t > F.col("t_hi_c"), F.col("t_hi_c")).otherwise(t)
    q10 = F.col("r_ref") * F.pow(F.col("q10"), (c - F.col("t_ref_c")) / 10.0)
    between = lower["r"] * F.pow(upper["r"] / lower["r"], (t - lower["t"]) / (upper["t"] - lower["t"]))
    rate = (
        F.when(t.isNull() | F.col("knots").isNull() | (F.size("knots") == 0), F.lit(None).cast("double"))
        .when(lower.isNotNull() & (lower["t"] == t), lower["r"])
        .when(lower.isNotNull() & upper.isNotNull(), between)
        .otherwise(q10)
    )
    return df.withColumn(name, rate).drop("_near", "_at", "_lower", "_upper")
