"""Weather operators: payload parsing, revision merging, calendar fields,
soil temperature fill, the one-minute grid and 10-second ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefer.functions.columns import clip, hash_normal
from reefer.functions.sitekey import decode_site, encode_site
from reefer.sources import raw
from reefer.sources.schemas import WEATHER_MEASURES

# Payload field under "hourly" -> landed column.  Pressure arrives in hPa and lands in kPa.
PAYLOAD_FIELDS = [
    ("temperature_2m", "T2M"),
    ("relative_humidity_2m", "RH2M"),
    ("wind_speed_10m", "WS10M"),
    ("shortwave_radiation", "ALLSKY_SFC_SW_DWN"),
    ("dewpoint_2m", "T2MDEW"),
    ("surface_pressure", "PS"),
    ("soil_temperature_54cm", "TSOIL_54CM"),
]

HOURLY_SCHEMA = T.StructType([
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(f, T.ArrayType(T.DoubleType())) for f, _ in PAYLOAD_FIELDS]
    ))
])

# Soil temperature (deg C) filled in for a missing reading, by year; other years take the default.
SOIL_FILL_BY_YEAR = {2021: 27.803116438356163, 2022: 27.70745528136833}
SOIL_FILL_DEFAULT = 27.0
SOIL_FILL_SIGMA = 0.1


def payload_rows(payloads: DataFrame) -> DataFrame:
    """One row per request and position of ``hourly.time``, in the landed weather schema.

    Arrays shorter than ``time`` and JSON nulls give NULL; pressure is
    divided by 10 (hPa to kPa).  The site key comes from the request's
    coordinates, computed once per request.
    """
    parsed = payloads.select(
        "request_id", "fetched_at",
        encode_site("latitude", "longitude").alias("plant_id"),
        F.from_json("payload", HOURLY_SCHEMA).alias("p"),
    )
    exploded = parsed.select(
        "request_id", "fetched_at", "plant_id", "p",
        F.posexplode(F.col("p.hourly.time")).alias("i", "time"),
    )
    measures = []
    for field, name in PAYLOAD_FIELDS:
        v = F.get(F.col(f"p.hourly.{field}"), F.col("i"))
        v = F.nanvl(v, F.lit(None).cast("double"))
        measures.append((v / 10.0 if name == "PS" else v).alias(name))
    return exploded.select(
        "request_id", "fetched_at", "plant_id",
        F.to_timestamp_ntz(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("datetime"),
        *[m for m in measures],
    )


def latest_revision(rows: DataFrame) -> DataFrame:
    """Per plant and hour, the payload row of the latest fetch (ties: larger request id)."""
    order = F.struct("fetched_at", "request_id")
    rec = F.struct(*WEATHER_MEASURES, "fetched_at", "request_id")
    return (
        rows.where(F.col("datetime").isNotNull())
        .groupBy("plant_id", "datetime")
        .agg(F.max_by(rec, order).alias("r"))
        .select("plant_id", "datetime", *[F.col(f"r.{c}").alias(c) for c in [*WEATHER_MEASURES, "fetched_at", "request_id"]])
    )


def merge_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into weather rows on plant and hour; newest fetch wins.

    ``base`` carries ``fetched_at``/``request_id`` (NULL for rows from the
    old loader) and ``source``.  A revision replaces a row entirely, NULLs
    included, unless the row already holds a later fetch (or the same fetch
    with a larger request id), so applying the same revisions again changes
    nothing.
    """
    b = base.alias("b")
    r = revisions.alias("r")
    joined = b.join(r, ["plant_id", "datetime"], "full_outer")
    newer = F.col("r.fetched_at").isNotNull() & (
        F.col("b.fetched_at").isNull()
        | (F.col("r.fetched_at") > F.col("b.fetched_at"))
        | ((F.col("r.fetched_at") == F.col("b.fetched_at")) & (F.col("r.request_id") > F.col("b.request_id")))
    )
    take = F.col("b.plant_id").isNull() | newer
    out = [F.when(take, F.col(f"r.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in [*WEATHER_MEASURES, "fetched_at", "request_id"]]
    source = F.when(take, F.lit("payload")).otherwise(F.col("b.source")).alias("source")
    return joined.select("plant_id", "datetime", *out, source)


def as_weather_table(satellite: DataFrame) -> DataFrame:
    """Clean landed weather as the base of the upsert table."""
    return satellite.select(
        "plant_id", "datetime", *WEATHER_MEASURES,
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit("satellite").alias("source"),
    )


def calendar_features(weather: DataFrame) -> DataFrame:
    """Calendar fields of the local wall-clock time plus humidity as a fraction and pressure in Pa."""
    dt = F.col("datetime")
    return weather.select(
        "plant_id", "datetime",
        F.year(dt).alias("year"), F.month(dt).alias("month"), F.dayofmonth(dt).alias("day"),
        F.hour(dt).alias("hour"), F.minute(dt).alias("minute"), F.second(dt).alias("second"),
        F.dayofyear(dt).alias("day_of_year"),
        F.col("T2M").alias("temp_2m"), (F.col("RH2M") / 100.0).alias("rh_fraction"),
        F.col("WS10M").alias("wind_speed_10m"), F.col("ALLSKY_SFC_SW_DWN").alias("shortwave_radiation"),
        F.col("T2MDEW").alias("dew_point_2m"), (F.col("PS") * 1000.0).alias("pressure_pa"),
        F.col("TSOIL_54CM").alias("t_soil_54cm"),
    )


def fill_soil_temperature(weather: DataFrame, fills: dict[int, float] | None = None, default: float = SOIL_FILL_DEFAULT,
                          sigma: float = SOIL_FILL_SIGMA, seed: int = 0) -> DataFrame:
    """Missing soil temperature becomes the year's constant plus reproducible Gaussian noise.

    The noise is a hash-based normal of (seed, plant, hour), truncated at
    five standard deviations, so reruns and repartitioning give the same values.
    """
    fills = SOIL_FILL_BY_YEAR if fills is None else fills
    year = F.year("datetime")
    const = F.lit(default)
    for y, v in sorted(fills.items(), reverse=True):
        const = F.when(year == y, F.lit(v)).otherwise(const)
    z = hash_normal(seed, "plant_id", "datetime")
    z = clip(z, -5.0, 5.0)
    missing = F.col("TSOIL_54CM").isNull()
    return weather.select(
        "plant_id", "datetime",
        F.when(missing, const + F.lit(sigma) * z).otherwise(F.col("TSOIL_54CM")).alias("t_soil_54cm"),
        missing.alias("filled"),
    )


def minute_grid(weather: DataFrame, measures: list[str] | None = None, step_s: int = 60, by_time: bool = False) -> DataFrame:
    """Resample hourly rows to a regular grid per plant, linear in time per measure.

    Each hourly row expands into the grid steps up to the next row of its
    plant, so the grid is built segment by segment instead of with a
    window over minutes.  Per measure, the previous non-NULL observation at
    or before the row and the next one after it come from windows over the
    hourly rows; steps between two observations interpolate, steps after
    the last hold it, steps before the first stay NULL.  The interpolation
    terms are computed once per segment, so each output row costs one
    multiply-add per measure.

    ``by_time`` deals the hourly rows out by ranges of time before they
    expand.  A table written by month then needs no shuffle of the grid,
    which has 60 times their number or more.
    """
    measures = measures or WEATHER_MEASURES
    by_plant = Window.partitionBy("plant_id").orderBy("datetime")
    upto = by_plant.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("plant_id").orderBy(F.col("datetime").desc()).rowsBetween(Window.unboundedPreceding, -1)
    anchors = {}
    for m in measures:
        obs = F.when(F.col(m).isNotNull(), F.struct(F.col("datetime").alias("t"), F.col(m).alias("v")))
        anchors[f"{m}__p"] = F.last(obs, ignorenulls=True).over(upto)
        anchors[f"{m}__n"] = F.last(obs, ignorenulls=True).over(after)
    seg = weather.select("plant_id", "datetime", *measures).withColumns(anchors).withColumn(
        "next_dt", F.lead("datetime").over(by_plant))
    terms = {}
    for m in measures:
        p, n = F.col(f"{m}__p"), F.col(f"{m}__n")
        terms[f"{m}__pv"] = p["v"]
        terms[f"{m}__dv"] = F.when(p.isNotNull(), n["v"] - p["v"])
        terms[f"{m}__b"] = F.timestamp_diff("SECOND", p["t"], F.col("datetime")).cast("double")
        terms[f"{m}__s"] = F.timestamp_diff("SECOND", p["t"], n["t"]).cast("double")
    steps = F.coalesce(F.timestamp_diff("SECOND", F.col("datetime"), F.col("next_dt")) / step_s, F.lit(1)).cast("int")
    seg = seg.select("plant_id", "datetime", steps.alias("steps"), *[e.alias(k) for k, e in terms.items()])
    # Each hourly segment expands many-fold; spread the segments over the shuffle partitions first
    # (adaptive execution would otherwise size the expansion by its small input).
    spark = weather.sparkSession
    if by_time:
        rows = seg.agg(F.sum(F.greatest("steps", F.lit(1)))).first()[0] or 0
        seg = seg.repartitionByRange(max(spark.sparkContext.defaultParallelism, -(-rows // raw.TASK_ROWS)), "datetime", "plant_id")
    else:
        seg = seg.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "plant_id", "datetime")
    grid = seg.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.col("steps") - 1, F.lit(0)))).alias("k"))
    elapsed = F.col("k").cast("double") * float(step_s)
    out = []
    for m in measures:
        pv, dv = F.col(f"{m}__pv"), F.col(f"{m}__dv")
        val = F.when(dv.isNull(), pv).otherwise(pv + dv * (F.col(f"{m}__b") + elapsed) / F.col(f"{m}__s"))
        out.append(val.alias(m))
    minute = F.timestamp_add("SECOND", F.col("k") * step_s, F.col("datetime"))
    return grid.select("plant_id", minute.alias("datetime"), *out)


def expand_ticks(grid: DataFrame, step_s: int = 10, span_s: int = 60, measures: list[str] | None = None) -> DataFrame:
    """Each grid row repeated at offsets 0, step, ... below ``span_s``, holding its values."""
    measures = measures or WEATHER_MEASURES
    off = F.explode(F.sequence(F.lit(0), F.lit(span_s - 1), F.lit(step_s))).alias("offset")
    return grid.select("*", off).select(
        "plant_id",
        F.timestamp_add("SECOND", F.col("offset"), F.col("datetime")).alias("datetime"),
        F.col("datetime").alias("minute_start"),
        *measures,
    )


# The weather service has no hours before this day; its forecast endpoint reaches this many days back.
FIRST_OFFERED = "2021-03-23"
FORECAST_DAYS = 60


def fetch_plan(readings: DataFrame, weather_hours: DataFrame, today: str) -> DataFrame:
    """The weather requests still to make: runs of days with ``readings`` but fewer than 24 hours of weather.

    Both inputs have ``plant_id`` and ``datetime``.  Each run has one
    endpoint; plants whose key holds no coordinates are left out.
    """
    day = F.to_date("datetime").alias("day")
    needed = readings.select("plant_id", day).distinct().where(F.col("day") >= FIRST_OFFERED)
    present = weather_hours.select("plant_id", day, F.hour("datetime").alias("hour")).distinct().groupBy("plant_id", "day").agg(
        F.count("hour").alias("hours"))
    missing = needed.join(present, ["plant_id", "day"], "left").select(
        "plant_id", "day", (24 - F.coalesce("hours", F.lit(0))).alias("missing"),
        F.when(F.date_diff(F.lit(today).cast("date"), "day") <= FORECAST_DAYS, "forecast").otherwise("historical").alias("endpoint")).where("missing > 0")
    # Days of one run have the same distance to their place in the order.
    place = F.row_number().over(Window.partitionBy("plant_id", "endpoint").orderBy("day"))
    runs = missing.withColumn("run", F.date_sub("day", place)).groupBy("plant_id", "endpoint", "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.sum("missing").alias("missing_hours"))
    latitude, longitude = decode_site("plant_id")
    return runs.select("plant_id", latitude.alias("latitude"), longitude.alias("longitude"), "endpoint", "start_date",
                       "end_date", "missing_hours").where("latitude is not null")
