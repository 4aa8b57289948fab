"""Column formulas and lookups against hand-worked values."""

import base64
import struct

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reefer.functions import physics
from reefer.functions.sitekey import decode_site, encode_site
from reefer.jobs import enrich, weather as wjobs
from reefer.operators import curves


def test_saturation_pressure(spark):
    r = spark.range(1).select(physics.p_sat(F.lit(0.0)).alias("a"), physics.p_sat(F.lit(20.0)).alias("b")).first()
    assert abs(r.a - 610.78) < 1e-9 and abs(r.b - 2338.204706) < 1e-6


def test_expected_cop(spark):
    r = spark.range(1).select(physics.expected_cop(F.lit(0.0), F.lit(20.0)).alias("cop")).first()
    assert abs(r.cop - 3.6458125) < 1e-7
    assert abs(22000.0 / (1000.0 * r.cop) - 6.034320) < 1e-6


def test_site_key_round_trip(spark):
    df = spark.createDataFrame([(-8.5771, -78.5661)], "lat double, lon double")
    k = df.select(encode_site("lat", "lon").alias("k")).first().k
    assert k == "wCEneaa1Cw_AU6Q6-36RAA"
    lat, lon = decode_site(F.lit(k))
    r = spark.range(1).select(lat.alias("a"), lon.alias("b")).first()
    assert (r.a, r.b) == (-8.5771, -78.5661)
    bad = spark.range(1).select(decode_site(F.lit("abc"))[0].alias("a")).first()
    assert bad.a is None


def test_keys_of_plants_decode_and_encode(spark, small):
    d = enrich.site_key_decode(spark, small).toPandas().dropna()
    for k, a, b in zip(d.plant_id, d.latitude, d.longitude):
        assert base64.urlsafe_b64encode(struct.pack(">dd", a, b)).decode().rstrip("=") == k


def test_constant_x_gives_zero_fit(spark):
    pts = spark.createDataFrame([("g", 1.0, 2.0), ("g", 1.0, 3.0)], "g string, x double, y double")
    r = curves.grouped_ols(pts, ["g"], "x", "y").first()
    assert (r.slope, r.intercept) == (0.0, 0.0)


def _wide(spark):
    return spark.createDataFrame(pd.DataFrame({
        "fruit": ["blueberry", "avocado"], "r_0c": [6.0, None], "r_5c": [11.0, 35.0], "r_10c": [29.0, 105.0],
        "r_15c": [48.0, None], "r_20c": [70.0, 190.0], "r_25c": [101.0, None]}))


def test_q10_fit_hand_cases(spark):
    fit = curves.q10_fit(curves.respiration_long(_wide(spark))).toPandas().set_index("fruit")
    assert np.allclose(fit.loc["blueberry", ["t_ref_c", "t_lo_c", "t_hi_c", "q10", "r_ref"]].astype(float),
                       [10.0, -2.5, 27.5, 3.166779, 22.060364], atol=1e-6)
    assert np.allclose(fit.loc["avocado", ["t_ref_c", "t_lo_c", "t_hi_c", "q10", "r_ref"]].astype(float),
                       [10.0, 1.25, 23.75, 2.861641, 74.456242], atol=1e-6)


def test_curve_lookup_hand_cases(spark):
    cv = curves.curves(curves.respiration_long(_wide(spark)))
    pts = spark.createDataFrame([("blueberry", t) for t in [5.0, 2.5, -1.0, -10.0]], "fruit string, T double")
    got = curves.with_rate(pts.join(cv, "fruit"), "T", "r").select("T", "r").orderBy(F.desc("T")).toPandas()
    assert np.allclose(got["r"], [11.0, 8.124038, 6.207735, 5.222044], atol=1e-6)


def test_soil_fill_distribution(spark, data_root):
    s = wjobs.soil_temperature_fill(spark, f"{data_root}/sf0.01").toPandas()
    f = s[s.filled]
    dev = f["t_soil_54cm"] - 27.0
    assert (dev.abs() <= 0.5).all()
    assert abs(dev.mean()) <= 0.03 and 0.08 <= dev.std() <= 0.12


def test_respiration_long_rejects_unknown_fruit(spark, small):
    from reefer.jobs import curves as cjobs
    import pytest
    with pytest.raises(ValueError):
        cjobs.respiration_long(spark, small, "no such fruit")


def test_seasonal_trend_option(spark, small):
    from reefer.operators import lookups
    from reefer.sources.raw import load
    mv, prod = load(spark, small, "movements"), load(spark, small, "products")
    a = lookups.seasonal_expectation(mv, prod).toPandas()
    b = lookups.seasonal_expectation(mv, prod, trend=True).toPandas()
    p = prod.toPandas().set_index("fruit_type")
    row = b.dropna(subset=["expected_arrivals"]).iloc[0]
    rate = p.loc[row.fruit_type, "arrival_rate_by_hour"][row.hour]
    month_w = p.loc[row.fruit_type, "monthly_weight"][row.date.month - 1]
    expect = rate * month_w * max(1 + 0.08 * (row.date.year - 2023), 0.1)
    assert abs(row.expected_arrivals - expect) < 1e-9
    assert len(a) == len(b)
