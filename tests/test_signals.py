"""Time-series operators against hand-worked cases and brute-force loops over the raw tables."""

import datetime as dt

import numpy as np
import pandas as pd
from reefer.operators import weather

T0 = dt.datetime(2025, 1, 1)


def test_minute_grid_hand_case(spark):
    # Hourly NULL, 1, NULL, 3, NULL resampled at a 30-minute step.
    rows = [("P", T0 + dt.timedelta(hours=h), v) for h, v in enumerate([None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "plant_id string, datetime timestamp_ntz, x double")
    g = weather.minute_grid(df, ["x"], step_s=1800).orderBy("datetime").toPandas()
    assert g["x"].tolist()[:2] == [None, None] or np.isnan(g["x"].iloc[0])
    assert g["x"].tolist()[2:] == [1.0, 1.5, 2.0, 2.5, 3.0, 3.0, 3.0]


def _readings(root):
    t = pd.read_parquet(f"{root}/telemetry.parquet").drop_duplicates(["plant_id", "room_id", "datetime"])
    return t.sort_values(["plant_id", "room_id", "datetime"])
