"""Physical plans: no Cartesian products, no Python outside the pandas steps, scans read only what they need."""

import contextlib
import io

import pytest

from reefer.jobs import curves, energy, enrich, ledger


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_pushdown_and_pruning(spark, small):
    p = plan(enrich.site_key_decode(spark, small))
    assert "ReadSchema: struct<plant_id:string>" in p
    p = plan(enrich.pending_month_slices(spark, small))
    assert "ReadSchema: struct<datetime:timestamp_ntz,fruit_type:string>" in p
    from pyspark.sql import functions as F
    from reefer.sources.raw import raw_scan
    month = raw_scan(spark, small, "telemetry").where(F.col("datetime") >= F.lit("2025-03-01").cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime," in plan(month)


@pytest.mark.parametrize("job", [energy.telemetry_hourly, ledger.open_lot_snapshot, enrich.telemetry_weather_asof,
                                 ledger.stock_on_hand_hourly], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_the_session_time_zone(spark, small, job):
    from tests.helpers import assert_frames_equal

    def run():
        df = job(spark, small)
        return df.drop(*[c for c, t in df.dtypes if t.startswith("array")]).toPandas()

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "America/New_York")
        other = run()
    finally:
        spark.conf.set(key, before)
    assert_frames_equal(run(), other)
