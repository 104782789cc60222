"""Report downloads and saved forecasters over small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from frames import PREDICTION_SCHEMA, T0, prices
from pricecast.operators import report
from pricecast.plans import forecast

ORIGIN = dt.date(2024, 1, 1)
REQUESTS = ("request_id BIGINT, series_id STRING, preset STRING, years INT, months INT, days INT, weight_grams DOUBLE, "
            "requested_at TIMESTAMP")
RATES = "fetch_id BIGINT, fetched_at TIMESTAMP, currency STRING, rate DOUBLE"


def _day(n):
    return ORIGIN + dt.timedelta(days=n)


def test_prices_of_each_request_keep_stored_dates_and_extend_alike(spark):
    later = dt.datetime(2024, 1, 2)
    requests = spark.createDataFrame([
        (1, "S", "custom", None, None, 6, None, later), (2, "S", "custom", None, None, 5, 16.0, later),
        (3, "S", "1d", None, None, None, 8.0, later), (4, "NOPATH", "7d", None, None, None, 8.0, later),
        (5, "NULLS", "30d", None, None, None, 8.0, later), (6, "UNKNOWN", "30d", None, None, None, 8.0, later),
    ], REQUESTS)
    path = [("S", "30d", 1, 31.1035), ("S", "30d", 2, None), ("S", "30d", 3, 62.207), ("S", "1d", 1, 311.035), ("NULLS", "30d", 1, None)]
    stored = spark.createDataFrame(
        [(i, s, _day(n), h, ORIGIN, v, v, v, "v", T0) for i, (s, h, n, v) in enumerate(path)], PREDICTION_SCHEMA)
    closes = prices(spark, [31.1035] * 3, "NOPATH").unionByName(prices(spark, [30.0 + n % 3 for n in range(40)], "S"))
    rates = spark.createDataFrame([(1, T0, "INR", 80.0)], RATES)
    got = {(r["request_id"], r["date"]): r for r in report.request_prices(requests, stored, closes, rates).collect()}
    known = {k: round(r["known_price"], 6) for k, r in got.items() if r["known_price"] is not None}
    first_close = dt.date(2020, 1, 3)
    assert known == {
        (1, _day(1)): 640.0, (1, _day(3)): 1280.0, (2, _day(1)): 1280.0, (2, _day(3)): 2560.0, (3, _day(1)): 6400.0,
        **{(4, first_close + dt.timedelta(days=n)): 640.0 for n in range(1, 8)}}
    extended = {k for k in got if k not in known}
    assert extended == {(1, _day(4)), (1, _day(5)), (1, _day(6)), (2, _day(4)), (2, _day(5))}
    for n in (4, 5):
        assert 0 < got[1, _day(n)]["forecast_price"] == pytest.approx(got[2, _day(n)]["forecast_price"] / 2)


def test_saved_models_forecast_newer_prices_without_refitting(spark, scratch):
    old = prices(spark, [100.0 + n % 7 for n in range(400)], "S")
    models = os.path.join(scratch, "models")
    forecast.save_forecasters(old, models, "v7")
    newer = prices(spark, [50.0] * 310 + [100.0 + n % 7 for n in range(310, 401)], "S").unionByName(prices(spark, [1.0], "NEW"))
    got = forecast.forecast_with_saved(spark, newer, models, os.path.join(scratch, "a")).orderBy("step").collect()
    # Only the last 90 closes count, so other old prices give the same forecast.
    same = prices(spark, [100.0 + n % 7 for n in range(401)], "S")
    again = forecast.forecast_with_saved(spark, same, models, os.path.join(scratch, "b")).orderBy("step").collect()
    assert got == again and len(got) == 30
    assert {(r["version"], r["series_id"]) for r in got} == {("v7", "S")}
    assert [r["value"] for r in got] == pytest.approx([100.0 + n % 7 for n in range(401, 431)], abs=0.5)
    left_out = spark.read.parquet(os.path.join(scratch, "a", "without_model")).collect()
    assert [r["series_id"] for r in left_out] == ["NEW"]

    empty = os.path.join(scratch, "empty")
    spark.read.parquet(models).limit(0).write.parquet(empty)
    with pytest.raises(LookupError):
        forecast.forecast_with_saved(spark, newer, empty, os.path.join(scratch, "c"))
