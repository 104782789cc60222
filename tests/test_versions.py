"""Versioned tables, late corrections and known prices, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import FEED_SCHEMA, T0
from pyspark.sql import functions as F

from pricecast.operators import history

D = dt.date(2024, 3, 1)
CLEAN = "series_id STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def bar(series, day, close, seq, landed=None, volume=1.0):
    return series, str(day), 1.0, 2.0, None, close, None, volume, "made_up", seq, landed or T0 + dt.timedelta(hours=seq)


FEED = [
    bar("S", D, 5.0, 1), bar("S", D, 5.0, 1), bar("S", D, 5.0, 2), bar("S", D, 6.0, 3), bar("S", D, None, 5), bar("S", D, 6.0, 6), bar("S", D, 5.0, 7),
    bar("T", D, None, 4), bar("T", f"{D} 00:00:00", 2.0, 8, volume=float("nan")), bar("T", D, 3.0, 9, landed=T0 + dt.timedelta(hours=8)), bar("T", "n/a", 3.0, 10)]


def hour(n):
    return T0 + dt.timedelta(hours=n)


def test_known_prices_can_be_read_as_of_any_time(spark):
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    periods = history.known_periods(history.landed_values(feed)).cache()
    assert rows(periods.where("series_id = 'S'").select("known_from", "known_to", "close")) == sorted(
        [(hour(1), hour(3), 5.0), (hour(3), hour(5), 6.0), (hour(6), hour(7), 6.0), (hour(7), None, 5.0)], key=str)
    from pricecast.sources.bars import valid_bars

    for n in range(12):
        assert rows(history.prices_known_at(periods, F.lit(hour(n)))) == rows(valid_bars(feed.where(F.col("landed_at") <= F.lit(hour(n)))))
