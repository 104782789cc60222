"""Consecutive daily runs over small made-up tables: prices, forecasts and ledger carry over from day to day."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from frames import (FEED_SCHEMA, MEMBER_SCHEMA, PREDICTION_SCHEMA, PRICE_SCHEMA, T0, constant_members, member_rows)
from pricecast.operators import ingest
from pricecast.plans import store

MON, TUE = dt.date(2026, 12, 28), dt.date(2026, 12, 29)


def _delivery(series, date, close, seq, landed):
    return (series, date.isoformat(), close, close, close, close, None, 5.0, "x", seq, landed)


@pytest.fixture()
def root(spark, scratch):
    at = dt.datetime
    feed = [
        _delivery("A", MON, 11.0, 1, at(2026, 12, 28, 22)),
        _delivery("A", TUE, 12.0, 2, at(2026, 12, 29, 22)),
        _delivery("A", MON, 99.0, 3, at(2026, 12, 29, 23)),  # a correction of a stored date is not loaded
        _delivery("B", MON, 21.0, 4, at(2026, 12, 29, 1)),  # landed a day late
    ]
    members = constant_members(spark, "A", dt.date(2026, 12, 27), 100.0, 200.0).collect()
    members += constant_members(spark, "A", TUE, 110.0, 210.0).collect()
    members += member_rows("B", MON, "trained", [1.0] * 30)  # no pretrained member: rejected
    tables = {
        "bar_feed": (feed, FEED_SCHEMA),
        "price_store": ([("A", dt.date(2026, 12, 27), 10.0, 10.0, 10.0, 10.0, 5, T0)], PRICE_SCHEMA),
        "member_forecasts": (members, MEMBER_SCHEMA),
        "stored_predictions": ([(1, "B", MON, "1d", dt.date(2026, 12, 27), 1.0, 1.0, 1.0, "v0", T0)], PREDICTION_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def _files(folder):
    return {os.path.join(at, n) for at, _, names in os.walk(folder) for n in names}


def test_gap_repair_loads_only_missing_days_and_repeats_to_nothing(spark, scratch):
    def day(n):
        return dt.date(2026, 1, n)

    stored = spark.createDataFrame(
        [("A", day(n), 1.0, 1.0, 1.0, 1.0, 1, T0) for n in (1, 10, 11, 30)], PRICE_SCHEMA)
    feed = spark.createDataFrame([_delivery("A", day(n), 2.0, n, T0) for n in (1, 4, 7, 11, 20)], FEED_SCHEMA)
    out = os.path.join(scratch, "repair")
    report = store.repair_gaps(spark, stored, feed, out).orderBy("gap_start").collect()
    assert [tuple(r) for r in report] == [("A", day(1), day(10), 9, 2, False), ("A", day(11), day(30), 19, 1, True)]
    repaired = spark.read.parquet(f"{out}/prices")
    assert {r["date"].day: r["close"] for r in repaired.collect()} == {1: 1, 4: 2, 7: 2, 10: 1, 11: 1, 20: 2, 30: 1}
    again = store.repair_gaps(spark, repaired, feed, f"{out}-again").orderBy("gap_start").collect()
    assert [(r["gap_start"], r["bars_loaded"], r["still_open"]) for r in again] == [(day(11), 0, True), (day(20), 0, True)]
    assert ingest.find_gaps(repaired).count() == 2
