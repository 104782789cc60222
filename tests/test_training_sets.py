"""Training sets: fill, ratio split and scaling fitted on training rows only."""

from __future__ import annotations

import datetime as dt

import pytest

from pricecast.operators import prepare

SCHEMA = "series_id STRING, date DATE, close DOUBLE, x DOUBLE"


def _features(spark, series, closes, xs):
    start = dt.date(2021, 3, 1)
    rows = [(series, start + dt.timedelta(days=i), c, x) for i, (c, x) in enumerate(zip(closes, xs))]
    return spark.createDataFrame(rows, SCHEMA)


def test_scaler_is_fitted_on_training_rows_only(spark):
    closes = [float(i) for i in range(20)]          # 14 train, 3 validation, 3 test
    xs = [None, None, 5.0] + [None] * 10 + [7.0] + [100.0] * 6
    rows, params = prepare.training_sets(_features(spark, "A", closes, xs), ("close", "x"))
    got = {r["date"]: r for r in rows.collect()}
    p = {r["feature"]: (r["lo"], r["hi"]) for r in params.collect()}
    # Training rows are the first 14: close 0..13, x filled to 5 (leading gap backward, then forward) and 7.
    assert p == {"close": (0.0, 13.0), "x": (5.0, 7.0)}
    splits = [got[d]["split"] for d in sorted(got)]
    assert splits == ["train"] * 14 + ["validation"] * 3 + ["test"] * 3
    last = got[max(got)]
    assert last["target"] == 19.0
    assert last["close"] == pytest.approx(19.0 / 13.0)      # validation and test rows are not clipped
    assert last["x"] == pytest.approx((100.0 - 5.0) / 2.0)
    first = got[min(got)]
    assert first["x"] == 0.0                                # backward-filled from the first known value


def test_constant_feature_and_series_independence(spark):
    a = _features(spark, "A", [3.0] * 10, [1.0] * 10)
    b = _features(spark, "B", [float(i) for i in range(10)], [2.0 * i for i in range(10)])
    rows, params = prepare.training_sets(a.unionByName(b), ("close", "x"))
    p = {(r["series_id"], r["feature"]): (r["lo"], r["hi"]) for r in params.collect()}
    assert p[("A", "close")] == (3.0, 3.0) and p[("B", "close")] == (0.0, 6.0)
    a_rows = rows.where("series_id = 'A'").collect()
    assert {r["close"] for r in a_rows} == {0.0}            # zero range divides by 1
    assert rows.count() == 20


def test_scaler_parameters_are_stored_per_series_and_version(spark, sf001, scratch):
    import os

    from pricecast.plans import prepare as plans

    out = os.path.join(scratch, "scaler")
    scaled = plans.minmax_scale(spark, sf001, params_out=out, version="20270104_030000")
    params = spark.read.parquet(out)
    assert params.columns == ["series_id", "version", "lo", "hi"]
    got = {(r["series_id"], r["version"]): (r["lo"], r["hi"]) for r in params.collect()}
    want = {(r["series_id"], "20270104_030000"): (r["lo"], r["hi"])
            for r in scaled.select("series_id", "lo", "hi").distinct().collect()}
    assert got == want
