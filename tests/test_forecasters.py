"""Forecasters: held-out accuracy of the fitted model and exact paths of the sampler."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import prices
from pricecast.operators import forecast


def test_fitted_model_beats_the_last_value_on_held_out_days(spark):
    # A made-up seasonal series with a trend: the last value alone cannot follow it.
    closes = [100.0 + 0.05 * t + 8.0 * math.sin(2 * math.pi * t / 30.0) for t in range(720)]
    df = prices(spark, closes)
    params = forecast.fit_forecaster(df)
    assert params.count() == 1
    path = forecast.apply_forecaster(forecast.holdout_context(df), params)
    actual = df.select("series_id", "date", F.col("close").alias("actual"))
    pairs = path.join(actual, ["series_id", "date"]).collect()
    assert len(pairs) == 30
    last_known = closes[-31]
    model_mae = sum(abs(r["value"] - r["actual"]) for r in pairs) / len(pairs)
    naive_mae = sum(abs(last_known - r["actual"]) for r in pairs) / len(pairs)
    assert model_mae < 0.5 * naive_mae


def test_bootstrap_paths_compound_the_observed_returns(spark):
    closes = [100.0 * 1.01 ** t for t in range(60)]
    paths = forecast.bootstrap_sampled_forecast(prices(spark, closes), horizon=5, samples=3).collect()
    assert len(paths) == 15
    for r in paths:
        assert r["value"] == pytest.approx(closes[-1] * 1.01 ** r["step"], rel=1e-9)
    again = forecast.bootstrap_sampled_forecast(prices(spark, closes).repartition(3), horizon=5, samples=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, paths))


def test_holdout_scores_match_the_paired_errors(spark):
    closes = [100.0 + 0.05 * t + 8.0 * math.sin(2 * math.pi * t / 30.0) for t in range(720)]
    df = prices(spark, closes)
    params = forecast.fit_forecaster(df)
    pairs = forecast.apply_forecaster(forecast.holdout_context(df), params).join(
        df.select("series_id", "date", F.col("close").alias("actual")), ["series_id", "date"]).collect()
    errors = [r["value"] - r["actual"] for r in pairs]
    got = forecast.holdout_scores(df, params).collect()[0]
    assert got["n"] == 30
    assert got["mae"] == pytest.approx(sum(abs(e) for e in errors) / 30, rel=1e-9)
    assert got["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errors) / 30), rel=1e-9)


def test_a_registered_model_forecasts_as_it_did_when_it_was_fitted(spark):
    """Fit, store the weights, register the version, and score with what is stored; a model with a missing weight is left out."""
    draw = np.random.default_rng(8)
    table = prices(spark, (100 + np.cumsum(draw.normal(size=500))).tolist(), "S1").unionByName(prices(spark, (9 + np.cumsum(draw.normal(size=500)) / 50).tolist(), "S2"))
    params = forecast.fit_forecaster(table).cache()
    registered = spark.createDataFrame([("S1", "v1", "models/1"), ("S2", "v2", "models/2")], "series_id string, version string, artifact_path string")
    stored = forecast.weight_rows(params, registered.select("series_id", "artifact_path"))
    context = forecast.forecast_context(table)

    def values(fitted):
        return {(r["series_id"], r["step"]): r["value"] for r in forecast.apply_forecaster(context, fitted).collect()}

    expected = values(params)
    assert len(expected) == 60
    assert values(forecast.registered_params(registered, stored)) == pytest.approx(expected)
    damaged = stored.withColumn("weights", F.when((F.col("artifact_path") == "models/2") & (F.col("step") == 7), F.slice("weights", 1, 89)).otherwise(F.col("weights")))
    assert {s for s, _ in values(forecast.registered_params(registered, damaged))} == {"S1"}
