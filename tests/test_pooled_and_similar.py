"""Runs of closes, similar windows and the pooled forecaster against direct computations on made-up prices."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from frames import prices
from pyspark.sql import functions as F

from pricecast.operators import pooled
from pricecast.operators.runs import close_runs, run_windows
from pricecast.operators.similar import forecast_from_matches, similar_windows

CLOSES = "series_id STRING, date DATE, close DOUBLE"
D = dt.date(2020, 1, 1)


def series(name, closes):
    return [(name, D + dt.timedelta(days=n), float(c)) for n, c in enumerate(closes)]


@pytest.mark.parametrize("rows", [4, 7, 1000])
def test_runs_hold_every_window_once(spark, rows):
    long = {f"S{n}": np.arange(n) + n * 1000.0 for n in (1, 4, 5, 6, 8, 9, 50)}
    closes = spark.createDataFrame([r for name, c in long.items() for r in series(name, c)], CLOSES)
    found = {name: [] for name in long}
    for run in close_runs(closes, 3, 2, rows=rows).collect():
        _, windows = run_windows(np.array(run["closes"]), run["start"], run["ends"], 3, 2)
        found[run["series_id"]] += windows.tolist()
    assert {k: sorted(v) for k, v in found.items()} == {k: [c[n:n + 5].tolist() for n in range(len(c) - 4)] for k, c in long.items()}


def test_the_scale_of_a_series_does_not_matter(spark):
    draw = np.random.default_rng(4)
    walks = {f"S{n}": np.exp(np.cumsum(draw.normal(0, 0.02, 300 + 40 * n))) for n in range(4)}
    walks["FLAT"] = np.ones(200)
    walks["ZERO"] = np.r_[np.ones(50), np.zeros(40)]
    walks["SHORT"] = np.ones(29)

    def found(scale):
        rows = [r for name, c in walks.items() for r in series(name, c * (scale if name == "S1" else 1))]
        return sorted(tuple(r) for r in similar_windows(spark.createDataFrame(rows, CLOSES)).collect())

    once = found(1)
    assert {r[0] for r in once} == {"S0", "S1", "S2", "S3", "FLAT"}
    assert found(2) == once
    flat = [r for r in once if r[0] == "FLAT"]
    assert flat[0][1:5] == (1, "FLAT", D + dt.timedelta(days=29), 0.0) and flat[0][5] == 0.0


def test_a_repeated_course_is_found_and_continued(spark):
    course = np.r_[np.linspace(10, 14, 30), np.linspace(14, 7, 30)]
    closes = spark.createDataFrame(series("OLD", np.r_[np.full(40, 9.0), course, np.full(5, 3.0)]) + series("NEW", np.r_[np.full(100, 1.0), course[:30] * 3]), CLOSES)
    matched = similar_windows(closes).where("series_id = 'NEW' AND rank = 1")
    first = matched.first()
    assert first["match_series_id"] == "OLD" and first["match_end"] == D + dt.timedelta(days=69) and first["distance"] < 1e-12
    path = {r["step"]: r["value"] for r in forecast_from_matches(closes, matched).collect()}
    assert sorted(path) == list(range(1, 31)) and path[30] == pytest.approx(21) and path[1] == pytest.approx(42)


def test_the_sums_give_the_fit_of_all_examples_at_once(spark):
    draw = np.random.default_rng(5)
    walks = [100 + np.cumsum(draw.normal(size=n)) for n in (700, 160, 100)]
    dense = spark.createDataFrame([r for n, c in enumerate(walks) for r in series(f"S{n}", c)], CLOSES)
    model = pooled.fit_pooled(dense, pooled.ridge(1e-9)).orderBy("step").collect()
    whole = np.concatenate([np.lib.stride_tricks.sliding_window_view(c[:-30], 120) for c in walks if len(c) >= 150])
    inputs, unit = pooled.scaled_inputs(whole[:, :90])
    fitted = np.linalg.lstsq(np.c_[np.ones(len(whole)), inputs], (whole[:, 90:] - whole[:, 89:90]) / unit[:, None], rcond=None)[0]
    assert np.allclose(inputs @ np.array([r["weights"] for r in model]).T + [r["intercept"] for r in model], np.c_[np.ones(len(whole)), inputs] @ fitted, atol=1e-5)


def test_short_series_get_forecasts_and_later_closes_do_not_change_them(spark):
    draw = np.random.default_rng(6)
    walk = 50 + np.cumsum(draw.normal(size=400))
    short = 5 + np.cumsum(draw.normal(size=120)) / 100

    def forecasts(long, late):
        table = prices(spark, long, "LONG").unionByName(prices(spark, np.r_[short[:90], late].tolist(), "SHORT")).unionByName(prices(spark, [1.0] * 89, "NONE"))
        dense = pooled.dense_closes(table)
        found = pooled.pooled_forecast(table, pooled.fit_pooled(dense), dense).toPandas()
        return found[found.origin_date == found.groupby("series_id").origin_date.transform("min")].sort_values(["series_id", "step"])

    once, changed = forecasts(walk.tolist(), short[90:]), forecasts(np.r_[walk[:-30], np.full(30, 999.0)].tolist(), short[90:] * 9)
    assert once.groupby("series_id").size().to_dict() == {"LONG": 30, "SHORT": 30}
    assert np.allclose(once["value"], changed["value"]) and not np.allclose(once["actual"], changed["actual"])


def test_any_trainer_can_be_used(spark):
    dense = spark.createDataFrame(series("S", range(1, 200)), CLOSES)
    model = pooled.fit_pooled(dense, lambda sums, inputs: np.full((1 + inputs, len(sums) - 1 - inputs), 0.5))
    assert model.where((F.col("intercept") == 0.5) & F.forall("weights", lambda w: w == 0.5)).count() == 30
