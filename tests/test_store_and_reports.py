"""Ingest merges, ranges, metrics, registry and report cases on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from frames import PREDICTION_SCHEMA, prices
from pricecast.operators import explore, forecast, ingest, ledger, prepare, registry, report
from pricecast.sources import bars

D = dt.date


def test_keep_existing_never_writes_null(spark):
    stored = spark.createDataFrame([("S", D(2024, 1, 2), 10.0, None, None, 11.0, 5)],
                                   "series_id STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT")
    incoming = spark.createDataFrame([("S", D(2024, 1, 2), None, None, None, 12.0, None)], stored.schema)
    row = ingest.upsert_keep_existing(stored, incoming).collect()[0]
    assert (row["open"], row["close"], row["volume"]) == (10.0, 12.0, 5)


def test_backfill_range_bounds(spark):
    series = spark.createDataFrame([("S",)], "series_id STRING")
    stored = spark.createDataFrame([("S", D(2023, 2, 14))], "series_id STRING, date DATE")
    got = ingest.backfill_ranges(series, stored, 6, as_of=D(2024, 3, 10)).orderBy("chunk").collect()
    assert [(r["range_start"], r["range_end"]) for r in got] == [
        (D(2023, 2, 15), D(2023, 8, 1)), (D(2023, 8, 1), D(2024, 2, 1)), (D(2024, 2, 1), D(2024, 3, 11))]


def test_one_gap(spark):
    bars_ = spark.createDataFrame([("S", D(2024, 1, 1)), ("S", D(2024, 1, 5)), ("S", D(2024, 1, 10))],
                                  "series_id STRING, date DATE")
    got = ingest.find_gaps(bars_).collect()
    assert [(r["gap_start"], r["gap_end"], r["days"]) for r in got] == [(D(2024, 1, 5), D(2024, 1, 10), 5)]


def test_model_series_fails_without_usable_closes(spark):
    feed = spark.createDataFrame([("S", f"2024-01-{i + 1:02d}", None, None, None, None, None, None, "a", i, None)
                                  for i in range(10)],
                                 "series_id STRING, price_date STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
                                 "close DOUBLE, adj_close DOUBLE, volume DOUBLE, source STRING, ingest_seq BIGINT, "
                                 "landed_at TIMESTAMP")
    with pytest.raises(bars.EmptyResultError):
        bars.model_series(feed)
    with pytest.raises(bars.EmptyResultError):
        bars.model_series(feed.limit(0))


def test_trading_date_ignores_zone_and_junk(spark):
    feed = spark.createDataFrame(
        [("S", "2024-01-02T00:00:00+05:30", 1.0, 1, 1.0), ("S", " 2024-01-03 00:00:00", float("nan"), 2, 2.0),
         ("S", "2023-02-30", 1.0, 3, 3.0), ("S", "#VALUE!", 1.0, 4, 4.0), ("S", None, 1.0, 5, 5.0)],
        "series_id STRING, price_date STRING, close DOUBLE, ingest_seq BIGINT, volume DOUBLE")
    feed = feed.select("series_id", "price_date", *[F.lit(None).cast("double").alias(c) for c in ("open", "high", "low")],
                       "close", F.lit(None).cast("double").alias("adj_close"), "volume", F.lit("a").alias("source"),
                       "ingest_seq", F.lit(None).cast("timestamp").alias("landed_at"))
    got = {r["date"]: r["close"] for r in bars.normalize_bars(feed).collect()}
    assert got == {D(2024, 1, 2): 1.0, D(2024, 1, 3): None}


def test_drift_forecast(spark):
    closes = [1800 + 10 * i + 5 * ((7 * i) % 13) for i in range(400)]
    out = {r["step"]: r["value"] for r in forecast.drift_forecast(prices(spark, [float(c) for c in closes])).collect()}
    assert (out[1], out[7], out[30]) == pytest.approx((5856, 5922, 6175))


def test_splits(spark):
    ratio = prepare.split_by_ratio(prices(spark, [1.0] * 90)).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in ratio} == {"train": 62, "validation": 13, "test": 15}
    tail = prepare.split_by_tail(prices(spark, [1.0] * 350)).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in tail} == {"train": 120, "validation": 200, "test": 30}
    assert prepare.training_windows(prices(spark, [float(i) for i in range(350)])).count() == 1


def test_training_windows_never_see_test_rows(spark):
    base = [float(i % 17) for i in range(400)]
    changed = base[:-30] + [999.0] * 30
    a = forecast.fit_forecaster(prices(spark, base)).collect()[0]
    b = forecast.fit_forecaster(prices(spark, changed)).collect()[0]
    assert a["coef"] == b["coef"] and a["intercept"] == b["intercept"]


def test_promotion_requires_strictly_lower_mae(spark):
    reg = spark.createDataFrame(
        [(1, "S", "trained", "v1", 5.0, True, dt.datetime(2024, 1, 1)),
         (2, "S", "trained", "v2", 5.0, False, dt.datetime(2024, 2, 1)),
         (3, "T", "trained", "v1", None, True, dt.datetime(2024, 1, 1)),
         (4, "T", "trained", "v2", 4.0, False, dt.datetime(2024, 2, 1))],
        "registry_id BIGINT, series_id STRING, model_name STRING, version STRING, mae DOUBLE, is_active BOOLEAN, "
        "registered_at TIMESTAMP").withColumn("rmse", F.lit(None).cast("double")).withColumn(
        "mape", F.lit(None).cast("double")).withColumn("artifact_path", F.lit("p"))
    got = {r["series_id"]: r["promote"] for r in registry.promotion_decision(reg).collect()}
    assert got == {"S": False, "T": True}
    batch = registry.promotion_decision(reg).where("promote")
    after = registry.register_model(reg, batch).where("series_id = 'T' AND is_active").collect()
    assert len(after) == 1 and after[0]["version"] == "20240201_000000"


def test_redaction(spark):
    # Invented connection string and token, made up for this test.
    secrets = spark.createDataFrame(
        [(1, "postgresql://u:pw9@host/db", "dsn"), (2, "pw9", "password"), (3, "", "unset")],
        "term_id INT, secret STRING, kind STRING")
    runs = spark.createDataFrame([("r1", "[save] could not reach postgresql://u:pw9@host/db and pw9 " + "x" * 3000)],
                                 "run_id STRING, error STRING")
    r = ledger.redact_errors(runs, secrets).collect()[0]
    assert "pw9" not in r["error_stored"] and "***" in r["error_stored"]
    assert len(r["error_stored"]) == 2000 and len(r["error_display"]) == 200


def test_fx_rate_and_fallback(spark):
    fx = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 200, '{"rates": {"INR": 82.5}}'),
                                (2, dt.datetime(2024, 1, 2), 503, "upstream timeout")],
                               "fetch_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING")
    from pricecast.sources.payloads import read_fx_rates
    req = spark.createDataFrame([(1, dt.datetime(2024, 1, 3)), (2, dt.datetime(2023, 12, 31))],
                                "request_id BIGINT, requested_at TIMESTAMP")
    got = {r["request_id"]: (r["usd_inr_rate"], r["is_fallback"])
           for r in report.fx_with_fallback(req, read_fx_rates(fx)).collect()}
    assert got == {1: (82.5, False), 2: (83.0, True)}


def test_conversion_and_horizons(spark):
    v = spark.range(1).select(report.usd_per_ounce_to_local(F.lit(3110.35), F.lit(83.0), F.lit(8.0)).alias("v"))
    assert v.collect()[0]["v"] == pytest.approx(66400)
    req = spark.createDataFrame([(1, "custom", 0, 0, 0), (2, "custom", 1, 2, 3), (3, "custom", 5, 11, 30),
                                 (4, "5y", None, None, None)],
                                "request_id BIGINT, preset STRING, years INT, months INT, days INT")
    got = {r["request_id"]: (r["horizon"], r["days"]) for r in report.resolve_horizon(req).collect()}
    assert got == {1: ("30d", 1), 2: ("30d", 428), 3: ("30d", 1825), 4: ("5y", 1825)}


def test_extend_forecast_without_history(spark):
    stored = spark.createDataFrame(
        [(1, "S", D(2024, 1, 2), "30d", D(2024, 1, 1), None, None, 100.0, "v", None),
         (2, "S", D(2024, 1, 3), "30d", D(2024, 1, 1), None, None, 110.0, "v", None)], PREDICTION_SCHEMA)
    req = spark.createDataFrame([(1, "S", "custom", 0, 0, 3)],
                                "request_id BIGINT, series_id STRING, preset STRING, years INT, months INT, days INT")
    empty = prices(spark, [1.0]).where("false")
    got = [r["value"] for r in report.extend_forecast(req, stored, empty).orderBy("step").collect()]
    assert got == pytest.approx([100.0, 110.0, 110.0 * math.exp(1 / 11)])


def test_approx_quantiles_rank_error(spark):
    closes = [100.0 + ((i * 7919) % 101) for i in range(600)]
    p = prices(spark, closes)
    r = sorted(x["r"] for x in explore.simple_returns(p).collect())
    n = len(r)
    for row in explore.approx_return_quantiles(p).collect():
        assert row["n"] == n
        rank = sum(1 for x in r if x <= row["q"])
        assert abs(rank - row["p"] * n) <= 0.01 * n + 1


def test_fallback_moments_use_the_last_fourteen_changes_over_the_last_value(spark):
    from pricecast.operators import report

    rows = [("S", k, float(100 + 10 * k)) for k in range(1, 21)]     # 20 steps, changes of 10
    rows += [("Z", 1, 5.0), ("Z", 2, 0.0)]                           # last value 0: no divisor
    rows += [("one", 1, 7.0)]                                        # a single value
    base = spark.createDataFrame(rows, "series_id STRING, step INT, value DOUBLE")
    got = {r["series_id"]: (r["mu"], r["sigma"]) for r in report.fallback_moments(base).collect()}
    assert got["S"] == pytest.approx((10.0 / 300.0, 0.0))
    assert got["Z"] == (0.0, 0.0) and got["one"] == (0.0, 0.0)


def test_feed_quality_counts(spark):
    import datetime as dt

    from frames import FEED_SCHEMA
    from pricecast.sources import bars as src

    t = dt.datetime
    nan = float("nan")
    # Made-up deliveries: a copy, a late correction, a junk date, a NaN and a NULL close.
    rows = [
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 10.0, None, 5.0, "s", 1, t(2024, 1, 2, 12)),
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 10.0, None, 5.0, "s", 1, t(2024, 1, 2, 12)),
        ("A", "2024-01-02 00:00:00", 1.0, 1.0, 1.0, 11.0, None, 5.0, "s", 2, t(2024, 1, 20, 8)),
        ("A", "n/a", 1.0, 1.0, 1.0, 5.0, None, 5.0, "s", 3, t(2024, 1, 3, 8)),
        ("A", "2024-01-03", 1.0, 1.0, 1.0, nan, None, 5.0, "s", 4, t(2024, 1, 3, 8)),
        ("A", " 2024-01-03", 1.0, 1.0, 1.0, None, None, 5.0, "s", 5, t(2024, 1, 4, 8)),
        ("A", "2024-01-03", 1.0, 1.0, 1.0, 7.0, None, 5.0, "t", 6, t(2024, 1, 3, 8)),
    ]
    out = {(r["series_id"], r["source"]): r.asDict() for r in src.feed_quality(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    s = out[("A", "s")]
    assert (s["rows"], s["repeated_rows"], s["deliveries"], s["unparsed_dates"], s["bars"]) == (6, 1, 5, 1, 2)
    assert (s["redeliveries"], s["corrected_bars"], s["missing_close"], s["late_deliveries"]) == (2, 1, 2, 1)
    assert (s["first_date"], s["last_date"]) == (dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    u = out[("A", "t")]
    assert (u["rows"], u["bars"], u["redeliveries"], u["corrected_bars"], u["missing_close"]) == (1, 1, 0, 0, 0)
