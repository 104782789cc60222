"""Input that isn't clean, or comes in another layout, costs no good rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricecast.operators.forecast import bootstrap_sampled_forecast, sampled_forecast_with
from pricecast.operators.ingest import after_high_water_mark
from pricecast.operators.predictions import upsert_predictions
from pricecast.operators.report import extend_forecast
from pricecast.sources import tables
from pricecast.sources.bars import valid_bars
from pricecast.sources.payloads import read_fx_rates
from pricecast.streaming.ingest import ingested_table, start_stream_ingest

FEED = ("series_id string, price_date string, open double, high double, low double, close double, adj_close double, volume double, "
        "source string, ingest_seq bigint, landed_at timestamp")
STORED = ("prediction_id bigint, series_id string, date date, horizon string, origin_date date, pretrained_pred double, trained_pred double, "
          "ensemble_pred double, model_version string, written_at timestamp")
REQUESTS = ("request_id bigint, series_id string, preset string, years int, months int, days int, weight_grams double, currency string, "
            "requested_at timestamp")


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(n)


def test_one_bad_rate_costs_only_its_own_row(spark):
    body = '{"base":"USD","rates":{"EUR":0.9,"INR":"n/a","JPY":150,"GBP":null}}'
    rows = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), 200, body)], "fetch_id bigint, fetched_at timestamp, http_status int, body string")
    assert {(r.currency, r.rate) for r in read_fx_rates(rows).collect()} == {("EUR", 0.9), ("JPY", 150.0)}


def test_white_space_around_dates_and_infinite_volumes(spark):
    at = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([
        ("A", "\t2024-01-05\r\n", 1.0, 1.0, 1.0, 1.0, None, float("inf"), "s", 1, at),
        ("A", " 2024-01-06", 1.0, 1.0, 1.0, 2.0, None, 12.9, "s", 2, at)], FEED)
    assert sorted(map(tuple, valid_bars(rows).select("date", "close", "volume").collect())) == [
        (dt.date(2024, 1, 5), 1.0, None), (dt.date(2024, 1, 6), 2.0, 12)]


def test_every_series_gets_paths_from_its_whole_history(spark):
    closes = [("LONG", dt.date(2020, 1, 1) + dt.timedelta(k), 100.0 + k) for k in range(700)] + [("ONE", day(0), 5.0)]
    prices = spark.createDataFrame(closes, "series_id string, date date, close double")
    rows = bootstrap_sampled_forecast(prices, horizon=3, samples=2).collect()
    assert {(r.series_id, r.sample_id, r.step) for r in rows} == {(s, k, n) for s in ("LONG", "ONE") for k in (0, 1) for n in (1, 2, 3)}
    assert {r.value for r in rows if r.series_id == "ONE"} == {5.0}
    lengths = sampled_forecast_with(prices, lambda x, horizon, samples: [[float(len(x))] * horizon] * samples, horizon=1, samples=1)
    assert {(r.series_id, r.value) for r in lengths.collect()} == {("LONG", 700.0), ("ONE", 1.0)}


def test_the_newest_origin_wins_a_shared_target_date(spark):
    stored = spark.createDataFrame([], STORED)
    new = [("A", day(k + step), "30d", day(k), 1.0, 1.0, float(k), "v") for k in (0, 2) for step in range(1, 31)]
    rows = upsert_predictions(stored, spark.createDataFrame(new, "series_id string, date date, horizon string, origin_date date, "
                              "pretrained_pred double, trained_pred double, ensemble_pred double, model_version string")).collect()
    assert len(rows) == len({(r.series_id, r.date, r.horizon) for r in rows}) == 32
    assert {r.date: r.ensemble_pred for r in rows} == {day(k): 0.0 if k < 3 else 2.0 for k in range(1, 33)}


def test_extended_forecasts_keep_stored_dates_and_read_their_own_horizon(spark):
    path = [(k, "A", day(k), "30d", day(0), None, None, None if k == 5 else float(k), "v", None) for k in range(1, 31)]
    stored = spark.createDataFrame([*path, (99, "A", day(1), "1d", day(0), None, None, 77.0, "v", None)], STORED)
    asked = dt.datetime(2026, 1, 1)
    requests = spark.createDataFrame([(1, "A", "30d", None, None, None, 8.0, "INR", asked), (2, "A", "1d", None, None, None, 8.0, "INR", asked)], REQUESTS)
    prices = spark.createDataFrame([("A", day(0), 1.0)], "series_id string, date date, close double")
    rows = extend_forecast(requests, stored, prices).collect()
    assert {r.date: r.value for r in rows if r.request_id == 1} == {day(k): 4.0 if k == 5 else float(k) for k in range(1, 31)}
    assert [(r.date, r.value) for r in rows if r.request_id == 2] == [(day(1), 77.0)]
    assert not any(r.is_extended for r in rows)


def test_the_stream_reads_a_file_and_a_folder_alike(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    stored, feed = tables.price_store(spark, root), tables.bar_feed(spark, root)
    feed.repartition(3).write.parquet(f"{scratch}/folder")
    feed.coalesce(1).write.parquet(f"{scratch}/single")
    results = []
    for n, landed in enumerate([tables.table_path(root, "bar_feed"), f"{scratch}/folder", f"{scratch}/single"]):
        start_stream_ingest(spark, landed, stored, f"{scratch}/rows{n}", f"{scratch}/progress{n}").awaitTermination()
        results.append(sorted(map(tuple, ingested_table(spark, stored, f"{scratch}/rows{n}").collect()), key=str))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > stored.count()


def test_the_ingest_cut_spreads_a_series_over_its_dates(spark):
    rows = spark.createDataFrame([("A", day(k)) for k in range(100)], "series_id string, date date")
    stored = spark.createDataFrame([("A", day(49))], "series_id string, date date")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = after_high_water_mark(rows, stored)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(series_id" in plan and "_bucket" in plan.split("hashpartitioning(series_id")[1].split(")")[0]
        assert tuple(kept.agg(F.min("date"), F.count("*")).first()) == (day(50), 50)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
