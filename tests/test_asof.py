"""As-of lookups: latest right value at or before each left time, for any bucket size."""

from __future__ import annotations

import datetime as dt

import pytest

from pricecast.operators.asof import asof_latest

T = dt.datetime(2024, 3, 1, 9, 0, 0)


@pytest.mark.parametrize("bucket", ["minute", "hour", "day", "month"])
def test_latest_at_or_before_with_ties_and_carries(spark, bucket):
    right = spark.createDataFrame([
        (1, T, 10.0), (2, T, 20.0),                        # same time: the larger id wins
        (3, T + dt.timedelta(days=3), 30.0),
        (4, T + dt.timedelta(days=40), None),              # no value: skipped
    ], "fetch_id BIGINT, fetched_at TIMESTAMP, rate DOUBLE")
    left = spark.createDataFrame([
        (100, T - dt.timedelta(seconds=1)),                # before every right row
        (101, T),                                          # equal time counts
        (102, T + dt.timedelta(days=2, hours=23)),         # carried across buckets
        (103, T + dt.timedelta(days=3)),
        (104, T + dt.timedelta(days=39)),
        (105, T + dt.timedelta(days=41)),
    ], "request_id BIGINT, requested_at TIMESTAMP")
    got = {r["request_id"]: r["asof_value"] for r in
           asof_latest(left, "requested_at", right, "fetched_at", "rate", "fetch_id", bucket=bucket).collect()}
    assert got == {100: None, 101: 20.0, 102: 20.0, 103: 30.0, 104: 30.0, 105: 30.0}
