"""Hand-worked indicator values on made-up closes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from frames import prices
from pricecast.operators import indicators as ind


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def test_ema_span_three(spark):
    df = ind.ema(prices(spark, [10.0, 20.0, 30.0, 20.0]), spans=(3,))
    assert _col(df, "ema_3") == pytest.approx([10, 15, 22.5, 21.25])


def test_sma_and_bollinger_on_a_ramp(spark):
    p = prices(spark, [float(i) for i in range(1, 61)])
    sma = _col(ind.sma(p), "sma_7")
    assert sma[5] is None and sma[6] == pytest.approx(4.0)
    bb = ind.bollinger(p).orderBy("date").collect()
    assert bb[18]["bb_upper"] is None
    assert bb[19]["bb_middle"] == pytest.approx(10.5)
    assert bb[19]["bb_upper"] == pytest.approx(10.5 + 2 * math.sqrt(35))


def test_atr_constant_range(spark):
    p = prices(spark, [float(i) for i in range(1, 61)], spread=1.0)
    atr = _col(ind.atr(p), "atr_14")
    assert atr[12] is None and all(v == pytest.approx(2.0) for v in atr[13:])


def test_complete_rows(spark):
    p = prices(spark, [float(i) for i in range(1, 61)], spread=1.0)
    assert ind.indicator_table(p).count() == 31
    assert ind.close_indicator_table(p).count() == 11


def test_flat_prices_have_no_complete_rows(spark):
    p = prices(spark, [100.0] * 200, spread=1.0)
    assert ind.indicator_table(p).count() == 0


def test_series_do_not_affect_each_other(spark):
    a = prices(spark, [float(i) for i in range(1, 61)], series="A", spread=1.0)
    b = prices(spark, [float(60 - i) for i in range(60)], series="B", spread=1.0)
    alone = ind.indicator_frame(a).orderBy("date").collect()
    together = ind.indicator_frame(a.unionByName(b)).where("series_id = 'A'").orderBy("date").collect()
    assert alone == together


def test_partition_count_does_not_change_results(spark):
    p = prices(spark, [float((i * 37) % 11) + 1 for i in range(120)], spread=0.5)
    one = ind.indicator_frame(p.repartition(1)).orderBy("date").collect()
    many = ind.indicator_frame(p.repartition(7)).orderBy("date").collect()
    assert one == many


def test_refreshing_changed_series_equals_a_full_recompute(spark):
    import datetime as dt

    from pricecast.operators import indicators as ind
    from frames import prices

    a = [100.0 + ((7 * i) % 11) for i in range(70)]
    b = [50.0 + ((5 * i) % 7) for i in range(70)]
    before = prices(spark, a[:60], "A", spread=1.0).unionByName(prices(spark, b, "B", spread=0.5))
    stored = ind.indicator_table(before)
    # A late correction inside A's history and ten new bars: every later EMA of A changes.
    changed_a = a[:20] + [a[20] + 5.0] + a[21:]
    after = prices(spark, changed_a, "A", spread=1.0).unionByName(prices(spark, b, "B", spread=0.5))
    changed = ind.changed_series(before, after)
    assert [r["series_id"] for r in changed.collect()] == ["A"]
    refreshed = ind.refresh_indicators(after, stored, changed)
    full = ind.indicator_table(after)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.select(*refreshed.columns).collect()))
    assert refreshed.where("series_id = 'A'").agg({"date": "max"}).collect()[0][0] == dt.date(2020, 1, 1) + dt.timedelta(days=69)


@pytest.mark.parametrize("spans", [(9, 12, 20, 26), (2, 3, 400), (50,)])
def test_exponential_means_follow_the_recurrence_over_long_series(spark, spans):
    """Thousands of rows, so that blocks are linked many times, with a jump in level by a factor of a million."""
    draw = np.random.default_rng(1)
    closes = np.exp(np.cumsum(draw.normal(0, 0.03, 5000)))
    closes[2500:] /= 1e6
    found = ind.exponential_means(prices(spark, closes.tolist()).select("series_id", "date", "close"), {f"m{s}": ("close", s) for s in spans}).orderBy("date").toPandas()
    for s in spans:
        assert np.allclose(found[f"m{s}"], pd.Series(closes).ewm(span=s, adjust=False).mean(), rtol=1e-9, atol=0)
