"""The running price profile against exact figures over the same closes."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pricecast.operators.profile import running_profile, summarise_closes
from pricecast.plans import history
from pricecast.plans.bars import model_series


def check(profile, closes):
    """Every row against the closes up to its month's end."""
    closes = closes.toPandas().sort_values("date")
    months = closes.date.map(lambda d: d.replace(day=1))
    rows = profile.toPandas()
    assert len(rows) == len(set(zip(closes.series_id, months)))
    off = []
    for row in rows.itertuples():
        values = closes.close[(closes.series_id == row.series_id) & (months <= row.month)].to_numpy()
        n = len(values)
        assert (row.n, row.min, row.max) == (n, values.min(), values.max()) and np.isclose(row.mean, values.mean(), rtol=1e-12)
        off.append(abs(row.distinct_closes / len(set(values)) - 1) > 0.05)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in values and (values <= q).sum() >= (p - 0.01) * n and (values >= q).sum() >= (0.99 - p) * n
    assert np.mean(off) <= 0.05


def test_profile_of_the_feed(spark, sf001):
    check(history.running_profile(spark, sf001), model_series(spark, sf001))
