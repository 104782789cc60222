"""Kernel density from cell sums against the sum over all values."""

from __future__ import annotations

import numpy as np

from pricecast.operators.density import kernel_density


def test_density_equals_the_sum_over_all_values(spark):
    # Made-up values: a skewed group with far outliers, a small one, and groups that have no density.
    draw = np.random.default_rng(2)
    groups = {"wide": np.r_[draw.gamma(1.5, size=3000), -40.0, 75.0], "two": np.array([1.0, 4.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    rows += [("equal", 1.0), ("equal", 1.0), ("one", 2.0), ("none", None), ("two", None), (None, 1.0), (None, 2.0)]
    found = kernel_density(spark.createDataFrame(rows, "name string, v double"), ["name"], "v", 50).toPandas()
    assert set(found["name"]) == set(groups)
    for name, values in groups.items():
        got = found[found["name"] == name].sort_values("point")
        h = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min(), values.max(), 50)
        want = np.exp(-((x[:, None] - values) / h) ** 2 / 2).mean(axis=1) / h / np.sqrt(2 * np.pi)
        assert got["point"].tolist() == list(range(1, 51))
        np.testing.assert_allclose(got["x"], x, rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(got["density"], want, rtol=1e-9, atol=1e-12)
