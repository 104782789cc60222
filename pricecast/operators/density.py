"""Kernel density of groups of any size, from sums over narrow cells instead of the values themselves."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells for each bandwidth.
CELLS = 4
#: Sums kept for each cell. With these, the curve is off by less than 1e-12 of a single value's peak.
TERMS = 10
#: A value counts up to so many bandwidths away; beyond, its share is below 1e-17.
REACH = 9.0


def kernel_density(values: DataFrame, keys: list[str], value: str, points: int = 200) -> DataFrame:
    """(keys, point, x, density): Gaussian density of each group on ``points`` even steps from its least to its largest value.

    The bandwidth is s * n^(-1/5) with the sample deviation s. A value at distance u from the middle of its cell, in
    bandwidths, adds exp(-u^2/2) * u^k to the cell's k-th sum. The density at distance y from that middle is a polynomial in y of
    these sums, times exp(-y^2/2). So tasks add up their rows before any shuffle, and a group of any size becomes a few cells.

    Null and NaN values are left out, as are groups with a null key, with fewer than two values or with equal values only.
    """
    v = F.col(value)
    values = values.select(*keys, value).dropna()
    stats = values.groupBy(*keys).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_lo"), F.max(v).alias("_hi"),
    ).where("_n >= 2 AND _s > 0").withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    lo, hi, h = F.col("_lo"), F.col("_hi"), F.col("_h")
    step = (hi - lo) / F.lit(float(points - 1))

    place = (v - lo) / h * CELLS
    placed = values.join(stats, keys).select(
        *keys, "_n", "_lo", "_hi", "_h", F.floor(place).alias("_cell"), ((place - F.floor(place) - 0.5) / CELLS).alias("_u"))
    weight = F.exp(-F.col("_u") * F.col("_u") / 2)
    group = [*keys, "_n", "_lo", "_hi", "_h"]
    cells = placed.groupBy(*group, "_cell").agg(*[F.sum(weight * F.pow("_u", F.lit(float(k)))).alias(f"_{k}") for k in range(TERMS)])

    middle = (F.col("_cell") + 0.5) / CELLS * h
    first = F.greatest(F.lit(1), F.ceil((middle - REACH * h) / step) + 1).cast("int")
    last = F.least(F.lit(points), F.floor((middle + REACH * h) / step) + 1).cast("int")
    near = cells.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("point"))
    y = (F.when(F.col("point") == points, hi - lo).otherwise((F.col("point") - 1) * step) - middle) / h
    near = near.withColumn("_y", y)

    def polynomial(k: int) -> Column:
        return F.col(f"_{k}") if k == TERMS - 1 else F.col(f"_{k}") + F.col("_y") / (k + 1) * polynomial(k + 1)

    shares = near.select(*group, "point", (F.exp(-F.col("_y") * F.col("_y") / 2) * polynomial(0)).alias("_share"))
    grid = stats.select(*group, F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), F.lit(0.0).alias("_share"))
    x = F.when(F.col("point") == points, hi).otherwise(lo + (F.col("point") - 1) * step)
    return shares.unionByName(grid).groupBy(*group, "point").agg(F.sum("_share").alias("_sum")).select(
        *keys, "point", x.alias("x"), (F.col("_sum") / F.col("_n") / h / math.sqrt(2 * math.pi)).alias("density"))
