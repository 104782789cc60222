"""Exploratory summaries of stored prices: profiles, correlations, seasonality, returns.

All are single aggregates grouped by series (plus the column or bin being
summarised), so Spark computes partial aggregates before the shuffle. Exact
quantiles hold one series' values at a time, bounded by its calendar length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series, ratio

NUMERIC_PRICE_COLUMNS = ("open", "high", "low", "close", "volume")


def _long(prices: DataFrame, columns) -> DataFrame:
    """(series_id, column, value) rows for the given numeric columns."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])
    return prices.select("series_id", F.explode(pairs).alias("_p")).select(
        "series_id", "_p.column", "_p.value")


def profile_columns(prices: DataFrame, columns=NUMERIC_PRICE_COLUMNS) -> DataFrame:
    """Per series and column: Spark type, NULL count and an exact numeric summary.

    Quartiles interpolate linearly between order statistics at p*(count-1).
    """
    types = F.create_map(*[x for c in columns
                           for x in (F.lit(c), F.lit(prices.schema[c].dataType.simpleString()))])
    long = _long(prices, columns)
    quart = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long.groupBy("series_id", "column").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        quart.alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        "series_id", "column", types[F.col("column")].alias("type"), "nulls", "count", "mean", "std",
        "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def correlation_matrix(prices: DataFrame, columns=NUMERIC_PRICE_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair, over pairwise-complete rows.

    Built from ``regr_sxy / sqrt(regr_sxx * regr_syy)``, which pairs only rows
    where both are non-NULL and gives NULL (not an error) for a constant side or
    fewer than two rows. One aggregate computes the unique pairs; the mirror
    images are copies.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for a, b in pairs:
        x = F.col(a).cast("double")
        y = F.col(b).cast("double")
        corr = ratio(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        aggs.append(corr.alias(f"{a}|{b}"))
    wide = prices.groupBy("series_id").agg(*aggs)
    entries = []
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}|{b}`").alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"`{a}|{b}`").alias("corr")))
    return wide.select("series_id", F.explode(F.array(*entries)).alias("_e")).select(
        "series_id", "_e.a", "_e.b", "_e.corr")


def monthly_seasonality(prices: DataFrame) -> DataFrame:
    """Mean close per calendar month, pooling all years."""
    return prices.groupBy("series_id", F.month("date").cast("int").alias("month")).agg(
        F.avg("close").alias("mean_close"), F.count(F.lit(1)).alias("rows"))


def simple_returns(prices: DataFrame) -> DataFrame:
    """(series_id, date, r) daily simple returns, NULLs dropped."""
    pc = F.lag("close").over(by_series("date"))
    r = ratio(F.col("close"), pc) - F.lit(1.0)
    return prices.select("series_id", "date", r.alias("r")).where(F.col("r").isNotNull())


def return_histogram(prices: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of simple returns in ``bins`` equal-width bins from min to max.

    Bin b covers [lo + (b-1)w, lo + bw); the last also holds the maximum. The
    bin is computed by arithmetic and corrected against its own edges, so a
    value on an edge lands where the edges say. All bins are listed.
    """
    r = simple_returns(prices)
    series = Window.partitionBy("series_id")
    ranged = r.select("series_id", "r", F.min("r").over(series).alias("lo"),
                      F.max("r").over(series).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    guess = F.least(F.floor((F.col("r") - F.col("lo")) / w).cast("int") + 1, F.lit(bins))

    def start(b):
        return F.col("lo") + (b - 1) * w

    b0 = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(guess)
    fixed = (
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .when((b0 > 1) & (F.col("r") < start(b0)), b0 - 1)
        .when((b0 < bins) & (F.col("r") >= start(b0 + 1)), b0 + 1)
        .otherwise(b0)
    )
    binned = ranged.select("series_id", "lo", "hi", fixed.alias("bin"))
    per_bin = binned.groupBy("series_id", "bin").agg(F.count(F.lit(1)).alias("count"),
                                                      F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    ranges = per_bin.groupBy("series_id").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_m"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = ranges.select("series_id", "lo", "hi", "_m",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.select(
        "series_id", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("lo") + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("_m")[F.col("bin")], F.lit(0)).cast("bigint").alias("count"),
    )


def return_density(prices: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of simple returns on an even grid, Scott's bandwidth.

    h = s * n^(-1/5) with the sample deviation s; needs n >= 2 and s > 0. The
    returns of one series (bounded by its calendar length) are packed into an
    array, and every grid point is a JVM-side ``aggregate`` over it, so no
    grid-by-return rows are materialised.
    """
    r = simple_returns(prices)
    stats = r.groupBy("series_id").agg(
        F.collect_list("r").alias("_r"),
        F.count("r").alias("_n"),
        F.stddev_samp("r").alias("_s"),
        F.min("r").alias("_lo"),
        F.max("r").alias("_hi"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    grid = stats.select("series_id", "_r", "_n", "_lo", "_hi", h.alias("_h"), step.alias("_step"),
                        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.when(F.col("point") == points, F.col("_hi")).otherwise(F.col("_lo") + (F.col("point") - 1) * F.col("_step"))
    with_x = grid.select("series_id", "point", x.alias("x"), "_r", "_n", "_h")
    kernel_sum = F.aggregate(
        "_r", F.lit(0.0),
        lambda acc, ri: acc + F.exp(-F.pow((F.col("x") - ri) / F.col("_h"), 2) / 2.0),
    )
    density = kernel_sum / F.col("_n") * norm / F.col("_h")
    return with_x.select("series_id", "point", "x", density.alias("density"))


def return_moments(prices: DataFrame, min_rows: int = 30) -> DataFrame:
    """Mean and population deviation of log returns for series with more than ``min_rows`` rows."""
    w = by_series("date")
    lr = F.log(ratio(F.col("close"), F.lag("close").over(w)))
    rows = prices.select("series_id", lr.alias("lr"), F.count(F.lit(1)).over(Window.partitionBy("series_id")).alias("_n"))
    ok = F.col("lr").isNotNull() & ~F.isnan("lr") & (F.abs("lr") != F.lit(float("inf")))
    agg = rows.groupBy("series_id").agg(
        F.max("_n").alias("_n"),
        F.avg(F.when(ok, F.col("lr"))).alias("mu"),
        F.stddev_pop(F.when(ok, F.col("lr"))).alias("sigma"),
    ).where(F.col("_n") > min_rows)
    return agg.select("series_id", F.coalesce("mu", F.lit(0.0)).alias("mu"),
                      F.coalesce("sigma", F.lit(0.0)).alias("sigma"))


QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_return_quantiles(prices: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate return quantiles per series (rank error 1/accuracy) and exact n.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the series length.
    """
    r = simple_returns(prices)
    agg = r.groupBy("series_id").agg(
        F.percentile_approx("r", list(probs), accuracy).alias("_q"),
        F.count("r").alias("n"),
    )
    entries = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("q"))
    return agg.select("series_id", "n", F.explode(entries).alias("_e")).select(
        "series_id", F.col("_e.p").alias("p"), F.col("_e.q").alias("q"), "n")
