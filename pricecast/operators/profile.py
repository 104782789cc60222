"""Price profiles that grow by merging summaries: counts, extremes and sums, and sketches of distinct values and of quantiles.

A summary covers the closes that one load brought for a series and month. Merged summaries say the same as one over all their closes, so a profile of any
length needs no older price again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The rank of a quantile is about 0.3% off at most, and never more than 1% in practice.
QUANTILE_SIZE = 1000
#: 2**12 registers: a standard error of 1.6% of the number of distinct values.
DISTINCT_BITS = 12
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise_closes(closes: DataFrame) -> DataFrame:
    """One mergeable summary for each series and month of these closes."""
    return closes.groupBy("series_id", F.trunc("date", "month").alias("month")).agg(
        F.count("close").alias("n"), F.min("close").alias("min"), F.max("close").alias("max"), F.sum("close").alias("total"),
        F.hll_sketch_agg(F.xxhash64("close"), DISTINCT_BITS).alias("distinct"), F.kll_sketch_agg_double("close", QUANTILE_SIZE).alias("ranks"))


def running_profile(summaries: DataFrame) -> DataFrame:
    """For each series and month with closes, a profile of all its closes up to the end of that month."""
    merged = {"n": F.sum("n"), "min": F.min("min"), "max": F.max("max"), "total": F.sum("total"), "distinct": F.hll_union_agg("distinct"), "ranks": F.kll_merge_agg_double("ranks")}
    months = summaries.groupBy("series_id", "month").agg(*[c.alias(k) for k, c in merged.items()])
    so_far = Window.partitionBy("series_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    profile = months.select("series_id", "month", *[c.over(so_far).alias(k) for k, c in merged.items()])
    return profile.select("series_id", "month", "n", "min", "max", (F.col("total") / F.col("n")).alias("mean"), F.hll_sketch_estimate("distinct").alias("distinct_closes"),
                          *[F.kll_sketch_get_quantile_double("ranks", F.lit(p)).alias(k) for k, p in QUANTILES.items()])
