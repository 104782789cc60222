"""Cut long series into runs that overlap as far as their windows reach, so that no task needs a whole series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series

RUN_ROWS = 512


def close_runs(closes: DataFrame, before: int, after: int, *more: Column, rows: int = RUN_ROWS) -> DataFrame:
    """Runs of each series' closes in date order: (series_id, dates, closes, start, ends, ...).

    A window ends at each of the ``ends`` places from ``start`` on in the run's arrays, which also hold the ``before`` closes up to that place
    and the ``after`` ones behind it, as far as the series has them. Every close is the end of a window in one run only. ``more`` are columns of ``closes``
    with one value for a series.
    """
    place = F.row_number().over(by_series("date")) - 1
    placed = closes.select("series_id", "date", "close", *more, place.alias("_place"))
    first = F.floor((F.col("_place") - after) / F.lit(rows))
    last = F.floor((F.col("_place") + before - 1) / F.lit(rows))
    spread = placed.withColumn("_run", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)))
    kept = [F.first(c).alias(c) for c in placed.columns if c not in ("series_id", "date", "close", "_place")]
    own = F.floor(F.col("_place") / F.lit(rows)) == F.col("_run")
    runs = spread.groupBy("series_id", "_run").agg(
        F.array_sort(F.collect_list(F.struct("date", "close"))).alias("_rows"), F.count_if(F.col("_place") < F.col("_run") * rows).alias("start"),
        F.count_if(own).alias("ends"), *kept).where("ends > 0")
    return runs.select("series_id", F.col("_rows.date").alias("dates"), F.col("_rows.close").alias("closes"), "start", "ends",
                       *[c for c in runs.columns if c not in ("series_id", "_run", "_rows", "start", "ends")])


def run_windows(closes: np.ndarray, start: int, ends: int, before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where a whole window of ``before`` closes ends with ``after`` more behind it, and these ``before + after`` closes for each."""
    first, stop = max(start, before - 1), min(start + ends, len(closes) - after)
    if stop <= first:
        return np.zeros(0, np.int64), np.zeros((0, before + after))
    every = np.lib.stride_tricks.sliding_window_view(closes, before + after)
    return np.arange(first, stop), every[first - before + 1:stop - before + 1]
