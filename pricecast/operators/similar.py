"""Find the past stretches of any series that moved most like each series does now, and forecast from what followed them.

A window is a stretch of neighbouring closes, each divided by the last. Windows are compared run by run. A run's box holds the least and
greatest mean of each fifth part of its windows, which bounds how near any of them can be to another window. So a run is
compared only with the series whose tenth match so far lies farther than its box.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series
from pricecast.operators.runs import close_runs, run_windows
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

WINDOW = 30
FOLLOWING = 30
MATCHES = 10
PARTS = 5
#: So many series are matched in one pass over the runs, as every task holds their windows.
SERIES_A_PASS = 20_000
FOUND = "number int, match_series_id string, match_end date, distance double, next_change double"


class Matches:
    """The nearest windows found so far for some series, one from each other series and at most ``k`` for each."""

    def __init__(self, shapes: np.ndarray, last_days: np.ndarray, k: int):
        self.shapes, self.last_days, self.k = shapes, last_days, k
        self.squares, self.means = (shapes**2).sum(axis=1), part_means(shapes)
        self.reach = np.full(len(shapes), np.inf)
        self.found = [np.zeros(0, np.int64), np.zeros(0, "U1"), np.zeros(0), np.zeros(0, np.int64), np.zeros(0)]
        self.new: list[list[np.ndarray]] = []
        self.size = 0

    def compare(self, series: str, days: np.ndarray, closes: np.ndarray, start: int, ends: int, window: int, following: int) -> None:
        """Compare the windows of one run, all of one series."""
        places, whole = run_windows(closes, start, ends, window, following)
        sound = (whole[:, :window] > 0).all(axis=1)
        places, whole = places[sound], whole[sound]
        if not len(places):
            return
        shapes, then = whole[:, :window] / whole[:, window - 1, None], days[places + following]
        means = part_means(shapes)
        outside = np.maximum(np.maximum(means.min(axis=0) - self.means, self.means - means.max(axis=0)), 0)
        asked = np.flatnonzero((np.sqrt((outside**2).sum(axis=1) * (window // PARTS)) <= self.reach * (1 + 1e-9)) & (then.min() <= self.last_days))
        if not len(asked):
            return
        squares = (shapes**2).sum(axis=1)
        rough = self.squares[asked, None] + squares - 2 * self.shapes[asked] @ shapes.T
        slack = 1e-12 * (self.squares[asked] + squares.max())
        rough[then > self.last_days[asked, None]] = np.inf
        least = rough.min(axis=1) + slack
        near = np.isfinite(least) & (least - 2 * slack <= self.reach[asked] ** 2)
        # The product above is a little inexact, so the nearest candidates are measured again.
        row, place = np.nonzero((rough <= least[:, None] + slack[:, None]) & near[:, None])
        distance = np.sqrt(((self.shapes[asked[row]] - shapes[place]) ** 2).sum(axis=1))
        order = np.lexsort((place, distance, row))
        order = order[np.r_[True, np.diff(row[order]) > 0]] if len(order) else order
        place = place[order]
        self.new.append([asked[row[order]], np.full(len(order), series), distance[order], days[places[place]],
                         whole[place, -1] / whole[place, window - 1] - 1])
        self.size += len(order)
        if self.size > max(10_000, len(self.found[0])):
            self.keep()

    def keep(self) -> None:
        """Keep the nearest window of each other series, and of these the nearest ``k``."""
        found = [np.concatenate(c) for c in zip(self.found, *self.new)]
        number, series, distance, day, _ = found
        order = np.lexsort((day, distance, series, number))
        first = np.r_[True, (number[order][1:] != number[order][:-1]) | (series[order][1:] != series[order][:-1])][:len(order)]
        order = order[first]
        order = order[np.lexsort((series[order], distance[order], number[order]))]
        rank = np.arange(len(order)) - np.searchsorted(number[order], number[order])
        last = order[rank == self.k - 1]
        self.reach[number[last]] = distance[last]
        self.found, self.new, self.size = [c[order[rank < self.k]] for c in found], [], 0


def part_means(shapes: np.ndarray) -> np.ndarray:
    """The mean of each part of each window."""
    size = shapes.shape[1] // PARTS
    return shapes[:, :size * PARTS].reshape(len(shapes), PARTS, size).mean(axis=2)


def similar_windows(closes: DataFrame, window: int = WINDOW, following: int = FOLLOWING, matches: int = MATCHES) -> DataFrame:
    """Each series' last ``window`` closes matched with earlier windows of all series: rank, match_series_id, match_end, distance, next_change.

    A match is followed by ``following`` more closes, the last of them no later than the series' own last date. From each series only the
    nearest window counts, on ties the earliest; equal distances are ranked by series. A window with a close of zero or less is none.
    """
    spark = closes.sparkSession
    ship_package(spark)
    closes = write_table(closes.select("series_id", "date", "close"), new_output_path(spark, "closes"))
    runs = write_table(close_runs(closes, window, following), new_output_path(spark, "close-runs"))
    newest = F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("date")))
    last = closes.withColumn("_n", newest).where(F.col("_n") <= window).groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "close"))).alias("_rows")).select("series_id", F.col("_rows.close").alias("closes"), F.element_at("_rows.date", -1).alias("last_date"))
    last = last.where((F.size("closes") == window) & F.forall("closes", lambda c: c > 0))
    last = write_table(last, new_output_path(spark, "last-windows"))
    passes = -(-last.count() // SERIES_A_PASS) or 1
    path = new_output_path(spark, "similar-windows")
    for n in range(passes):
        asked = last.where(F.pmod(F.xxhash64("series_id"), F.lit(passes)) == n)
        _matched(asked, runs, window, following, matches).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _matched(asked: DataFrame, runs: DataFrame, window: int, following: int, matches: int) -> DataFrame:
    """The matches of the series in ``asked``, in one pass over the runs."""
    spark, table = runs.sparkSession, asked.toArrow()
    own = np.array(table["closes"].to_pylist(), float).reshape(-1, window)
    known = spark.sparkContext.broadcast((own / own[:, -1:], table["last_date"].to_numpy().astype("datetime64[D]").astype(np.int64)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Matches(*known.value, matches)
        for batch in batches:
            for row in range(len(batch)):
                days, values = (batch[c][row].values for c in ("dates", "closes"))
                best.compare(batch["series_id"][row].as_py(), days.cast(pa.int32()).to_numpy().astype(np.int64), values.to_numpy(),
                             batch["start"][row].as_py(), batch["ends"][row].as_py(), window, following)
        best.keep()
        number, series, distance, day, change = best.found
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(series.tolist(), pa.string()), pa.array(day.astype(np.int32)).cast(pa.date32()),
                                          pa.array(distance), pa.array(change)], names=["number", "match_series_id", "match_end", "distance", "next_change"])

    nearest = Window.partitionBy("number", "match_series_id").orderBy("distance", "match_end")
    rank = F.row_number().over(Window.partitionBy("number").orderBy("distance", "match_series_id"))
    found = runs.mapInArrow(compare, FOUND).withColumn("_n", F.row_number().over(nearest)).where("_n = 1").withColumn("rank", rank).where(F.col("rank") <= matches)
    names = spark.createDataFrame(list(enumerate(table["series_id"].to_pylist())), "number int, series_id string")
    return found.join(F.broadcast(names), "number").select("series_id", "rank", "match_series_id", "match_end", "distance", "next_change")


def forecast_from_matches(closes: DataFrame, matched: DataFrame, steps: int = FOLLOWING) -> DataFrame:
    """Forecast each series by the mean course of the closes that followed its matches, from its last close on."""
    placed = closes.select("series_id", "date", "close", F.row_number().over(by_series("date")).alias("_place"))
    ends = matched.join(placed.select(F.col("series_id").alias("match_series_id"), F.col("date").alias("match_end"), F.col("close").alias("_base"), "_place"),
                        ["match_series_id", "match_end"])
    ahead = ends.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps)))).withColumn("_place", F.col("_place") + F.col("step"))
    after = placed.select(F.col("series_id").alias("match_series_id"), "_place", F.col("close").alias("_then"))
    course = ahead.join(after, ["match_series_id", "_place"]).groupBy("series_id", "step").agg(F.avg(F.col("_then") / F.col("_base")).alias("_change"))
    last = closes.groupBy("series_id").agg(F.max("date").alias("origin_date"), F.max_by("close", "date").alias("_last"))
    return course.join(last, "series_id").select("series_id", "origin_date", "step", F.date_add("origin_date", F.col("step")).alias("date"),
                                                 (F.col("_last") * F.col("_change")).alias("value"))
