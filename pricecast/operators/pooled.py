"""One forecaster for all series, fitted from sums that every task adds up.

A stretch of closes is described by means at several time scales: of its last few days one by one or in pairs, and of longer spans further
back. All are taken as distances from its last close, in units of the stretch's mean close, so series of any price compare. The fit needs only sums of products of
these inputs and of the changes that followed. Their size depends on the model alone, however much history there is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.calendar import fill_calendar
from pricecast.operators.forecast import INPUTS, OUTPUTS, TEST_DAYS, apply_forecaster, fit_forecaster, forecast_context, holdout_context
from pricecast.operators.runs import close_runs, run_windows
from pricecast.session import ship_package

#: (days in a mean, how many such means back from the last day)
SCALES = ((1, 5), (2, 5), (10, 3), (30, 3))
MODEL = "step int, intercept double, weights array<double>"


def scaled_inputs(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the model sees of each stretch of closes, and the unit of its prices."""
    unit = np.abs(closes).mean(axis=1)
    unit[unit == 0] = 1
    last = closes[:, -1:]
    means = [closes[:, closes.shape[1] - days * count:].reshape(len(closes), count, days).mean(axis=2) - last for days, count in SCALES]
    return np.concatenate(means, axis=1) / unit[:, None], unit


def ridge(penalty: float = 0.03) -> Callable[[np.ndarray, int], np.ndarray]:
    """A trainer that fits by least squares and keeps weights small, in proportion to the inputs' own spread.

    A trainer gets the products of (1, inputs, changes) summed over all examples, and the number of inputs. It returns a row for the
    intercept and one for each input, with a column for each step.
    """

    def train(sums: np.ndarray, inputs: int) -> np.ndarray:
        n = 1 + inputs
        weight = np.diag(np.r_[0, np.full(inputs, penalty * np.trace(sums[1:n, 1:n]) / inputs + 1e-12)])
        return np.linalg.solve(sums[:n, :n] + weight, sums[:n, n:])

    return train


def fit_pooled(dense: DataFrame, trainer: Callable[[np.ndarray, int], np.ndarray] | None = None, n_in: int = INPUTS, n_out: int = OUTPUTS,
               held_out: int = TEST_DAYS) -> DataFrame:
    """Fit one model to every stretch of every series: (step, intercept, weights).

    ``dense`` has a close for every calendar day. No close of a series' last ``held_out`` days enters the fit.
    """
    spark = dense.sparkSession
    ship_package(spark)
    last = dense.groupBy("series_id").agg(F.max("date").alias("_last"))
    used = dense.join(last, "series_id").where(F.col("date") <= F.date_sub("_last", held_out))
    runs = close_runs(used, n_in, n_out)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for closes, start, ends in zip(batch["closes"], batch["start"].to_pylist(), batch["ends"].to_pylist()):
                _, whole = run_windows(closes.values.to_numpy(), start, ends, n_in, n_out)
                if len(whole):
                    inputs, unit = scaled_inputs(whole[:, :n_in])
                    row = np.concatenate([np.ones((len(whole), 1)), inputs, (whole[:, n_in:] - whole[:, n_in - 1, None]) / unit[:, None]], axis=1)
                    total = total + row.T @ row
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = runs.select("closes", "start", "ends").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    inputs = sum(count for _, count in SCALES)
    size = 1 + inputs + n_out
    sums = np.zeros(size * size)
    sums[cells["cell"]] = cells["value"]
    fitted = (trainer or ridge())(sums.reshape(size, size), inputs) if len(cells) else np.zeros((1 + inputs, n_out))
    return spark.createDataFrame([(k + 1, float(w[0]), w[1:].tolist()) for k, w in enumerate(fitted.T)], MODEL)


def forecast_pooled(contexts: DataFrame, model: DataFrame) -> DataFrame:
    """Forecast from each context (series_id, origin_date, inputs) with a fitted model: (series_id, origin_date, step, date, value)."""
    ship_package(contexts.sparkSession)
    rows = model.orderBy("step").toPandas()
    weights, intercept = np.stack(rows["weights"].to_list()), rows["intercept"].to_numpy()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                closes = np.stack([c.values.to_numpy() for c in batch["inputs"]])
                inputs, unit = scaled_inputs(closes)
                values = closes[:, -1:] + (inputs @ weights.T + intercept) * unit[:, None]
                yield pa.RecordBatch.from_arrays([batch["series_id"], batch["origin_date"], pa.array(list(values), pa.list_(pa.float64()))],
                                                 names=["series_id", "origin_date", "values"])

    paths = contexts.select("series_id", "origin_date", "inputs").mapInArrow(predict, "series_id string, origin_date date, values array<double>")
    steps = paths.select("series_id", "origin_date", F.posexplode("values").alias("step", "value"))
    step = (F.col("step") + 1).cast("int")
    return steps.select("series_id", "origin_date", step.alias("step"), F.date_add("origin_date", step).alias("date"), "value")


def pooled_forecast(prices: DataFrame, model: DataFrame, dense: DataFrame) -> DataFrame:
    """Forecast every series from its last day and from 30 days before, with the closes that came true.

    Series need only the 90 days up to an origin, too few for a model of their own.
    """
    contexts = forecast_context(prices).unionByName(holdout_context(prices))
    actual = dense.select("series_id", "date", F.col("close").alias("actual"))
    return forecast_pooled(contexts, model).join(actual, ["series_id", "date"], "left").select("series_id", "origin_date", "step", "date", "value", "actual")


def compared_errors(forecasts: DataFrame, prices: DataFrame, dense: DataFrame) -> DataFrame:
    """Per series, the mean absolute error of the pooled model, of repeating the last close, and of a model fitted to it alone, if it is long enough."""
    own = apply_forecaster(holdout_context(prices), fit_forecaster(prices)).select("series_id", "origin_date", "step", F.col("value").alias("own"))
    last = dense.select("series_id", F.col("date").alias("origin_date"), F.col("close").alias("last_close"))
    known = forecasts.where("actual IS NOT NULL").join(last, ["series_id", "origin_date"]).join(own, ["series_id", "origin_date", "step"], "left")

    def error(c: str):
        return F.avg(F.abs(F.col(c) - F.col("actual")))

    return known.groupBy("series_id").agg(F.count(F.lit(1)).alias("days"), error("value").alias("pooled_mae"), error("last_close").alias("last_close_mae"), error("own").alias("own_model_mae"))


def dense_closes(prices: DataFrame) -> DataFrame:
    return fill_calendar(prices.select("series_id", "date", "close")).select("series_id", "date", "close")
