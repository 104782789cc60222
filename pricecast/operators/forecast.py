"""Forecasters: drift, sampled paths, and a per-series fitted 90-to-30 model.

The drift forecast and the bootstrap sampler are native Spark expressions.
Fitting runs one small least-squares solve per series inside ``applyInPandas``
(the only step that needs a linear-algebra routine); scoring a fitted model is
native again: the coefficients are joined to each series' context and applied
with ``zip_with`` and ``aggregate``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.functions.columns import by_series, finite, ratio
from pricecast.operators.calendar import fill_calendar
from pricecast.operators.metrics import error_aggregates
from pricecast.operators.prepare import tail_split_column
from pricecast.session import ship_package


def _desc():
    return Window.partitionBy("series_id").orderBy(F.col("date").desc())


def drift_forecast(prices: DataFrame, horizon: int = 30, window: int = 30) -> DataFrame:
    """Straight-line drift from the last n = min(window, rows) closes.

    value at step k = last + k*(last - first)/n (divisor n, not n-1), dated
    origin + k calendar days where origin is the newest date.
    """
    recent = prices.select("series_id", "date", "close", F.row_number().over(_desc()).alias("_rn")).where(
        F.col("_rn") <= window)
    agg = recent.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("close", "date").alias("_first"),
        F.max_by("close", "date").alias("_last"),
        F.max("date").alias("origin_date"),
    )
    steps = agg.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    value = F.col("_last") + F.col("step") * (F.col("_last") - F.col("_first")) / F.col("_n")
    return steps.select("series_id", "origin_date", "step",
                        F.date_add("origin_date", F.col("step")).alias("date"), value.alias("value"))


def forecast_dates(prices: DataFrame, horizon: int = 30) -> DataFrame:
    """Target dates origin + step calendar days, weekends and holidays included."""
    origin = prices.groupBy("series_id").agg(F.max("date").alias("_origin"))
    return origin.select("series_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
                         "_origin").select("series_id", "step", F.date_add("_origin", F.col("step")).alias("date"))


# ---------------------------------------------------------------------------
# Sampled forecasts from a pretrained model (no fitting).


def last_closes(prices: DataFrame, context: int | None) -> DataFrame:
    """Each series' closes, or only the last ``context`` of them."""
    closes = prices.select("series_id", "date", "close")
    if context is None:
        return closes
    return closes.withColumn("_rn", F.row_number().over(_desc())).where(F.col("_rn") <= context).drop("_rn")


def bootstrap_sampled_forecast(prices: DataFrame, horizon: int = 30, samples: int = 20,
                               context: int | None = None, seed: int = 42) -> DataFrame:
    """Sample paths by resampling each series' log returns (a seeded bootstrap).

    For sample s and step k a past return is drawn by hashing (seed, series, s, k),
    and the path compounds the draws from the last close. It needs no trained
    weights, is deterministic under retries, and is an equi-join plus a running
    sum, all in the JVM. It stands in for a pretrained neural sampler. The whole
    history is used unless ``context`` gives a number of last closes. A series
    without a usable return keeps its last close on every path.
    """
    recent = last_closes(prices, context)
    w = by_series("date")
    lr = F.log(ratio(F.col("close"), F.lag("close").over(w)))
    rets = recent.select("series_id", lr.alias("r")).where(F.col("r").isNotNull() & ~F.isnan("r"))
    rets = rets.select("series_id", "r", F.row_number().over(Window.partitionBy("series_id").orderBy("r")).alias("idx"))
    info = recent.groupBy("series_id").agg(F.max("date").alias("origin_date"), F.max_by("close", "date").alias("_last"))
    counts = rets.groupBy("series_id").agg(F.count(F.lit(1)).alias("_m"))
    grid = info.join(counts, "series_id", "left").select(
        "series_id", "origin_date", "_last", "_m",
        F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample_id"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("series_id"), F.col("sample_id"), F.col("step")), F.col("_m")) + 1
    drawn = grid.withColumn("idx", draw.cast("int")).join(rets, ["series_id", "idx"], "left")
    pw = Window.partitionBy("series_id", "sample_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return drawn.select(
        "series_id", F.lit("pretrained").alias("model"), "origin_date",
        F.col("sample_id").cast("int").alias("sample_id"), F.col("step").cast("int").alias("step"),
        (F.col("_last") * F.exp(F.sum(F.coalesce("r", F.lit(0.0))).over(pw))).alias("value"),
    )


SAMPLE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("origin_date", T.DateType()),
    T.StructField("sample_id", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def sampled_forecast_with(prices: DataFrame, predictor: Callable[[np.ndarray, int, int], np.ndarray],
                          horizon: int = 30, samples: int = 20, context: int | None = None) -> DataFrame:
    """Sample paths from a user-supplied pretrained predictor, one series per group.

    ``predictor(closes, horizon, samples)`` returns a ``samples x horizon``
    array. It gets the series' whole history of one close a day, or its last
    ``context`` closes if the predictor reads no more.
    """
    recent = last_closes(prices, context)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        paths = np.asarray(predictor(pdf["close"].to_numpy(dtype="float64"), horizon, samples), dtype="float64")
        s, k = np.meshgrid(np.arange(paths.shape[0]), np.arange(1, paths.shape[1] + 1), indexing="ij")
        return pd.DataFrame({
            "series_id": pdf["series_id"].iloc[0], "model": "pretrained",
            "origin_date": pdf["date"].iloc[-1], "sample_id": s.ravel().astype("int32"),
            "step": k.ravel().astype("int32"), "value": paths.ravel(),
        })

    ship_package(prices.sparkSession)
    return recent.groupBy("series_id").applyInPandas(run, SAMPLE_SCHEMA)


# ---------------------------------------------------------------------------
# Fitted forecaster: direct multi-output ridge regression on scaled closes.

INPUTS = 90
OUTPUTS = 30
TEST_DAYS = 30
VALIDATION_DAYS = 200
MIN_FIT_DAYS = 350
PENALTIES = (1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0)

PARAM_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("penalty", T.DoubleType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("train_examples", T.IntegerType()),
    T.StructField("validation_mse", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("intercept", T.ArrayType(T.DoubleType())),
])


def _windows(x: np.ndarray, ends: np.ndarray, n_in: int, n_out: int):
    idx_in = ends[:, None] + np.arange(-n_in + 1, 1)[None, :]
    idx_out = ends[:, None] + np.arange(1, n_out + 1)[None, :]
    return x[idx_in], x[idx_out]


def _ridge(X: np.ndarray, Y: np.ndarray, penalty: float):
    xm = X.mean(axis=0)
    ym = Y.mean(axis=0)
    Xc = X - xm
    A = Xc.T @ Xc + penalty * len(X) * np.eye(X.shape[1])
    W = np.linalg.solve(A, Xc.T @ (Y - ym))
    return W, ym - xm @ W


def _fit_one(n_in: int, n_out: int, penalties):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pdf["scaled"].to_numpy(dtype="float64")
        split = pdf["split"].to_numpy()
        n_train = int((split == "train").sum())
        n_val_end = n_train + int((split == "validation").sum())
        train_ends = np.arange(n_in - 1, n_train - n_out)
        if len(train_ends) == 0:
            return pd.DataFrame(columns=[f.name for f in PARAM_SCHEMA.fields])
        Xt, Yt = _windows(x, train_ends, n_in, n_out)
        val_ends = np.arange(max(n_train - 1, n_in - 1), n_val_end - n_out)
        best = None
        for p in penalties:
            W, b = _ridge(Xt, Yt, p)
            if len(val_ends):
                Xv, Yv = _windows(x, val_ends, n_in, n_out)
                mse = float(np.mean((Xv @ W + b - Yv) ** 2))
            else:
                mse = float(np.mean((Xt @ W + b - Yt) ** 2))
            if best is None or mse < best[0]:
                best = (mse, p, W, b)
        mse, p, W, b = best
        return pd.DataFrame({
            "series_id": [pdf["series_id"].iloc[0]], "penalty": [p],
            "lo": [float(pdf["lo"].iloc[0])], "hi": [float(pdf["hi"].iloc[0])],
            "train_examples": [len(train_ends)], "validation_mse": [mse],
            "coef": [[list(map(float, W[:, j])) for j in range(W.shape[1])]],
            "intercept": [list(map(float, b))],
        })
    return run


def prepared_series(prices: DataFrame, test: int = TEST_DAYS, validation: int = VALIDATION_DAYS,
                    min_days: int = MIN_FIT_DAYS) -> DataFrame:
    """Calendar-filled closes split by tail and scaled to the training range.

    Series shorter than ``min_days`` calendar days cannot yield one example
    and are left out.
    """
    dense = fill_calendar(prices.select("series_id", "date", "close"))
    rn_desc = F.row_number().over(_desc())
    whole = Window.partitionBy("series_id")
    split = dense.select("series_id", "date", "close", tail_split_column(rn_desc, test, validation).alias("split"),
                         F.count(F.lit(1)).over(whole).alias("_days"))
    train_close = F.when(F.col("split") == "train", F.col("close"))
    ranged = split.where(F.col("_days") >= min_days).select(
        "series_id", "date", "close", "split",
        F.min(train_close).over(whole).alias("lo"), F.max(train_close).over(whole).alias("hi"))
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return ranged.withColumn("scaled", (F.col("close") - F.col("lo")) / span)


def fit_forecaster(prices: DataFrame, n_in: int = INPUTS, n_out: int = OUTPUTS,
                   penalties=PENALTIES, test: int = TEST_DAYS, validation: int = VALIDATION_DAYS) -> DataFrame:
    """One direct ``n_in``-to-``n_out`` ridge model per series, penalty chosen on validation.

    Fitted on the scaled training split only; test rows never reach the fit.
    Returns a parameter table with the scaler kept beside the weights.
    """
    prep = prepared_series(prices, test, validation, min_days=n_in + n_out + test + validation)
    cols = prep.select("series_id", "date", "scaled", "split", "lo", "hi")
    ship_package(prices.sparkSession)
    return cols.groupBy("series_id").applyInPandas(_fit_one(n_in, n_out, penalties), PARAM_SCHEMA)


def apply_forecaster(context: DataFrame, params: DataFrame, n_out: int = OUTPUTS) -> DataFrame:
    """Forecast ``n_out`` steps from each context array and undo the scaling, natively.

    ``context`` has ``series_id``, ``origin_date`` and ``inputs`` (raw closes,
    oldest first); ``params`` is a ``fit_forecaster`` table.
    """
    joined = context.join(params, "series_id")
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    scaled = F.transform("inputs", lambda v: (v - F.col("lo")) / span)
    preds = F.transform(
        F.sequence(F.lit(0), F.lit(n_out - 1)),
        lambda j: F.aggregate(
            F.zip_with(F.col("coef")[j], F.col("_x"), lambda a, b: a * b),
            F.col("intercept")[j], lambda acc, v: acc + v),
    )
    out = joined.select("series_id", "origin_date", "lo", "hi", scaled.alias("_x"), "coef", "intercept")
    out = out.select("series_id", "origin_date", "lo", "hi", F.posexplode(preds).alias("_j", "_p"))
    return out.select(
        "series_id", "origin_date", (F.col("_j") + 1).cast("int").alias("step"),
        F.date_add("origin_date", F.col("_j") + 1).alias("date"),
        (F.col("_p") * span + F.col("lo")).alias("value"),
    )


def weight_rows(params: DataFrame, artifacts: DataFrame) -> DataFrame:
    """A ``fit_forecaster`` table as stored model weights, one row per step, under each series' ``artifact_path``."""
    steps = params.join(artifacts, "series_id").select("artifact_path", "lo", "hi", "intercept", F.posexplode("coef").alias("_step", "weights"))
    return steps.select("artifact_path", (F.col("_step") + 1).cast("int").alias("step"), F.col("lo").alias("scale_min"), F.col("hi").alias("scale_max"),
                        F.col("intercept")[F.col("_step")].alias("intercept"), "weights")


def registered_params(active: DataFrame, weights: DataFrame, n_in: int = INPUTS, n_out: int = OUTPUTS) -> DataFrame:
    """The stored weights of each registered model (series_id, version, artifact_path), as ``apply_forecaster`` takes them.

    A model is left out unless every step has an intercept and ``n_in`` weights, all finite.
    """
    sound = finite("intercept") & (F.size("weights") == n_in) & F.forall("weights", finite) & F.col("step").between(1, n_out)
    models = weights.where(sound).groupBy("artifact_path").agg(
        F.array_sort(F.collect_list(F.struct("step", "intercept", "weights"))).alias("_steps"), F.first("scale_min").alias("lo"), F.first("scale_max").alias("hi"))
    whole = models.where(F.size("_steps") == n_out)
    return active.join(whole, "artifact_path").select("series_id", "version", "lo", "hi", F.col("_steps.weights").alias("coef"), F.col("_steps.intercept").alias("intercept"))


def forecast_context(prices: DataFrame, n_in: int = INPUTS, before: dt.date | None = None) -> DataFrame:
    """The last ``n_in`` calendar-filled closes of each series as an array, oldest first.

    ``before`` (exclusive) cuts the history first, for holdout evaluation.
    """
    p = prices if before is None else prices.where(F.col("date") < F.lit(before))
    dense = fill_calendar(p.select("series_id", "date", "close"))
    recent = dense.select("series_id", "date", "close", F.row_number().over(_desc()).alias("_rn")).where(
        F.col("_rn") <= n_in)
    ctx = recent.groupBy("series_id").agg(
        F.max("date").alias("origin_date"),
        F.count(F.lit(1)).alias("_n"),
        F.transform(F.array_sort(F.collect_list(F.struct("date", "close"))), lambda s: s["close"]).alias("inputs"),
    )
    return ctx.where(F.col("_n") == n_in).drop("_n")


def holdout_context(prices: DataFrame, test: int = TEST_DAYS, n_in: int = INPUTS) -> DataFrame:
    """Contexts ending just before each series' last ``test`` calendar days."""
    dense = fill_calendar(prices.select("series_id", "date", "close"))
    ranked = dense.select("series_id", "date", "close", F.row_number().over(_desc()).alias("_rn"))
    hist = ranked.where((F.col("_rn") > test) & (F.col("_rn") <= test + n_in))
    ctx = hist.groupBy("series_id").agg(
        F.max("date").alias("origin_date"), F.count(F.lit(1)).alias("_n"),
        F.transform(F.array_sort(F.collect_list(F.struct("date", "close"))), lambda s: s["close"]).alias("inputs"))
    return ctx.where(F.col("_n") == n_in).drop("_n")


def holdout_scores(prices: DataFrame, params: DataFrame, test: int = TEST_DAYS, n_in: int = INPUTS) -> DataFrame:
    """Holdout n, MAE, RMSE and MAPE of each fitted model.

    Each series' last ``test`` calendar days are forecast from the ``n_in``
    days before them and paired with its stored closes by date.
    """
    path = apply_forecaster(holdout_context(prices, test, n_in), params)
    pairs = path.join(prices.select("series_id", "date", F.col("close").alias("actual")), ["series_id", "date"])
    return pairs.groupBy("series_id").agg(*error_aggregates("value", "actual"))

