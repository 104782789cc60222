"""Model input preparation: splits, scaling and sliding training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series
from pricecast.operators.calendar import fill_calendar, fill_forward_backward


def _w():
    return by_series("date")


def _desc():
    return Window.partitionBy("series_id").orderBy(F.col("date").desc())


def _whole():
    return Window.partitionBy("series_id")


def ratio_split_column(train: float = 0.7, validation: float = 0.15):
    """Date order: floor(train*n) train rows, floor(validation*n) validation, the rest test.

    Products are doubles, so 90 rows give 62, 13, 15.
    """
    rn = F.row_number().over(_w())
    n = F.count(F.lit(1)).over(_whole())
    n_train = F.floor(n.cast("double") * F.lit(float(train)))
    n_val = F.floor(n.cast("double") * F.lit(float(validation)))
    return (
        F.when(rn <= n_train, "train")
        .when(rn <= n_train + n_val, "validation")
        .otherwise("test")
    )


def split_by_ratio(prices: DataFrame, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """Each series split 70/15/15 in date order (see ``ratio_split_column``)."""
    return prices.select("series_id", "date", "close", ratio_split_column(train, validation).alias("split"))


def tail_split_column(rn_desc, test: int = 30, validation: int = 200):
    return (
        F.when(rn_desc <= test, "test")
        .when(rn_desc <= test + validation, "validation")
        .otherwise("train")
    )


def split_by_tail(prices: DataFrame, test: int = 30, validation: int = 200) -> DataFrame:
    """The last ``test`` rows test, the ``validation`` before them validation, the rest train."""
    rn_desc = F.row_number().over(_desc())
    return prices.select(
        "series_id", "date", "close", tail_split_column(rn_desc, test, validation).alias("split"))


def minmax_scale(prices: DataFrame, test: int = 30, validation: int = 200) -> DataFrame:
    """Scale close to the training split's range; rows carry ``lo`` and ``hi`` for the inverse.

    Fitted on train rows only (never on validation or test), applied to every
    row without clipping; a zero range divides by 1. Series without train rows
    give no rows. Inverse: close = scaled * (hi - lo) + lo.
    """
    split = split_by_tail(prices, test, validation)
    train_close = F.when(F.col("split") == "train", F.col("close"))
    with_range = split.select(
        "series_id", "date", "close",
        F.min(train_close).over(_whole()).alias("lo"),
        F.max(train_close).over(_whole()).alias("hi"),
    )
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return (
        with_range.where(F.col("lo").isNotNull())
        .select("series_id", "date", "close", ((F.col("close") - F.col("lo")) / span).alias("scaled"),
                "lo", "hi")
    )


def scale_parameters(scaled: DataFrame, version: str | None = None) -> DataFrame:
    """One row of scaling parameters per series and version, for storing beside a fitted model.

    ``version`` defaults to the run time as ``yyyyMMdd_HHmmss``, the registry's
    version format.
    """
    v = F.lit(version) if version is not None else F.date_format(F.current_timestamp(), "yyyyMMdd_HHmmss")
    return scaled.groupBy("series_id").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi")).select(
        "series_id", v.alias("version"), "lo", "hi")


def inverse_scale(df: DataFrame, value: str, params: DataFrame) -> DataFrame:
    """Undo ``minmax_scale`` on a column using stored per-series parameters."""
    span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return df.join(params, "series_id").withColumn(value, F.col(value) * span + F.col("lo"))


def training_windows(prices: DataFrame, inputs: int = 90, horizon: int = 30,
                     test: int = 30, validation: int = 200, value: str = "close") -> DataFrame:
    """Sliding examples of ``inputs`` closes and the next ``horizon`` targets, train days only.

    The series is calendar-filled first. An example ends at train day t when the
    ``inputs`` days up to t and the ``horizon`` days after it are all train days.
    Fixed-size frames keep the work linear in the series length.
    """
    dense = fill_calendar(prices.select("series_id", "date", value), value)
    rn_desc = F.row_number().over(_desc())
    split = dense.select("series_id", "date", value,
                         tail_split_column(rn_desc, test, validation).alias("split"))
    train = split.where(F.col("split") == "train")
    pos = F.row_number().over(_w())
    n_train = F.count(F.lit(1)).over(_whole())
    windows = train.select(
        "series_id", "date",
        pos.alias("_pos"), n_train.alias("_n"),
        F.collect_list(value).over(_w().rowsBetween(-(inputs - 1), 0)).alias("inputs"),
        F.collect_list(value).over(_w().rowsBetween(1, horizon)).alias("targets"),
    )
    return windows.where(
        (F.col("_pos") >= inputs) & (F.col("_pos") + horizon <= F.col("_n"))
    ).select("series_id", F.col("date").alias("end_date"), "inputs", "targets")


def training_sets(features: DataFrame, columns: tuple[str, ...], target: str = "close",
                  train: float = 0.7, validation: float = 0.15) -> tuple[DataFrame, DataFrame]:
    """Model-ready rows and their scaling parameters, per series.

    Each feature is filled forward in date order, then backward for leading
    gaps (so a later value can reach earlier rows, as the model inputs have
    always been built). Rows are split by ratio in date order, and every
    feature is min-max scaled with the minimum and maximum of its series'
    training rows only; a zero range divides by 1.

    Returns ``rows`` (series_id, date, split, the raw ``target`` as
    ``target``, then each feature scaled, in ``columns`` order) and ``params``
    (series_id, feature, lo, hi), both computed from one lineage-cut frame.
    """
    filled = fill_forward_backward(features.select("series_id", "date", *columns), list(columns))
    split = filled.select("*", ratio_split_column(train, validation).alias("split"))
    is_train = F.col("split") == "train"
    ranged = split.select(
        "*",
        *[F.min(F.when(is_train, F.col(c))).over(_whole()).alias(f"_lo_{c}") for c in columns],
        *[F.max(F.when(is_train, F.col(c))).over(_whole()).alias(f"_hi_{c}") for c in columns],
    ).checkpoint()

    def scaled(c: str):
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
        return ((F.col(c) - lo) / span).alias(c)

    rows = ranged.select("series_id", "date", "split", F.col(target).alias("target"), *[scaled(c) for c in columns])
    per_series = ranged.groupBy("series_id").agg(
        *[F.first(f"_lo_{c}").alias(f"_lo_{c}") for c in columns],
        *[F.first(f"_hi_{c}").alias(f"_hi_{c}") for c in columns],
    )
    params = per_series.select(
        "series_id",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"_lo_{c}").alias("lo"), F.col(f"_hi_{c}").alias("hi"))
            for c in columns
        ])),
    )
    return rows, params
