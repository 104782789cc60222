"""Forecast reports: horizons, currency conversion, formatting and extension.

Report requests are rows, so one plan answers every request at once.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import ratio, round_half_up
from pricecast.operators.asof import asof_latest
from pricecast.operators.calendar import recent_history
from pricecast.operators.explore import return_moments
from pricecast.operators.predictions import at_latest_origin

# Preset report lengths in days; the stored horizon label read is the preset.
PRESET_DAYS = (("1d", 1), ("7d", 7), ("30d", 30), ("1y", 365), ("5y", 1825))
MAX_DAYS = 1825
CUSTOM_LABEL = "30d"
FALLBACK_USD_INR = 83.0
GRAMS_PER_TROY_OUNCE = 31.1035
DEFAULT_WEIGHT_GRAMS = 8.0
WEIGHT_RANGE = (0.1, 1000.0)
CURRENCY_SIGN = "₹"


def resolve_horizon(requests: DataFrame) -> DataFrame:
    """Horizon label and length in days per request.

    Custom lengths are 365*years + 30*months + days (NULL parts as 0), clamped
    to 1..1825, and read the 30-day label.
    """
    preset = F.col("preset")
    custom = (F.lit(365) * F.coalesce("years", F.lit(0)) + F.lit(30) * F.coalesce("months", F.lit(0))
              + F.coalesce("days", F.lit(0)))
    days = F.when(preset == "custom", F.least(F.greatest(custom, F.lit(1)), F.lit(MAX_DAYS)))
    label = F.when(preset == "custom", F.lit(CUSTOM_LABEL))
    for name, d in PRESET_DAYS:
        days = days.when(preset == name, F.lit(d))
        label = label.when(preset == name, F.lit(name))
    return requests.select("request_id", label.alias("horizon"), days.cast("int").alias("days"))


def inr_rates(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.where(F.col("currency") == "INR").select("fetch_id", "fetched_at", "rate")


def fx_with_fallback(requests: DataFrame, fx_rates: DataFrame,
                     fallback: float = FALLBACK_USD_INR) -> DataFrame:
    """The INR rate of the latest fetch not after each request, else the fallback."""
    matched = asof_latest(requests.select("request_id", "requested_at"), "requested_at",
                          inr_rates(fx_rates), "fetched_at", "rate", "fetch_id")
    return matched.select(
        "request_id",
        F.coalesce("asof_value", F.lit(float(fallback))).alias("usd_inr_rate"),
        F.col("asof_value").isNull().alias("is_fallback"),
    )


def clamp_weight(c: Column) -> Column:
    lo, hi = WEIGHT_RANGE
    return F.least(F.greatest(F.coalesce(c, F.lit(DEFAULT_WEIGHT_GRAMS)), F.lit(lo)), F.lit(hi))


def usd_per_ounce_to_local(price: Column, rate: Column, grams: Column) -> Column:
    """price / 31.1035 * rate * grams, in that order."""
    return price / F.lit(GRAMS_PER_TROY_OUNCE) * rate * grams


def latest_rows(stored: DataFrame, horizon: str = "30d") -> DataFrame:
    """All rows of a horizon at each series' latest origin, NULL blends included."""
    rows = stored.where(F.col("horizon") == horizon).select("series_id", "date", "origin_date", "ensemble_pred")
    return at_latest_origin(rows)


def convert_price(requests: DataFrame, stored: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each request's latest 30-day forecast in INR for its weight in grams."""
    fx = fx_with_fallback(requests, fx_rates)
    req = requests.join(fx, "request_id").select(
        "request_id", "series_id", F.col("usd_inr_rate").alias("rate"),
        clamp_weight(F.col("weight_grams")).alias("weight_grams"))
    rows = latest_rows(stored)
    joined = req.join(rows, "series_id")
    return joined.select(
        "request_id", "date",
        usd_per_ounce_to_local(F.col("ensemble_pred"), F.col("rate"), F.col("weight_grams")).alias("price_local"),
        "rate", "weight_grams",
    )


def format_amount(c: Column, sign: str = CURRENCY_SIGN) -> Column:
    """Currency sign, comma thousands separators, two decimals (half away from zero)."""
    return F.concat(F.lit(sign), F.format_number(round_half_up(c, 2), 2))


def format_report(converted: DataFrame) -> DataFrame:
    return converted.where(F.col("price_local").isNotNull()).select(
        "request_id",
        F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        format_amount(F.col("price_local")).alias("amount_text"),
    )


def path_summary(rows: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """First, last, change, percent change (0 when first is 0), min, max and n of a path."""
    agg = rows.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.min_by(value, order).alias("first"),
        F.max_by(value, order).alias("last"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.count(F.lit(1)).alias("n"),
    )
    change = F.col("last") - F.col("first")
    pct = F.when(F.col("first") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * change / F.col("first"))
    return agg.select(key, "first", "last", change.alias("change"), pct.alias("pct_change"),
                      "min", "max", "n")


def forecast_summary_by_request(converted: DataFrame) -> DataFrame:
    return path_summary(converted, "request_id", "date", "price_local")


def price_timeline(prices: DataFrame, stored: DataFrame, history: int = 730,
                   horizon: str = "30d") -> DataFrame:
    """Recent history, then the forecast starting from a repeat of the last actual."""
    hist = recent_history(prices, history)
    fc = latest_rows(stored, horizon).where(F.col("ensemble_pred").isNotNull())
    both = hist.join(fc.select("series_id").distinct(), "series_id", "left_semi")
    last = both.groupBy("series_id").agg(F.max_by("close", "date").alias("value"), F.max("date").alias("date"))
    history_rows = both.select("series_id", F.lit("history").alias("segment"), "date", F.col("close").alias("value"))
    anchor = last.select("series_id", F.lit("forecast").alias("segment"), "date", "value")
    forecast = fc.join(last.select("series_id"), "series_id", "left_semi").select(
        "series_id", F.lit("forecast").alias("segment"), "date", F.col("ensemble_pred").alias("value"))
    return history_rows.unionByName(anchor).unionByName(forecast)


def _uniform(seed: int, *cols: Column, salt: str) -> Column:
    """A deterministic uniform in (0, 1) from a hash of the seed and the keys."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def gaussian(seed: int, *cols: Column) -> Column:
    """Standard normal shock by Box-Muller over two hashed uniforms.

    Unlike ``randn``, the value does not depend on partitioning, so reruns and
    task retries give the same path.
    """
    u1 = _uniform(seed, *cols, salt="u1")
    u2 = _uniform(seed, *cols, salt="u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def forecast_base(stored: DataFrame, horizon_label: str = "30d") -> DataFrame:
    """Each series' latest stored forecast of a horizon without NULLs; ``step`` counts days after its origin."""
    base = latest_rows(stored, horizon_label).where(F.col("ensemble_pred").isNotNull())
    return base.select("series_id", "origin_date", "date", F.col("ensemble_pred").alias("value"),
                       F.datediff("date", "origin_date").alias("step"))


def fallback_moments(base: DataFrame, last_k: int = 14) -> DataFrame:
    """Mean and population deviation of the last ``last_k`` forecast differences,
    each divided by the last forecast; zero with under two values or a zero divisor.
    """
    w = Window.partitionBy("series_id").orderBy(F.col("step").desc())
    tail = base.select("series_id", "step", "value", F.row_number().over(w).alias("_rn")).where(
        F.col("_rn") <= last_k)
    wa = Window.partitionBy("series_id").orderBy("step")
    diffs = tail.select("series_id", "step", "value", (F.col("value") - F.lag("value").over(wa)).alias("_d"),
                        F.max_by("value", "step").over(Window.partitionBy("series_id")).alias("_last"))
    agg = diffs.groupBy("series_id").agg(
        F.avg(ratio(F.col("_d"), F.col("_last"))).alias("mu"),
        F.stddev_pop(ratio(F.col("_d"), F.col("_last"))).alias("sigma"),
    )
    return agg.select("series_id", F.coalesce("mu", F.lit(0.0)).alias("mu"),
                      F.coalesce("sigma", F.lit(0.0)).alias("sigma"))


def extend_forecast(requests: DataFrame, stored: DataFrame, prices: DataFrame, seed: int = 42) -> DataFrame:
    """Each request's stored forecast cut or extended to its length in days.

    The base is the series' latest stored forecast of the request's own horizon:
    the ``1d`` and ``7d`` rows for those presets, the ``30d`` rows for all longer
    ones. Stored values keep their dates; a date without a value repeats the value
    before it, or the first one. No base: the last close repeated. Past the base's last date
    every step multiplies the last value by exp(mu - sigma^2/2 + sigma*z), with mu
    and sigma from the series' log returns when it has more than 30 prices, else
    from the base's own last differences; z is a seeded normal shock per request
    and step. Steps count calendar days after the base's origin.
    """
    label = F.when(F.col("horizon").isin("1d", "7d"), F.col("horizon")).otherwise(F.lit(CUSTOM_LABEL))
    req = requests.select("request_id", "series_id").join(resolve_horizon(requests), "request_id").withColumn("horizon", label)
    bases = [forecast_base(stored, h).withColumn("horizon", F.lit(h)) for h in ("1d", "7d", CUSTOM_LABEL)]
    base = bases[0].unionByName(bases[1]).unionByName(bases[2])
    key = ["series_id", "horizon"]
    base_info = base.groupBy(*key).agg(
        F.max("step").alias("_len"), F.max_by("value", "step").alias("_last_value"),
        F.min_by("value", "step").alias("_first_value"), F.first("origin_date").alias("_origin"))
    last_close = prices.groupBy("series_id").agg(
        F.max_by("close", "date").alias("_close"), F.max("date").alias("_close_date"))
    moments = return_moments(prices).select("series_id", F.col("mu").alias("_mu_r"), F.col("sigma").alias("_sg_r"))
    fallback = fallback_moments(bases[2]).select("series_id", F.col("mu").alias("_mu_f"), F.col("sigma").alias("_sg_f"))
    plan = (
        req.join(base_info, key, "left")
        .join(last_close, "series_id", "left")
        .join(moments, "series_id", "left")
        .join(fallback, "series_id", "left")
    )
    has_base = F.col("_len").isNotNull()
    origin = F.when(has_base, F.col("_origin")).otherwise(F.col("_close_date"))
    mu = F.coalesce("_mu_r", "_mu_f", F.lit(0.0))
    sigma = F.coalesce("_sg_r", "_sg_f", F.lit(0.0))
    steps = plan.where(F.col("days").isNotNull() & (has_base | F.col("_close").isNotNull())).select(
        "request_id", *key, "days", origin.alias("origin_date"), "_len", "_first_value", "_last_value", "_close",
        mu.alias("_mu"), sigma.alias("_sigma"),
        F.explode(F.sequence(F.lit(1), F.col("days"))).alias("step"))
    with_base = steps.join(base.select(*key, "step", F.col("value").alias("_b")), [*key, "step"], "left")
    extended = has_base & (F.col("step") > F.col("_len"))
    z = gaussian(seed, F.col("request_id"), F.col("step"))
    incr = F.when(extended, F.col("_mu") - F.col("_sigma") * F.col("_sigma") / 2.0 + F.col("_sigma") * z)
    w = Window.partitionBy("request_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce(incr, F.lit(0.0))).over(w)
    stored_value = F.coalesce(F.last("_b", ignorenulls=True).over(w), F.col("_first_value"))
    value = (
        F.when(~has_base, F.col("_close"))
        .when(~extended, stored_value)
        .otherwise(F.col("_last_value") * F.exp(cum))
    )
    return with_base.select(
        "request_id", "series_id", "step",
        F.date_add("origin_date", F.col("step")).alias("date"),
        value.alias("value"),
        extended.alias("is_extended"),
    )


def forecast_report(requests: DataFrame, stored: DataFrame, prices: DataFrame, fx_rates: DataFrame,
                    seed: int = 42) -> DataFrame:
    """A dated forecast of each request's length, converted to local currency per weight."""
    path = extend_forecast(requests, stored, prices, seed)
    fx = fx_with_fallback(requests, fx_rates)
    req = requests.join(fx, "request_id").select(
        "request_id", F.col("usd_inr_rate").alias("rate"), "is_fallback",
        clamp_weight(F.col("weight_grams")).alias("weight_grams"))
    out = path.join(req, "request_id")
    local = usd_per_ounce_to_local(F.col("value"), F.col("rate"), F.col("weight_grams"))
    return out.select(
        "request_id", "series_id", "step", "date", F.col("value").alias("price_usd_oz"),
        local.alias("price_local"), "rate", "is_fallback", "weight_grams", "is_extended",
        format_amount(local).alias("amount_text"),
    )


def request_prices(requests: DataFrame, stored: DataFrame, prices: DataFrame, fx_rates: DataFrame,
                   seed: int = 42) -> DataFrame:
    """Each request's forecast prices, one row per date of its length, for its weight and exchange rate.

    ``known_price`` converts the stored forecast of the request's own horizon (30
    days for longer ones) on its own date; dates without a value are left out. Past
    the stored path ``known_price`` is NULL, and ``forecast_price`` continues with a
    seeded random walk that all requests of a series share. Without a stored path,
    the latest close is repeated. The walk is made once per series and horizon, as
    long as its longest request. Repeated requests count once.
    """
    unique = requests.dropDuplicates(["request_id"])
    label = F.when(F.col("horizon").isin("1d", "7d"), F.col("horizon")).otherwise(F.lit(CUSTOM_LABEL))
    req = (
        unique.select("request_id", "series_id", "weight_grams")
        .join(resolve_horizon(unique).where("days IS NOT NULL"), "request_id")
        .join(fx_with_fallback(unique, fx_rates), "request_id")
        .select("request_id", "series_id", label.alias("horizon"), "days", "usd_inr_rate",
                clamp_weight(F.col("weight_grams")).alias("weight_grams")))
    key = ["series_id", "horizon"]
    longest = req.groupBy(*key).agg(F.max("days").alias("_longest"))
    rows = functools.reduce(DataFrame.unionByName, [
        latest_rows(stored, h).withColumn("horizon", F.lit(h)) for h in ("1d", "7d", CUSTOM_LABEL)])
    info = rows.groupBy(*key).agg(
        F.max("origin_date").alias("_origin"), F.max("date").alias("_end"),
        F.max_by(F.col("ensemble_pred"), F.when(F.col("ensemble_pred").isNotNull(), F.col("date"))).alias("_last"))
    closes = prices.where(F.col("close").isNotNull()).groupBy("series_id").agg(
        F.max("date").alias("_close_date"), F.max_by("close", "date").alias("_close"))

    known = rows.where(F.col("ensemble_pred").isNotNull()).select(
        *key, F.datediff("date", "origin_date").alias("step"), "date", F.col("ensemble_pred").alias("_value"),
        F.lit(True).alias("_known"))
    moments = return_moments(prices).select("series_id", "mu", "sigma")
    tail = info.join(longest, key).where("_last IS NOT NULL AND date_add(_origin, _longest) > _end").join(
        moments, "series_id", "left")
    tail = tail.select(*key, "_origin", "_last", F.coalesce("mu", F.lit(0.0)).alias("mu"), F.coalesce("sigma", F.lit(0.0)).alias("sigma"),
                       F.explode(F.sequence(F.datediff("_end", "_origin") + 1, F.col("_longest"))).alias("step"))
    walk = F.sum(F.col("mu") - F.col("sigma") * F.col("sigma") / 2.0 + F.col("sigma") * gaussian(
        seed, F.col("series_id"), F.col("step"))).over(Window.partitionBy(*key).orderBy("step"))
    walked = tail.select(*key, "step", F.date_add("_origin", F.col("step")).alias("date"),
                         (F.col("_last") * F.exp(walk)).alias("_value"), F.lit(False).alias("_known"))
    repeated = longest.join(info, key, "left_anti").join(closes, "series_id").select(
        *key, F.explode(F.sequence(F.lit(1), F.col("_longest"))).alias("step"), "_close_date", "_close").select(
        *key, "step", F.date_add("_close_date", F.col("step")).alias("date"), F.col("_close").alias("_value"),
        F.lit(True).alias("_known"))

    path = known.unionByName(walked).unionByName(repeated)
    price = usd_per_ounce_to_local(F.col("_value"), F.col("usd_inr_rate"), F.col("weight_grams"))
    return req.join(path, key).where(F.col("step").between(1, F.col("days"))).select(
        "request_id", "date", price.alias("forecast_price"), F.when(F.col("_known"), price).alias("known_price"),
        "weight_grams", "usd_inr_rate")
