"""Technical indicators over daily closes, per series.

Rolling frames count rows, not days, and a rolling value exists only once the
frame holds its full count of non-NULL inputs. All rolling work is native
window functions over one ``(series_id ORDER BY date)`` specification, so Spark
plans a single exchange and sort for all of them.

Exponential averages are recurrences that no built-in function computes. They are
running sums over blocks of rows, linked from block to block, in the same
partitioning as all other windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series, ratio


def _w():
    return by_series("date")


def frame(n: int):
    """The current row and the n-1 rows before it."""
    return _w().rowsBetween(-(n - 1), 0)


def rolling_mean(c: Column | str, n: int) -> Column:
    """Trailing mean over n rows, NULL until the frame holds n non-NULL values."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(x).over(frame(n)) == n, F.avg(x).over(frame(n)))


def rolling_std(c: Column | str, n: int) -> Column:
    """Trailing sample standard deviation over n rows, NULL until the frame is full."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(x).over(frame(n)) == n, F.stddev_samp(x).over(frame(n)))


def prev(c: str, k: int = 1) -> Column:
    return F.lag(c, k).over(_w())


def rsi_from_means(gain: Column, loss: Column) -> Column:
    """100 - 100/(1 + G/L); 100 when only gains, NULL when flat or undefined."""
    return (
        F.when(gain.isNull() | loss.isNull(), F.lit(None).cast("double"))
        .when(loss == 0, F.when(gain > 0, F.lit(100.0)))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    )


def rsi_column(n: int = 14, strict: bool = False) -> Column:
    """RSI with simple means of gains and losses over n rows.

    The default counts the first difference as 0, so a value exists from row n;
    ``strict`` leaves it missing, so values start at row n + 1.
    """
    d = F.col("close") - prev("close")
    if not strict:
        d = F.coalesce(d, F.lit(0.0))
    gain = rolling_mean(F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))), n)
    loss = rolling_mean(F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0))), n)
    return rsi_from_means(gain, loss)


def true_range() -> Column:
    """Largest available of high-low, |high-prev close|, |low-prev close|; NULL if none."""
    pc = prev("close")
    return F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - pc),
        F.abs(F.col("low") - pc),
    )


def sma(prices: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Trailing simple moving averages of close, ``sma_<n>``."""
    return prices.select(
        "series_id", "date", "close",
        *[rolling_mean("close", n).alias(f"sma_{n}") for n in spans],
    )


def rsi(prices: DataFrame, n: int = 14) -> DataFrame:
    return prices.select("series_id", "date", "close", rsi_column(n).alias(f"rsi_{n}"))


def rsi_strict(prices: DataFrame, n: int = 14) -> DataFrame:
    """Legacy RSI: the first difference is missing, so values start at row n + 1."""
    return prices.select("series_id", "date", "close", rsi_column(n, strict=True).alias("rsi"))


def bollinger(prices: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Mean plus and minus k sample deviations over n rows."""
    mid = rolling_mean("close", n)
    sd = rolling_std("close", n)
    return prices.select(
        "series_id", "date", "close",
        mid.alias("bb_middle"),
        (mid + F.lit(k) * sd).alias("bb_upper"),
        (mid - F.lit(k) * sd).alias("bb_lower"),
    )


def atr(prices: DataFrame, n: int = 14) -> DataFrame:
    """Average true range: the simple mean of n true ranges, all present."""
    tr = prices.select("series_id", "date", true_range().alias("tr"))
    return tr.select("series_id", "date", "tr", rolling_mean("tr", n).alias(f"atr_{n}"))


def momentum(prices: DataFrame, n: int = 10) -> DataFrame:
    return prices.select(
        "series_id", "date", "close", (F.col("close") - prev("close", n)).alias(f"momentum_{n}"))


def log_ratio(num: Column, den: Column) -> Column:
    r = ratio(num, den)
    return F.when(r > 0, F.log(r))


def returns(prices: DataFrame) -> DataFrame:
    """Difference, simple return and log return against the previous row."""
    pc = prev("close")
    return prices.select(
        "series_id", "date", "close",
        (F.col("close") - pc).alias("diff"),
        (ratio("close", pc) - F.lit(1.0)).alias("simple_return"),
        log_ratio(F.col("close"), pc).alias("log_return"),
    )


# ---------------------------------------------------------------------------
# Exponential averages: a recurrence, computed in blocks whose links are negligible beyond the block before.

EMA_SPANS = (9, 12, 20, 26)
#: A value counts for less than exp(-60) of itself one block later, far below what a double can tell.
FADED = 60.0
#: Weights within a block stay below exp(600), which a double can hold.
LARGEST = 600.0


def exponential_means(prices: DataFrame, means: dict[str, tuple[str, int]]) -> DataFrame:
    """Add exponential means by name, each of a column and with a span, seeded by the series' first value.

    y[t] = (1-a) y[t-1] + a x[t] with a = 2/(span+1). Within a block of rows that is a running sum with growing weights. What lies before the block reaches
    it through the last mean of the block before, and what lies before that has faded. The columns must not be NULL. All windows
    use the same partitioning by series.
    """
    slowest, fastest = (1 - 2 / (pick(span for _, span in means.values()) + 1) for pick in (max, min))
    rows = math.ceil(FADED / -math.log(slowest))
    if rows * -math.log(max(fastest, 1e-300)) > LARGEST:
        middle = sorted(span for _, span in means.values())[len(means) // 2]
        quick = {name: mean for name, mean in means.items() if mean[1] < middle}
        if not quick or fastest <= 0:
            raise ValueError("a span of 1 is the value itself, and spans must be whole numbers above 1")
        return exponential_means(exponential_means(prices, quick), {name: mean for name, mean in means.items() if name not in quick})
    place = F.row_number().over(_w()) - 1
    placed = prices.withColumns({"_block": F.floor(place / F.lit(rows)), "_place": place % rows})
    within = Window.partitionBy("series_id", "_block").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("series_id").orderBy("_block").rangeBetween(-1, -1)
    seed = (F.col("_block") == 0) & (F.col("_place") == 0)
    fade = {name: math.log(1 - 2 / (span + 1)) for name, (_, span) in means.items()}

    def own(name: str) -> Column:
        value, span = means[name]
        weight = F.when(seed, F.lit(1.0)).otherwise(F.lit(2 / (span + 1)))
        return F.sum(weight * F.col(value) * F.exp(F.col("_place") * -fade[name])).over(within) * F.exp(F.col("_place") * fade[name])

    local = placed.withColumns({f"_own_{name}": own(name) for name in means})
    linked = local.withColumns({name: F.col(f"_own_{name}") + F.coalesce(
        F.max_by(f"_own_{name}", "_place").over(before) * F.exp((F.col("_place") + 1) * fade[name]), F.lit(0.0)) for name in means})
    return linked.select(*prices.columns, *means)


def with_recurrences(prices: DataFrame, spans: tuple[int, ...] = EMA_SPANS,
                     macd_spans: tuple[int, int, int] | None = (12, 26, 9)) -> DataFrame:
    """Add ``ema_<s>`` columns (and ``macd``, ``macd_signal``); every row must have a close."""
    if macd_spans is None:
        return exponential_means(prices, {f"ema_{s}": ("close", s) for s in spans})
    fast, slow, signal = macd_spans
    means = {f"ema_{s}": ("close", s) for s in spans} | {"_fast": ("close", fast), "_slow": ("close", slow)}
    line = F.col("_fast") - F.col("_slow")
    if signal in (fast, slow):
        out = exponential_means(exponential_means(prices, means).withColumn("macd", line), {"macd_signal": ("macd", signal)})
        return out.drop("_fast", "_slow")
    out = exponential_means(prices, means | {"_signal": ("close", signal)})
    smoothed = mean_of_mean("_fast", fast, "_signal", signal) - mean_of_mean("_slow", slow, "_signal", signal)
    return out.withColumns({"macd": line, "macd_signal": smoothed}).drop("_fast", "_slow", "_signal")


def mean_of_mean(inner: str, inner_span: int, outer: str, outer_span: int) -> Column:
    """The exponential mean of an exponential mean, from the means that both spans give of the values themselves.

    Smoothing twice with different spans weights past values by a difference of two fading powers, so it is a mix of the two simple means.
    """
    a, b = 2 / (inner_span + 1), 2 / (outer_span + 1)
    return (F.col(inner) * (b * (1 - a)) - F.col(outer) * (a * (1 - b))) / (b - a)


def ema(prices: DataFrame, spans: tuple[int, ...] = EMA_SPANS) -> DataFrame:
    """EMAs of close seeded by the first close, no warm-up."""
    base = prices.select("series_id", "date", "close")
    return with_recurrences(base, spans, None).select(
        "series_id", "date", "close", *[f"ema_{s}" for s in spans])


def macd(prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line (EMA fast minus EMA slow) and its signal EMA; both 0 at row 1."""
    base = prices.select("series_id", "date", "close")
    return with_recurrences(base, (), (fast, slow, signal)).select(
        "series_id", "date", "close", "macd", "macd_signal")


INDICATOR_COLUMNS = (
    "sma_7", "sma_30", "rsi_14", "macd", "macd_signal", "bb_upper", "bb_lower", "atr_14",
)


def indicator_frame(prices: DataFrame) -> DataFrame:
    """Every stored indicator on every row, undefined ones NULL."""
    base = prices.select("series_id", "date", "close", "high", "low")
    rec = with_recurrences(base, (), (12, 26, 9))
    mid = rolling_mean("close", 20)
    sd = rolling_std("close", 20)
    tr = true_range()
    return rec.select(
        "series_id", "date", "close",
        rolling_mean("close", 7).alias("sma_7"),
        rolling_mean("close", 30).alias("sma_30"),
        rsi_column(14).alias("rsi_14"),
        "macd", "macd_signal",
        (mid + 2.0 * sd).alias("bb_upper"),
        (mid - 2.0 * sd).alias("bb_lower"),
        F.when(F.count(tr).over(frame(14)) == 14, F.avg(tr).over(frame(14))).alias("atr_14"),
    )


def indicator_table(prices: DataFrame) -> DataFrame:
    """The stored indicator set, only rows where close and all nine are defined."""
    cols = ("close",) + INDICATOR_COLUMNS
    return indicator_frame(prices).dropna(subset=list(cols))


def close_indicator_table(prices: DataFrame) -> DataFrame:
    """Legacy close-only set: SMA 20 and 50, EMA 20, strict RSI, MACD line; complete rows."""
    base = prices.select("series_id", "date", "close")
    rec = with_recurrences(base, (12, 20, 26), None)
    out = rec.select(
        "series_id", "date", "close",
        rolling_mean("close", 20).alias("sma_20"),
        rolling_mean("close", 50).alias("sma_50"),
        "ema_20",
        rsi_column(14, strict=True).alias("rsi"),
        (F.col("ema_12") - F.col("ema_26")).alias("macd"),
    )
    return out.dropna(subset=["sma_20", "sma_50", "ema_20", "rsi", "macd"])


def master_indicators(prices: DataFrame, with_range: bool = False) -> DataFrame:
    """The indicator columns of the wide master table, per series and date.

    ``with_range`` also adds the Bollinger middle band and the 14-row average
    true range (which needs ``high`` and ``low``), in the same window pass.
    """
    base = prices.select("series_id", "date", "close", *(("high", "low") if with_range else ()))
    rec = with_recurrences(base, (12, 26), None)
    mid = rolling_mean("close", 20)
    sd = rolling_std("close", 20)
    extra = []
    if with_range:
        tr = true_range()
        extra = [
            mid.alias("bb_middle"),
            F.when(F.count(tr).over(frame(14)) == 14, F.avg(tr).over(frame(14))).alias("atr14"),
        ]
    return rec.select(
        "series_id", "date", "close",
        rsi_column(14).alias("rsi14"),
        F.col("ema_12").alias("ema12"),
        F.col("ema_26").alias("ema26"),
        rolling_mean("close", 20).alias("sma20"),
        rolling_mean("close", 50).alias("sma50"),
        (mid + 2.0 * sd).alias("bb_upper"),
        (mid - 2.0 * sd).alias("bb_lower"),
        (F.col("close") - prev("close", 10)).alias("momentum10"),
        *extra,
    )


def changed_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Series whose stored rows differ between two versions of the price table."""
    cols = ["series_id", "date", "open", "high", "low", "close", "volume"]
    a = before.select(*cols)
    b = after.select(*cols)
    return a.exceptAll(b).unionByName(b.exceptAll(a)).select("series_id").distinct()


def incremental_indicator_table(prices: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The indicator table with each series' newest price ``updated_at`` as ``prices_updated_at``.

    Given the table a previous build stored, only series whose prices were
    updated since (or that are new) are recomputed; other series keep their
    stored rows, and series no longer priced are dropped. Without one, every
    series is computed.
    """
    stamps = prices.groupBy("series_id").agg(F.max("updated_at").alias("prices_updated_at"))
    if stored is None:
        return indicator_table(prices).join(stamps, "series_id")
    seen = stored.groupBy("series_id").agg(F.max("prices_updated_at").alias("_seen"))
    changed = stamps.join(seen, "series_id", "left").where(
        F.col("_seen").isNull() | (F.col("prices_updated_at") > F.col("_seen"))).select("series_id")
    fresh = indicator_table(prices.join(changed, "series_id", "left_semi")).join(stamps, "series_id")
    kept = stored.join(changed, "series_id", "left_anti").join(stamps.select("series_id"), "series_id", "left_semi")
    return kept.unionByName(fresh.select(*kept.columns))


def refresh_indicators(prices: DataFrame, stored: DataFrame | None,
                       changed: DataFrame | None) -> DataFrame:
    """Indicator table after recomputing only the changed series.

    A late or corrected bar changes every later EMA value of its series, so a
    changed series is recomputed whole; untouched series keep their stored rows.
    """
    if stored is None or changed is None:
        return indicator_table(prices)
    fresh = indicator_table(prices.join(changed, "series_id", "left_semi"))
    kept = stored.join(changed, "series_id", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
