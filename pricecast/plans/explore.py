"""Exploratory and alignment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import align, explore
from pricecast.operators.density import kernel_density
from pricecast.plans.bars import VALID_BARS_SQL
from pricecast.plans.indicators import BOLLINGER_SQL, EMA_SQL, MOMENTUM_SQL, RSI_SQL
from pricecast.sources import tables


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type, NULL count and exact numeric summary of each price column per series."""
    return explore.profile_columns(tables.price_store(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of price columns per series."""
    return explore.correlation_matrix(tables.price_store(spark, root))


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Mean close per calendar month per series, pooling all years."""
    return explore.monthly_seasonality(tables.price_store(spark, root))


def return_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of daily simple returns per series in equal-width bins."""
    return explore.return_histogram(tables.price_store(spark, root), bins)


def return_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of daily returns per series on a fixed grid."""
    return explore.return_density(tables.price_store(spark, root), points)


def class_return_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the daily returns of all series of an asset class; series without an instrument are ``unlisted``."""
    classes = tables.instruments(spark, root).groupBy("series_id").agg(F.min("asset_class").alias("asset_class"))
    returns = explore.simple_returns(tables.price_store(spark, root)).join(classes, "series_id", "left")
    pooled = returns.select(F.coalesce("asset_class", F.lit("unlisted")).alias("asset_class"), "r")
    return kernel_density(pooled, ["asset_class"], "r", points)


def return_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of log returns per series."""
    return explore.return_moments(tables.price_store(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate return quantiles (1% rank error) per series, exact n."""
    return explore.approx_return_quantiles(tables.price_store(spark, root))


def align_macro(spark: SparkSession, root: str) -> DataFrame:
    """DXY, VIX and T10Y closes outer-aligned by date."""
    return align.align_macro(tables.bar_feed(spark, root), tables.instruments(spark, root))


def master_table(spark: SparkSession, root: str) -> DataFrame:
    """Wide per-series table: close, seven as-of macro closes, eight indicators."""
    return align.master_table(tables.price_store(spark, root), tables.bar_feed(spark, root),
                              tables.instruments(spark, root))


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

PROFILE_COLUMNS_SQL = """
WITH l AS (
  SELECT series_id, c.name, c.type, c.value
  FROM price_store, LATERAL (VALUES ('open', 'double', open), ('high', 'double', high), ('low', 'double', low),
                                    ('close', 'double', close), ('volume', 'bigint', volume::DOUBLE)) c(name, type, value))
SELECT series_id, name AS "column", type, count(*) FILTER (WHERE value IS NULL) AS nulls, count(value) AS count,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l GROUP BY series_id, name, type
"""

CORRELATION_MATRIX_SQL = """
WITH l AS (
  SELECT series_id, date, c.name, c.value
  FROM price_store, LATERAL (VALUES ('open', open), ('high', high), ('low', low), ('close', close),
                                    ('volume', volume::DOUBLE)) c(name, value))
SELECT x.series_id, x.name AS a, y.name AS b,
  CASE WHEN regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) > 0
       THEN regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END AS corr
FROM l x JOIN l y ON x.series_id = y.series_id AND x.date = y.date
GROUP BY x.series_id, x.name, y.name
"""

MONTHLY_SEASONALITY_SQL = """
SELECT series_id, month(date)::INT AS month, avg(close) AS mean_close, count(*) AS rows
FROM price_store GROUP BY series_id, month(date)
"""

SIMPLE_RETURNS_SQL = """
SELECT series_id, date, r FROM (
  SELECT series_id, date,
    CASE WHEN lag(close) OVER (PARTITION BY series_id ORDER BY date) <> 0
         THEN close / lag(close) OVER (PARTITION BY series_id ORDER BY date) - 1 END AS r
  FROM price_store) x
WHERE r IS NOT NULL
"""

RETURN_HISTOGRAM_SQL = f"""
WITH r AS ({SIMPLE_RETURNS_SQL}),
s AS (SELECT series_id, min(r) AS lo, max(r) AS hi FROM r GROUP BY series_id),
g AS (SELECT r.r, s.*, (s.hi - s.lo) / 50.0 AS w FROM r JOIN s USING (series_id)),
b0 AS (SELECT *, CASE WHEN hi = lo THEN 1 ELSE least(floor((r - lo) / w)::INT + 1, 50) END AS b0 FROM g),
b AS (
  SELECT series_id,
    CASE WHEN hi = lo THEN 1
         WHEN b0 > 1 AND r < lo + (b0 - 1) * w THEN b0 - 1
         WHEN b0 < 50 AND r >= lo + b0 * w THEN b0 + 1
         ELSE b0 END AS bin
  FROM b0),
c AS (SELECT series_id, bin, count(*) AS n FROM b GROUP BY series_id, bin)
SELECT s.series_id, k.bin::INT AS bin, s.lo + (k.bin - 1) * ((s.hi - s.lo) / 50.0) AS bin_start,
       s.lo + k.bin * ((s.hi - s.lo) / 50.0) AS bin_end, coalesce(c.n, 0)::BIGINT AS count
FROM s CROSS JOIN range(1, 51) k(bin) LEFT JOIN c ON c.series_id = s.series_id AND c.bin = k.bin
"""

RETURN_DENSITY_SQL = f"""
WITH r AS ({SIMPLE_RETURNS_SQL}),
s AS (SELECT series_id, count(*) AS n, stddev_samp(r) AS sd, min(r) AS lo, max(r) AS hi FROM r GROUP BY series_id
      HAVING count(*) >= 2 AND stddev_samp(r) > 0),
g AS (SELECT series_id, n, sd * pow(n::DOUBLE, -0.2) AS h, k.point::INT AS point,
             CASE WHEN k.point = 200 THEN hi ELSE lo + (k.point - 1) * ((hi - lo) / 199.0) END AS x
      FROM s CROSS JOIN range(1, 201) k(point))
SELECT g.series_id, g.point, g.x,
       sum(exp(-pow((g.x - r.r) / g.h, 2) / 2.0)) / g.n * (1 / sqrt(2 * pi())) / g.h AS density
FROM g JOIN r USING (series_id)
GROUP BY g.series_id, g.point, g.x, g.n, g.h
"""

CLASS_RETURN_DENSITY_SQL = f"""
WITH c AS (SELECT series_id, min(asset_class) AS asset_class FROM instruments GROUP BY series_id),
r AS (SELECT coalesce(c.asset_class, 'unlisted') AS asset_class, r FROM ({SIMPLE_RETURNS_SQL}) s LEFT JOIN c USING (series_id)),
s AS (SELECT asset_class, count(*) AS n, stddev_samp(r) AS sd, min(r) AS lo, max(r) AS hi FROM r GROUP BY asset_class
      HAVING count(*) >= 2 AND stddev_samp(r) > 0),
g AS (SELECT asset_class, n, sd * pow(n::DOUBLE, -0.2) AS h, k.point::INT AS point,
             CASE WHEN k.point = 200 THEN hi ELSE lo + (k.point - 1) * ((hi - lo) / 199.0) END AS x
      FROM s CROSS JOIN range(1, 201) k(point))
SELECT asset_class, point, x, sum(exp(-pow((x - r) / h, 2) / 2)) / n / h / sqrt(2 * pi()) AS density
FROM g JOIN r USING (asset_class)
GROUP BY asset_class, point, x, n, h
"""

RETURN_MOMENTS_SQL = """
WITH l AS (
  SELECT series_id, count(*) OVER (PARTITION BY series_id) AS n,
    CASE WHEN lag(close) OVER w <> 0 AND close / lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS lr
  FROM price_store WINDOW w AS (PARTITION BY series_id ORDER BY date))
SELECT series_id, coalesce(avg(lr) FILTER (WHERE lr IS NOT NULL AND NOT isinf(lr) AND NOT isnan(lr)), 0) AS mu,
       coalesce(stddev_pop(lr) FILTER (WHERE lr IS NOT NULL AND NOT isinf(lr) AND NOT isnan(lr)), 0) AS sigma
FROM l GROUP BY series_id HAVING max(n) > 30
"""

ALIGN_MACRO_SQL = f"""
WITH m AS (SELECT i.macro_code, v.date, v.close FROM ({VALID_BARS_SQL}) v JOIN instruments i USING (series_id)
           WHERE i.macro_code IN ('DXY', 'VIX', 'T10Y'))
SELECT date, max(close) FILTER (WHERE macro_code = 'DXY') AS "DXY", max(close) FILTER (WHERE macro_code = 'VIX') AS "VIX",
       max(close) FILTER (WHERE macro_code = 'T10Y') AS "T10Y"
FROM m GROUP BY date
"""

MASTER_TABLE_MACRO_SQL = f"""
WITH m AS (SELECT i.macro_code, v.date, v.close FROM ({VALID_BARS_SQL}) v JOIN instruments i USING (series_id)
           WHERE i.macro_code IS NOT NULL),
own AS (SELECT p.series_id, p.date, p.close FROM price_store p
        WHERE p.series_id NOT IN (SELECT series_id FROM instruments WHERE macro_code IS NOT NULL))
SELECT o.series_id, o.date, o.close,
  (SELECT close FROM m WHERE m.macro_code = 'DXY' AND m.date <= o.date ORDER BY m.date DESC LIMIT 1) AS dxy,
  (SELECT close FROM m WHERE m.macro_code = 'CRUDE' AND m.date <= o.date ORDER BY m.date DESC LIMIT 1) AS crude_oil,
  (SELECT close FROM m WHERE m.macro_code = 'SP500' AND m.date <= o.date ORDER BY m.date DESC LIMIT 1) AS sp500,
  (SELECT close FROM m WHERE m.macro_code = 'USDINR' AND m.date <= o.date ORDER BY m.date DESC LIMIT 1) AS usdinr,
  (SELECT close FROM m WHERE m.macro_code = 'CPI' AND m.date <= o.date ORDER BY m.date DESC LIMIT 1) AS cpi,
  (SELECT close FROM m WHERE m.macro_code = 'T10Y' AND m.date <= o.date ORDER BY m.date DESC LIMIT 1) AS us10y,
  (SELECT close FROM m WHERE m.macro_code = 'VIX' AND m.date <= o.date ORDER BY m.date DESC LIMIT 1) AS vix
FROM own o
"""

MASTER_TABLE_SQL = f"""
SELECT m.*, r.rsi_14 AS rsi14, e.ema_12 AS ema12, e.ema_26 AS ema26,
  CASE WHEN count(m.close) OVER w20 = 20 THEN avg(m.close) OVER w20 END AS sma20,
  CASE WHEN count(m.close) OVER w50 = 50 THEN avg(m.close) OVER w50 END AS sma50,
  b.bb_upper, b.bb_lower, k.momentum_10 AS momentum10
FROM ({MASTER_TABLE_MACRO_SQL}) m
JOIN ({RSI_SQL}) r USING (series_id, date)
JOIN ({EMA_SQL}) e USING (series_id, date)
JOIN ({BOLLINGER_SQL}) b USING (series_id, date)
JOIN ({MOMENTUM_SQL}) k USING (series_id, date)
WINDOW w20 AS (PARTITION BY m.series_id ORDER BY m.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY m.series_id ORDER BY m.date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""
