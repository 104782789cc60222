"""Run ledger and model registry queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import ledger, registry
from pricecast.plans.members import FORECAST_GATE_SQL
from pricecast.session import new_output_path
from pricecast.sources import sinks, tables


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Newest run and newest successful run per series."""
    return registry.latest_runs(tables.run_ledger(spark, root))


def active_model(spark: SparkSession, root: str) -> DataFrame:
    """The single active version per series and model name."""
    return registry.active_model(tables.model_registry(spark, root))


def promotion_decision(spark: SparkSession, root: str) -> DataFrame:
    """Whether each pair's newest candidate replaces the active model."""
    return registry.promotion_decision(tables.model_registry(spark, root)).select(
        "series_id", "model_name", "candidate_version", "current_version", "promote")


def register_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Registry after registering the promoted candidates, written in one write."""
    reg = tables.model_registry(spark, root)
    batch = registry.promotion_decision(reg).where("promote")
    table = sinks.write_table(registry.register_model(reg, batch), out or new_output_path(spark, "registry"))
    return table.select("series_id", "model_name", "version", "is_active", "mae", "artifact_path")


def redact_errors(spark: SparkSession, root: str) -> DataFrame:
    """Run errors with configured secrets removed, cut to 2000 and 200 characters."""
    return ledger.redact_errors(tables.run_ledger(spark, root), tables.secret_terms(spark, root))


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

LATEST_RUNS_SQL = """
SELECT series_id, 'latest' AS kind, run_id, started_at, finished_at, status, model_version FROM run_ledger
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY started_at DESC, run_id DESC) = 1
UNION ALL
SELECT series_id, 'last_success' AS kind, run_id, started_at, finished_at, status, model_version FROM run_ledger
WHERE status = 'success'
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY started_at DESC, run_id DESC) = 1
"""

ACTIVE_MODEL_SQL = """
SELECT series_id, model_name, count(*) FILTER (WHERE is_active) AS active_count,
  CASE WHEN count(*) FILTER (WHERE is_active) = 1 THEN max(version) FILTER (WHERE is_active) END AS version,
  CASE WHEN count(*) FILTER (WHERE is_active) = 1 THEN max(mae) FILTER (WHERE is_active) END AS mae,
  CASE WHEN count(*) FILTER (WHERE is_active) = 1 THEN max(rmse) FILTER (WHERE is_active) END AS rmse,
  CASE WHEN count(*) FILTER (WHERE is_active) = 1 THEN max(mape) FILTER (WHERE is_active) END AS mape,
  CASE WHEN count(*) FILTER (WHERE is_active) = 1 THEN max(artifact_path) FILTER (WHERE is_active) END AS artifact_path
FROM model_registry GROUP BY series_id, model_name
"""

PROMOTION_DECISION_SQL = f"""
WITH c AS (
  SELECT * FROM model_registry WHERE NOT is_active
  QUALIFY row_number() OVER (PARTITION BY series_id, model_name ORDER BY registered_at DESC, registry_id DESC) = 1),
a AS ({ACTIVE_MODEL_SQL})
SELECT c.series_id, c.model_name, c.version AS candidate_version, a.version AS current_version,
  a.version IS NULL OR coalesce(c.mae, 'inf'::DOUBLE) < coalesce(a.mae, 'inf'::DOUBLE) AS promote
FROM c LEFT JOIN a USING (series_id, model_name)
"""

REGISTER_MODEL_SQL = f"""
WITH b AS (
  SELECT c.* FROM (
    SELECT * FROM model_registry WHERE NOT is_active
    QUALIFY row_number() OVER (PARTITION BY series_id, model_name ORDER BY registered_at DESC, registry_id DESC) = 1) c
  JOIN ({PROMOTION_DECISION_SQL}) d USING (series_id, model_name) WHERE d.promote)
SELECT r.series_id, r.model_name, r.version,
       CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.series_id = r.series_id AND b.model_name = r.model_name)
            THEN false ELSE r.is_active END AS is_active,
       r.mae, r.artifact_path
FROM model_registry r
UNION ALL
SELECT series_id, model_name, strftime(registered_at, '%Y%m%d_%H%M%S') AS version, true AS is_active, mae, artifact_path
FROM b
"""

REDACT_ERRORS_SQL = """
WITH s AS (SELECT list(secret ORDER BY term_id) AS secrets FROM secret_terms WHERE length(secret) > 0),
r AS (SELECT run_id, list_reduce(list_prepend(error, coalesce(s.secrets, []::VARCHAR[])),
                                 lambda acc, x: replace(acc, x, '***')) AS e
      FROM run_ledger, s WHERE error IS NOT NULL)
SELECT run_id, substring(e, 1, 2000) AS error_stored, substring(e, 1, 200) AS error_display FROM r
"""

RUN_OUTCOMES_SQL = f"""
WITH g AS ({FORECAST_GATE_SQL.replace("FROM member_forecasts", "FROM (SELECT * FROM member_forecasts QUALIFY origin_date = max(origin_date) OVER (PARTITION BY series_id)) lm")}),
c AS (SELECT series_id, count(*) AS n FROM price_store GROUP BY series_id)
SELECT 'run-0001' AS run_id, g.series_id, CASE WHEN g.ok THEN 'success' ELSE 'failed' END AS status,
       coalesce(c.n, 0) AS records_processed, CASE WHEN g.ok THEN 38 ELSE 0 END AS predictions_generated
FROM g LEFT JOIN c USING (series_id)
"""
