"""Model registry and run ledger lookups: latest runs, active versions, promotion.

Each is one aggregate per key using ``max_by`` over a composite ordering, so
ties resolve deterministically and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = ("run_id", "started_at", "finished_at", "status", "model_version")
MODEL_KEY = ("series_id", "model_name")


def latest_runs(ledger: DataFrame) -> DataFrame:
    """Per series (NULL forms its own group): the newest run and the newest success.

    Newest is the greatest ``started_at``, ties broken by the larger ``run_id``.
    """
    row = F.struct(*RUN_COLUMNS)
    order = F.struct("started_at", "run_id")
    ok = F.col("status") == "success"
    agg = ledger.groupBy("series_id").agg(
        F.max_by(row, order).alias("latest"),
        F.max_by(F.when(ok, row), F.when(ok, order)).alias("last_success"),
    )
    kinds = F.array(
        F.struct(F.lit("latest").alias("kind"), F.col("latest").alias("r")),
        F.struct(F.lit("last_success").alias("kind"), F.col("last_success").alias("r")),
    )
    return (
        agg.select("series_id", F.explode(kinds).alias("_k"))
        .where(F.col("_k.r").isNotNull())
        .select("series_id", "_k.kind", *[F.col(f"_k.r.{c}").alias(c) for c in RUN_COLUMNS])
    )


def active_model(registry: DataFrame) -> DataFrame:
    """The single active version per (series, model name); NULLs when zero or several."""
    active = F.col("is_active")
    row = F.struct("version", "mae", "rmse", "mape", "artifact_path")
    agg = registry.groupBy(*MODEL_KEY).agg(
        F.count_if(active).alias("active_count"),
        F.max(F.when(active, row)).alias("_a"),
    )
    one = F.col("active_count") == 1
    return agg.select(
        *MODEL_KEY, "active_count",
        *[F.when(one, F.col(f"_a.{c}")).alias(c) for c in ("version", "mae", "rmse", "mape", "artifact_path")],
    )


def promotion_decision(registry: DataFrame) -> DataFrame:
    """Whether each pair's newest inactive candidate replaces the active model.

    Promote when there is no single active model, or the candidate's MAE is
    strictly lower; a NULL MAE counts as infinity on either side.
    """
    active = F.col("is_active")
    cand_row = F.struct("version", "mae", "rmse", "mape", "artifact_path", "registered_at")
    cand_order = F.struct("registered_at", "registry_id")
    agg = registry.groupBy(*MODEL_KEY).agg(
        F.max_by(F.when(~active, cand_row), F.when(~active, cand_order)).alias("_c"),
        F.count_if(active).alias("_n_active"),
        F.max(F.when(active, F.struct("version", "mae"))).alias("_a"),
    ).where(F.col("_c").isNotNull())
    inf = F.lit(float("inf"))
    has_current = F.col("_n_active") == 1
    cand_mae = F.coalesce(F.col("_c.mae"), inf)
    cur_mae = F.coalesce(F.col("_a.mae"), inf)
    promote = ~has_current | (cand_mae < cur_mae)
    return agg.select(
        *MODEL_KEY,
        F.col("_c.version").alias("candidate_version"),
        F.when(has_current, F.col("_a.version")).alias("current_version"),
        promote.alias("promote"),
        F.col("_c.mae").alias("mae"), F.col("_c.rmse").alias("rmse"), F.col("_c.mape").alias("mape"),
        F.col("_c.artifact_path").alias("artifact_path"),
        F.col("_c.registered_at").alias("registered_at"),
    )


VERSION_FORMAT = "yyyyMMdd_HHmmss"


def register_model(registry: DataFrame, batch: DataFrame) -> DataFrame:
    """Registry after adding a batch of new active versions.

    Every existing row of a (series, model name) in the batch is deactivated and
    each batch row is added active, versioned by its ``registered_at``. Both
    happen in the one returned table, so a single write applies them together.
    """
    pairs = batch.select(*MODEL_KEY).distinct().withColumn("_in_batch", F.lit(True))
    old = registry.join(pairs, list(MODEL_KEY), "left").select(
        *[c for c in registry.columns if c != "is_active"],
        F.when(F.col("_in_batch"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    ).select(*registry.columns)
    new = batch.select(
        F.lit(None).cast("bigint").alias("registry_id"),
        *MODEL_KEY,
        F.date_format("registered_at", VERSION_FORMAT).alias("version"),
        "mae", "rmse", "mape", "artifact_path",
        F.lit(True).alias("is_active"),
        "registered_at",
    )
    new = new.withColumn("registry_id", F.xxhash64("series_id", "model_name", "version")
                         .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))
    return old.unionByName(new.select(*registry.columns))
