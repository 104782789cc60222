"""As-of lookups: the latest right-side value at or before each left-side time.

Spark has no as-of join. The time line is cut into buckets (hours by default);
within a bucket a window over the union of both sides carries the latest
right value forward, and a small per-bucket table (one row per bucket that
holds data, bounded by the time span, not by the data) carries values across
bucket boundaries. No unpartitioned window ever touches the fact rows, and a
busy day is spread over its hours. The bucket size never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, left_time: str, right: DataFrame, right_time: str,
                value: str, tiebreak: str, keys: tuple[str, ...] = (),
                bucket: str = "hour") -> DataFrame:
    """Attach to each left row the ``value`` of the latest right row with time <= left time.

    Right rows without a value are skipped, so the result is the latest known
    value. Right-side ties on time go to the larger ``tiebreak``. Returns the
    left rows with ``asof_value`` (NULL when no right row qualifies). ``keys``
    optionally restricts matches to equal key values.
    """
    lt = F.col("_t")
    r = right.where(F.col(value).isNotNull()).select(
        *keys, F.col(right_time).alias("_t"), F.col(tiebreak).alias("_tb"),
        F.col(value).alias("_v"), F.lit(0).alias("_side"))
    left_cols = left.columns
    l_tagged = left.select("*", F.col(left_time).alias("_t"), F.lit(None).cast(r.schema["_tb"].dataType).alias("_tb"),
                           F.lit(None).cast(r.schema["_v"].dataType).alias("_v"), F.lit(1).alias("_side"))
    r_full = r
    for c in left_cols:
        if c not in keys:
            r_full = r_full.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    both = l_tagged.unionByName(r_full)
    both = both.withColumn("_bucket", F.date_trunc(bucket, lt))
    order = [F.col("_t"), F.col("_side"), F.col("_tb")]
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.select("*", F.last("_v", ignorenulls=True).over(w).alias("_in")).where(F.col("_side") == 1)
    per_bucket = r.withColumn("_bucket", F.date_trunc(bucket, F.col("_t"))).groupBy(*keys, "_bucket").agg(
        F.max_by("_v", F.struct("_t", "_tb")).alias("_bv"))
    # Left buckets without right rows still need the carry from earlier buckets.
    left_buckets = inside.select(*keys, "_bucket").distinct()
    all_buckets = left_buckets.join(per_bucket.select(*keys, "_bucket"), [*keys, "_bucket"], "full_outer")
    bw_all = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = all_buckets.join(per_bucket, [*keys, "_bucket"], "left").select(
        *keys, "_bucket", F.last("_bv", ignorenulls=True).over(bw_all).alias("_carry"))
    out = inside.join(carry_all, [*keys, "_bucket"], "left")
    return out.select(*left_cols, F.coalesce("_in", "_carry").alias("asof_value"))
