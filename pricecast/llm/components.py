"""Connected components of links, in rounds of joins and groupings over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.session import new_output_path
from pricecast.sources.sinks import write_table


def component_ids(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b) that isn't the smallest of its component, which ``component`` names.

    Each round hangs the larger neighbours of every id, then its smaller ones, on the smallest of them, until each component
    is a star around its smallest id. The number of rounds grows with the logarithm of the longest chain. Tables are
    written between rounds, so joins can split an id with very many links.
    """
    spark = links.sparkSession

    def saved(rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows, new_output_path(spark, name))

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    edges = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "links")
    before = state(edges)
    while before[0]:
        sides = edges.select(F.col("low").alias("id"), F.col("high").alias("other")).unionByName(
            edges.select(F.col("high").alias("id"), F.col("low").alias("other")))
        least = saved(sides.groupBy("id").agg(F.least("id", F.min("other")).alias("least")), "least")
        edges = saved(edges.join(least, edges["low"] == least["id"]).select("high", F.col("least").alias("low")).distinct(), "links")
        least = saved(edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("least")), "least")
        moved = edges.join(least, edges["high"] == least["id"]).where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = saved(least.select(F.col("id").alias("high"), F.col("least").alias("low")).unionByName(moved).distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
