"""Prepare a corpus for training: drop poor texts, common lines, near copies and repeated passages, then pack sequences.

Each stage is a function of (spark, docs, root). It gets what the stage before it left, and ``run`` writes its result before the
next one starts, so a failure costs one stage at most and every stage plans over a stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.lines import drop_common_lines
from pricecast.llm.near_copies import near_copies
from pricecast.llm.packing import pack_documents
from pricecast.llm.passages import remove_repeated_passages
from pricecast.llm.quality import only_good_texts
from pricecast.session import new_output_path
from pricecast.sources.sinks import write_table
from pricecast.sources.tables import read_table


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` as the texts are now."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents, and those that don't resemble the ones labelled good."""
    return only_good_texts(docs, read_table(spark, root, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that several documents share from all but one of them."""
    return _with_length(drop_common_lines(docs), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    kept = near_copies(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop passages that an earlier document holds, and documents of which nothing is left."""
    left = remove_repeated_passages(docs)
    return _with_length(left.where("n_removed = 0 or n_removed < n_words"), docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences with an even mix of sources."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep good texts", keep_good_texts),
    ("drop shared lines", drop_shared_lines),
    ("keep one of near copies", keep_one_of_near_copies),
    ("drop repeated passages", drop_repeated_passages),
    ("pack sequences", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), new_output_path(spark, name.replace(" ", "-")))
    return docs
