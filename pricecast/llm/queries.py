"""The corpus jobs over a folder of Parquet tables, one function of (spark, root) for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.exact import exact_copies
from pricecast.llm.hard_negatives import mine_hard_negatives
from pricecast.llm.licenses import license_notices
from pricecast.llm.lines import drop_common_lines
from pricecast.llm.near_copies import near_copies
from pricecast.llm.packing import pack_documents
from pricecast.llm.pages import extract_pages
from pricecast.llm.passages import remove_repeated_passages
from pricecast.llm.pieces import decode_pieces, encode_pieces
from pricecast.llm.quality import draw_good_texts
from pricecast.llm.search import rank_texts
from pricecast.llm.shards import shuffled_shards
from pricecast.llm.vectors import near_vectors
from pricecast.sources.tables import read_table

SPACE_RUN = r"[\x20\x09-\x0D]+"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words it had, how many lay in a passage of an earlier document, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace("text", SPACE_RUN, " "))
    return left.select("doc_id", "n_words", "n_removed", sha256(words).alias("kept_sha256"))


def uncommon_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many lines it had, how many other documents hold as well and it lost, and a digest of the rest."""
    left = drop_common_lines(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, which document with an equal text stays, how many share the text, and the text's digest."""
    return exact_copies(read_table(spark, root, "documents"), hash_all=True)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of its SentencePiece ids, and digests of the ids and of the text that they decode to."""
    encoded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "ids")
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_pieces(encoded).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(joined).alias("ids_sha256"),
                                         sha256(F.col("text")).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return extract_pages(read_table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, which document stays for its group of near copies."""
    return near_copies(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per vector, how many others are nearly the same, and the first vector of its group."""
    return near_vectors(read_table(spark, root, "embeddings"))


def quality_draw(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much it resembles documents that are labelled good and not toxic, and whether it stays."""
    return draw_good_texts(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select("doc_id", "log_weight", "kept")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of it is there."""
    return license_notices(read_table(spark, root, "documents"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector and its five nearest of the same label, the nearest of other labels that score a little lower.

    Every seventh vector counts under the next label, as if it had been labelled wrongly, so some hard negatives lie very near.
    """
    vectors = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its shard and its slot there after a shuffle into 16 shards of equal row counts, with its size and a checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(read_table(spark, root, "documents"), 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item, the 20 documents that share its terms most closely, where copies of the item would turn up first."""
    return rank_texts(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
