"""Find exact copies by refining groups: by length, then by a hash of the first characters, then by a hash of the whole text.

Texts are equal if they are the same after each run of ASCII white space is replaced by one space. Only small rows are
shuffled, never texts. The second pass over the texts hashes a whole text only if its length and beginning are shared. It
learns that from a bitmap of fixed size, which is broadcast; two groups on one bit merely hash some texts that need not be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.chunks import column
from pricecast.session import new_output_path
from pricecast.sources.sinks import write_table

PREFIX_CHARS = 64
#: The bitmap has so many bits (2 MB), whatever the size of the input.
BITS = 1 << 24
#: Every white-space run but a single space, which stays as it is.
_ODD_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ODD_SPACE, " ")


def _bit_of(n_chars: Column, prefix: Column) -> Column:
    """A bit number from 1 to BITS for texts of this length and beginning."""
    return F.pmod(F.xxhash64(n_chars, prefix), F.lit(BITS)) + 1


def crowded_bits(sizes: DataFrame) -> DataFrame:
    """The bitmap of (length, prefix hash) groups with several rows: at most BITS / 32768 rows of 4 KB."""
    by_length = sizes.groupBy("n_chars", "prefix").agg(F.count(F.lit(1)).alias("rows"))
    crowded = by_length.where("rows > 1").select(_bit_of(F.col("n_chars"), F.col("prefix")).alias("bit"))
    return crowded.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """One row for each row of ``docs``: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest key among the rows with an equal text, and ``kept`` says that it is the row's own.
    ``text_sha256`` is the lower-case hex digest of the normalised text in UTF-8; it is null for texts that proved unique
    early, unless ``hash_all`` is set. Null texts count as empty, and so equal each other. Rows that repeat a key with an equal text each
    count in ``group_size`` and share their fate. A null key is the smallest only where no row of the group has a key. An empty table
    gives an empty table. No other column is read.
    """
    spark = docs.sparkSession
    texts = docs.select(column(key).alias("key"), normalised(column(text)).alias("text"))
    measures = (F.length("text").alias("n_chars"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"))
    sizes = write_table(texts.select("key", *measures), new_output_path(spark, "text-sizes"))
    bits = write_table(crowded_bits(sizes), new_output_path(spark, "crowded-sizes"))
    bit = _bit_of(F.col("n_chars"), F.col("prefix"))
    byte = F.expr("conv(hex(substring(bits, 1 + shiftright(at, 3), 1)), 16, 10)").cast("int")
    crowded = F.coalesce(F.expr("shiftright(byte, at & 7) & 1") == 1, F.lit(False))
    marked = (
        texts.select("key", "text", *measures).withColumn("part", F.bitmap_bucket_number(bit))
        .withColumn("at", F.bitmap_bit_position(bit).cast("int")).join(F.broadcast(bits), "part", "left")
        .withColumn("byte", byte).withColumn("crowded", crowded))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    hashed = write_table(
        marked.select("key", "crowded", (digest if hash_all else F.when(F.col("crowded"), digest)).alias("text_sha256")),
        new_output_path(spark, "text-hashes"))
    groups = write_table(
        hashed.where("crowded").groupBy("text_sha256").agg(F.min("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        new_output_path(spark, "text-groups"))
    alone = hashed.where("not crowded").select("key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    grouped = hashed.where("crowded").join(groups, "text_sha256").select("key", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(grouped).select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
