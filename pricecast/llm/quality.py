"""Keep texts that resemble good ones, by importance resampling with hashed n-gram models.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. One model has the bucket counts of all texts, one those
of the target texts. A text's weight is the ratio of its likelihood under the two. Texts are drawn without replacement, in proportion to
their weights: each log weight gets Gumbel noise, and the texts with the highest sums stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.llm.chunks import column
from pricecast.llm.toxic import ToxicTerms, scores, toxic_terms
from pricecast.llm.words import hashed_words, plain_texts, run_hashes, run_starts, text_slices
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

BUCKETS = 1 << 16
#: At most so many labelled texts are the target.
TARGET_ROWS = 20_000
#: A log weight is so many times the mean log ratio of a text's n-grams, so that long and short texts compare.
STRENGTH = 200.0
#: The mean is taken as if so many n-grams with a ratio of one came on top, so a few odd words don't condemn a short text.
NEUTRAL = 20
#: As many texts are drawn as have a higher weight than this share of the target texts.
LOST = 0.001
_BINS = 4096
_FEW = 10_000


def ngram_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and pair of neighbouring words, and the text of each."""
    words = hashed_words(texts)
    pairs, text = run_starts(words.counts, 2)
    hashes = np.r_[words.hashes, run_hashes(words.hashes, 2)[pairs]]
    return (hashes % np.uint64(buckets)).astype(np.int64), np.r_[np.repeat(np.arange(len(texts)), words.counts), text]


def bucket_counts(parts: DataFrame, good: DataFrame, buckets: int) -> np.ndarray:
    """N-gram counts by bucket, in the first row of all texts and in the second of those whose key is in ``good``."""
    marked = parts.select("key", "text").join(F.broadcast(good.withColumn("target", F.lit(True))), "key", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, buckets), np.int64)
        for batch in batches:
            texts, target = plain_texts(batch["text"]), batch["target"].fill_null(False).to_numpy(zero_copy_only=False)
            for start, end in text_slices(texts):
                found, row = ngram_buckets(texts.slice(start, end - start), buckets)
                sums[0] += np.bincount(found, minlength=buckets)
                sums[1] += np.bincount(found[target[start:end][row]], minlength=buckets)
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_pydict({"bucket": used, "all": sums[0, used], "target": sums[1, used]})

    sums = marked.select("text", "target").mapInArrow(count, "bucket long, all long, target long").groupBy("bucket").agg(
        F.sum("all").alias("all"), F.sum("target").alias("target")).toArrow()
    out = np.zeros((2, buckets))
    out[:, sums["bucket"].to_numpy()] = sums["all"].to_numpy(), sums["target"].to_numpy()
    return out


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """By bucket, the log of its count in the target texts over the count that all texts let expect.

    One is added to both, so rare n-grams, whose absence says little, hardly count. Zero without target texts.
    """
    rows, target = counts
    return np.log((target + 1) / (rows * target.sum() / max(rows.sum(), 1) + 1))


def kth_largest(rows: DataFrame, value: str, k: int) -> float:
    """The ``k``-th largest value, found by counting values in ever narrower ranges."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = (high - low) / _BINS
        inside = rows.where(F.col(value).between(low, high))
        bins = inside.groupBy(F.floor((F.col(value) - low) / step).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for found in sorted(bins, key=lambda b: -b["bin"]):
            if found["n"] >= k:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
        if found["n"] <= _FEW:
            return sorted((r[0] for r in inside.where(F.col(value).between(low, high)).select(value).collect()), reverse=True)[k - 1]
    return low


def text_decisions(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS,
                   target_rows: int = TARGET_ROWS, lost: float = LOST, seed: int = 11, toxic: ToxicTerms | None = None) -> DataFrame:
    """(key, hash, log_weight, kept) for each distinct key and text of ``docs``, as ``draw_like_target`` explains; toxic texts are not kept."""
    spark = docs.sparkSession
    ship_package(spark)
    parts = docs.select(column(key).alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))
    sample = good.select(column(key).alias("key")).where("key is not null").distinct().orderBy(F.xxhash64("key"), "key").limit(target_rows)
    held_out = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(2)) == 0
    sample = write_table(sample.withColumn("held_out", held_out), new_output_path(spark, "target-keys"))
    ratios = log_ratios(bucket_counts(parts, sample.where("not held_out").select("key"), buckets))
    shared = spark.sparkContext.broadcast((ratios, toxic))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, terms = shared.value
        for batch in batches:
            texts, weights = plain_texts(batch["text"]), [np.zeros(0)]
            for start, end in text_slices(texts):
                found, row = ngram_buckets(texts.slice(start, end - start), buckets)
                sums = np.bincount(row, ratios[found], minlength=end - start)
                weights.append(STRENGTH * sums / (np.bincount(row, minlength=end - start) + NEUTRAL))
            bad = scores(texts, terms) > terms.most if terms else np.zeros(len(texts), bool)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["hash"], batch["noise"], pa.array(np.concatenate(weights)), pa.array(bad)],
                                             names=["key", "hash", "noise", "log_weight", "toxic"])

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "text"), 11) + 0.5) / float(1 << 53)
    hashed = parts.select("key", F.xxhash64("text").alias("hash"), (-F.log(-F.log(uniform))).alias("noise"), "text")
    kind = T.StructType([*hashed.schema.fields[:3], T.StructField("log_weight", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    weights = write_table(hashed.mapInArrow(weigh, kind).withColumn("drawn", F.col("log_weight") + F.col("noise")).drop("noise"), new_output_path(spark, "weights"))
    least = weights.join(F.broadcast(sample.where("held_out")), "key").agg(F.percentile_approx("log_weight", lost, 100_000)).first()[0]
    many = weights.where(F.col("log_weight") >= least).count() if least is not None else weights.count()
    cut = kth_largest(weights, "drawn", many) if many else 0.0
    return weights.groupBy("key", "hash").agg(F.any_value("log_weight").alias("log_weight"), F.any_value((F.col("drawn") >= cut) & ~F.col("toxic")).alias("kept"))


def _beside(docs: DataFrame, decisions: DataFrame, key: str, text: str, how: str) -> tuple[DataFrame, str]:
    """``docs`` joined to the decisions on keys and hashes of texts, and how the names of the added columns start: like no other."""
    mark = "decided"
    while any(c.lower().startswith(mark) for c in docs.columns):
        mark = f"_{mark}"
    hashed = docs.withColumn(f"{mark}_text", F.xxhash64(F.coalesce(column(text), F.lit(""))))
    named = decisions.select(*[F.col(c).alias(f"{mark}_{c}") for c in decisions.columns])
    return hashed.join(named, column(key).eqNullSafe(F.col(f"{mark}_key")) & (F.col(f"{mark}_text") == F.col(f"{mark}_hash")), how), mark


def _with_decisions(docs: DataFrame, decisions: DataFrame, key: str, text: str) -> DataFrame:
    joined, mark = _beside(docs, decisions, key, text, "inner")
    new = ("log_weight", "kept")
    return joined.select(*[column(c) for c in docs.columns if c.lower() not in new], *[F.col(f"{mark}_{c}").alias(c) for c in new])


def draw_like_target(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS,
                     target_rows: int = TARGET_ROWS, lost: float = LOST, seed: int = 11) -> DataFrame:
    """``docs`` with ``log_weight``, how much more likely a text is under the target model, and ``kept``, whether it is drawn.

    ``good`` has the keys of texts that are known to be good, in a column named like ``key``; at most ``target_rows`` are used. The
    target model is fitted on half of these, the other on all texts. As many texts are drawn as weigh more than the lowest
    ``lost`` share of the good texts that the model hasn't seen. The noise depends on the seed, the key and the text only, so repeated rows share their fate.

    Null and empty texts have a weight of 1. Without any good text all weights are 1 and all texts stay. An
    empty table gives an empty table. Other columns pass through; columns named like the new ones are replaced.
    """
    return _with_decisions(docs, text_decisions(docs, good, key, text, buckets, target_rows, lost, seed), key, text)


def _good_decisions(docs: DataFrame, labels: DataFrame, key: str, text: str) -> DataFrame:
    """Decisions with texts labelled good and not toxic as the target, and no toxic text kept."""
    clean = labels.where("quality = 1 and toxic = 0")
    terms = toxic_terms(docs, labels.where("quality = 1 and toxic = 1"), clean, key, text)
    found = text_decisions(docs, clean.select(column(key)), key, text, toxic=terms)
    toxic = labels.where("toxic = 1").select(column(key).alias("_toxic")).distinct()
    return found.join(toxic, F.col("key") == F.col("_toxic"), "left").select("key", "hash", "log_weight", (F.col("kept") & F.col("_toxic").isNull()).alias("kept"))


def draw_good_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as ``draw_like_target`` gives them, with texts labelled good and not toxic as the target, and no toxic text kept.

    ``labels`` has ``quality`` and ``toxic``, each 0 or 1, for some keys. Toxic texts can be well written, so they are told apart by
    their terms, and those that are labelled toxic go in any case. Null, empty and repeated texts, empty tables and clashing names
    are as in ``draw_like_target``.
    """
    return _with_decisions(docs, _good_decisions(docs, labels, key, text), key, text)


def only_good_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``draw_good_texts`` keeps, with all their own columns, whatever these are named."""
    joined, _ = _beside(docs, _good_decisions(docs, labels, key, text).where("kept"), key, text, "left_semi")
    return joined.select(*[column(c) for c in docs.columns])
