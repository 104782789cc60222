"""Find toxic texts by terms that labelled toxic texts hold far more often than clean ones.

A term is the first five bytes of a word in lower case, so that most forms of a word agree. A text's score is the mean log
ratio of its terms, where terms that don't tell toxic texts apart count as zero: a few insults in a long text matter, its subject doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.chunks import column
from pricecast.llm.words import SPACES, hashed_words, plain_texts, text_slices
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

TERM_BYTES = 5
#: A term tells toxic texts apart if its log ratio is at least this, and so many toxic texts hold it.
LEAST_RATIO = 1.5
LEAST_TEXTS = 3
#: The mean is taken as if so many other words came on top, so one odd word doesn't condemn a short text.
NEUTRAL = 20
#: At most so many labelled texts of either kind are read.
LABELLED_ROWS = 20_000
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class ToxicTerms(NamedTuple):
    """Terms in order, the log ratio of each, and the score above which a text is toxic."""

    terms: np.ndarray
    ratios: np.ndarray
    most: float


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The term of every word that is long enough, the text of each, and how many words each text has."""
    words = hashed_words(texts, LOWER)
    text = np.repeat(np.arange(len(texts)), words.counts)
    long_ = words.starts + TERM_BYTES <= words.offsets[1:][text]
    starts, text = words.starts[long_], text[long_]
    terms, whole = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
    for k in range(TERM_BYTES):
        byte = words.data[starts + k]
        whole &= ~np.isin(byte, list(SPACES))
        terms = terms << 8 | byte
    return terms[whole], text[whole], words.counts


def scores(texts: pa.Array, found: ToxicTerms) -> np.ndarray:
    """The score of each text."""
    out = [np.zeros(0)]
    for start, end in text_slices(texts):
        terms, text, words = terms_of(texts.slice(start, end - start))
        place = np.minimum(np.searchsorted(found.terms, terms), max(len(found.terms) - 1, 0))
        hit = found.terms[place] == terms if len(found.terms) else np.zeros(len(terms), bool)
        out.append(np.bincount(text[hit], found.ratios[place[hit]], minlength=end - start) / (words + NEUTRAL))
    return np.concatenate(out)


def best_cut(score: np.ndarray, toxic: np.ndarray) -> float:
    """The score above which the share of toxic texts exceeds that of clean ones by most, infinite if it never does."""
    order = np.argsort(score)
    score, toxic = score[order], toxic[order]
    if not len(score) or toxic.all() or not toxic.any():
        return np.inf
    gain = np.cumsum(~toxic) / (~toxic).sum() - np.cumsum(toxic) / toxic.sum()
    gain[:-1][score[1:] == score[:-1]] = 0  # equal scores are on one side
    best = int(np.argmax(gain))
    return float(score[best]) if gain[best] > 0 else np.inf


def toxic_terms(docs: DataFrame, toxic: DataFrame, clean: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 13) -> ToxicTerms:
    """What tells the texts whose keys are in ``toxic`` from those in ``clean``, learnt from half of them.

    The other half sets the score above which a text is toxic. Without labelled texts of both kinds no text does.
    """
    ship_package(docs.sparkSession)

    def sample(keys: DataFrame, is_toxic: bool) -> DataFrame:
        named = keys.select(column(key).alias("key")).where("key is not null").distinct()
        return named.orderBy(F.xxhash64("key"), "key").limit(LABELLED_ROWS).withColumn("toxic", F.lit(is_toxic))

    labelled = sample(toxic, True).unionByName(sample(clean, False)).withColumn("held_out", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(2)) == 0)
    rows = docs.select(column(key).alias("key"), column(text).alias("text")).join(F.broadcast(labelled), "key").select("text", "toxic", "held_out")
    rows = write_table(rows, new_output_path(docs.sparkSession, "labelled-texts"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, is_toxic = plain_texts(batch["text"]), batch["toxic"].to_numpy(zero_copy_only=False)
            for start, end in text_slices(texts):
                terms, row, _ = terms_of(texts.slice(start, end - start))
                both, n = np.unique(np.stack([terms, row]), axis=1, return_counts=True)
                bad = is_toxic[start:end][both[1]]
                yield pa.RecordBatch.from_pydict({"term": both[0], "toxic": n * bad, "clean": n * ~bad, "texts": bad.astype(np.int64)})

    counts = rows.where("not held_out").select("text", "toxic").mapInArrow(count, "term long, toxic long, clean long, texts long")
    counts = write_table(counts.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "texts")]), new_output_path(docs.sparkSession, "term-counts"))
    all_toxic, all_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    none = ToxicTerms(np.zeros(0, np.int64), np.zeros(0), np.inf)
    if not all_toxic or not all_clean:
        return none
    ratio = F.log((F.col("toxic") + 1) / (F.col("clean") * (all_toxic / all_clean) + 1))
    telling = counts.select("term", "texts", ratio.alias("ratio")).where((F.col("ratio") >= LEAST_RATIO) & (F.col("texts") >= LEAST_TEXTS)).orderBy("term").toArrow()
    found = ToxicTerms(telling["term"].to_numpy(), telling["ratio"].to_numpy(), np.inf)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(scores(plain_texts(batch["text"]), found)), batch["toxic"]], names=["score", "toxic"])

    held_out = rows.where("held_out").select("text", "toxic").mapInArrow(score, "score double, toxic boolean").toArrow()
    return found._replace(most=best_cut(held_out["score"].to_numpy(), held_out["toxic"].to_numpy()))
