"""Importance resampling: draw the documents that look most like a target text collection.

Every run of one to three words falls in a bucket.  How much more frequent a bucket is in the
target than in the corpus is its gain; the gains of a document's runs add up to its weight.
With one Gumbel number per document added, the highest scores are a weighted draw without
replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.stored import stored
from shopflow.operators.ranking import global_ordinal

#: ASCII letters and digits, and everything beyond ASCII; applied to lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10_000
#: Words whose runs are hashed at a time.
AT_ONCE = 100_000
#: One part in this many is what a quantile of the scores may be off.
ACCURACY = 10_000


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words of ``text``, repeats included, some at a time."""
    words = WORD.findall((text or "").encode().lower())
    for at in range(0, len(words), AT_ONCE):
        part = words[at:at + AT_ONCE + 2]
        own = min(AT_ONCE, len(words) - at)
        pairs = list(map(b" ".join, zip(part[:own], part[1:])))
        triples = map(b" ".join, zip(pairs, part[2:]))
        yield np.fromiter(map(crc32, chain(part[:own], pairs, triples)), np.uint32) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all ``text`` fall in each bucket.

    Each task counts in one array, so at most ``BUCKETS`` numbers a task are shuffled, and
    ``BUCKETS`` numbers reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(text.as_py()):
                    counts += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the corpus."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Weight of every document: (doc_id, n_words, n_features, weight)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                features, weight = 0, 0
                for found in feature_buckets(text.as_py()):
                    features += len(found)
                    weight += int(gain[found].sum())
                # n words have n + (n - 1) + (n - 2) runs
                rows.append((features if features < 2 else features // 3 + 1, features, weight))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(seed: int) -> Column:
    """Thousandths of a Gumbel number that depends on ``seed`` and doc_id alone; no doc_id counts as empty."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def at_least_as_high(scored: DataFrame, k: int) -> Column | None:
    """The condition that the ``k`` highest scores meet, smaller doc_id first among equals.

    A quantile sketch brackets the k-th score.  The rows above the bracket and in it are counted
    exactly: if the k-th isn't among the latter, the bracket is widened.  Only the rows in the
    bracket are sorted.  None if there is nothing to draw.
    """
    n = scored.count()
    k = min(k, n)
    if k <= 0:
        return None
    score, slack = F.col("score"), 2 / ACCURACY
    while True:
        share = 1 - k / n
        low, high = scored.agg(F.percentile_approx(
            "score", F.array(F.lit(max(share - slack, 0.0)), F.lit(min(share + slack, 1.0))), ACCURACY)).first()[0]
        above, inside = scored.agg(F.count_if(score > high), F.count_if(score.between(low, high))).first()
        if above < k <= above + inside:
            break
        slack *= 4
    bracket = global_ordinal(scored.where(score.between(low, high)).select("score", "doc_id"),
                             [score.desc(), F.col("doc_id").asc_nulls_last()], "place")
    last = bracket.where(F.col("place") == k - above).first()
    same = F.lit(True) if last.doc_id is None else F.col("doc_id") <= last.doc_id
    return (score > last.score) | ((score == last.score) & F.coalesce(same, F.lit(False)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, by likeness to the ``target`` texts.

    Returns every document: doc_id, n_features, weight, score, and its rank if it is drawn.
    Null texts have no words; without any, the weight is 0.  Each of several rows with one doc_id
    is a document, all with the same Gumbel number.  Other columns are ignored.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weighted(docs, gain).withColumn("score", F.col("weight") + gumbel(seed)), "scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    k = percent * eligible.count() // 100
    high = at_least_as_high(eligible, k)
    columns = ["doc_id", "n_features", "weight", "score"]
    if high is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & high
    ranked = global_ordinal(scored.where(drawn).select(*columns), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    # of equal rows at the end, only as many are drawn as places are left
    rank = F.when(F.col("rank") <= k, F.col("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its weight towards the benchmark texts, and its rank if it is drawn."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
