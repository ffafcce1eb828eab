"""A quality filter that learns from overlapping rules of thumb instead of labels.

Simple checks (shouting, symbols, table debris, repeated lines or words) each call some
texts poor.  Expectation-maximisation estimates from all documents how reliable each check
is, and a linear scorer on hashed word shapes learns the combined verdicts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.stored import stored
from shopflow.llm.weaklabels import fit_label_model, fit_linear

SHAPES = 1 << 14
CHECKS = ("shouting", "symbols", "separators", "repeated lines", "repeated words", "marked words")
_SHAPE = ((re.compile(r"[^\W\d_]{2,}"), lambda m: "AA" if m[0].isupper() else "aa"), (re.compile(r"\d+"), lambda m: "9"))


def checks(text: str) -> list[bool]:
    """Which of CHECKS call the text poor."""
    words = text.split()
    marks = Counter(text).items()
    n, letters = max(1, len(words)), max(1, sum(times for c, times in marks if c.isalpha()))
    upper = sum(times for c, times in marks if c.isupper()) / letters
    symbols = sum(times for c, times in marks if not (c.isalnum() or c.isspace() or c in ".,;:'\"()-?")) / max(1, len(text))
    lines = [line for line in text.splitlines() if len(line) > 10]
    return [
        upper > 0.4 and n > 3,
        symbols > 0.08,
        sum(not (w.isalnum() or any(map(str.isalnum, w))) for w in words) / n > 0.2,
        len(lines) > 2 and len(set(lines)) < 0.5 * len(lines),
        n > 10 and sum(map(str.__eq__, words, words[1:])) / n > 0.3,
        sum(w.endswith(("!!", "$$", "%%", "&&", "##", "**")) for w in words) / n > 0.1,
    ]


def shape_shares(text: str, known: dict[str, int]) -> dict[int, float]:
    """Share of each word shape (letters, capitals, digits and marks) in a text, by hash; none without words."""
    count: Counter[int] = Counter()
    words = text.split()
    if not words:
        return {}
    if len(known) > 300_000:
        known.clear()
    for word, times in Counter(words).items():
        shape = known.get(word)
        if shape is None:
            form = word
            for pattern, to in _SHAPE:
                form = pattern.sub(to, form)
            shape = known[word] = zlib.crc32(form.encode()) % (SHAPES - 1)
        count[shape] += times
    found = {shape: times / len(words) for shape, times in count.items()}
    # the last number stands for words that repeat the one before
    found[SHAPES - 1] = sum(map(str.__eq__, words, words[1:])) / len(words)
    return found


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The checks that call each text poor, as bits of one number."""
    for batch in batches:
        votes = [sum(poor << i for i, poor in enumerate(checks(t.as_py()))) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.int32())], ["name", "votes"])


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word shapes of each text, once for all its copies within a task."""
    known: dict[str, int] = {}
    seen: set[int] = set()
    for batch in batches:
        fresh = []
        for i, name in enumerate(batch.column(0).to_pylist()):
            if name not in seen:
                seen.add(name)
                fresh.append(i)
        batch = batch.take(pa.array(fresh, pa.int64()))
        shapes = [shape_shares(t.as_py(), known) for t in batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([list(s) for s in shapes], pa.list_(pa.int32())),
             pa.array([list(s.values()) for s in shapes], pa.list_(pa.float64()))], ["name", "votes", "weight", "shape", "share"])


def fit_quality(docs: DataFrame, most_rows: int = 8000) -> tuple[np.ndarray, float]:
    """Weights by shape and an intercept.

    The checks run on every text, and their reliability is estimated from all rows, counted by the
    checks that fire together.  The scorer learns from about ``most_rows`` distinct texts at most: every
    such combination gives an equal number, or all it has, chosen by a hash with a chance that
    grows with their copies.  Together they count as much as the combination has rows, but at least a
    thousandth of all, so that rare kinds of poor text are learnt too.
    """
    named = docs.where("text is not null").select(F.xxhash64("text").alias("name"), "text")
    texts = stored(named.mapInArrow(_patterns, "name long, votes int").groupBy("name", "votes").agg(
        F.count("*").alias("copies")), "votes")
    found = sorted(tuple(r) for r in texts.groupBy("votes").agg(F.sum("copies")).collect())
    if not found:
        return np.zeros(SHAPES), -2.0
    pattern, rows = np.array(found).T
    votes = pattern[:, None] >> np.arange(len(CHECKS)) & 1
    _, poor = fit_label_model(votes, (votes.sum(1) > 0) * 0.9 + 0.02, count=rows)

    left, each = most_rows, np.zeros(len(rows))  # rows that one chosen text stands for
    for i, k in enumerate(np.argsort(rows, kind="stable")):
        taken = max(1, min(rows[k], left // (len(rows) - i)))
        left, each[k] = left - taken, rows[k] / taken
    stands_for = F.create_map(*(F.lit(x) for pair in zip(pattern.tolist(), each.tolist()) for x in pair))[F.col("votes")]
    chosen = texts.withColumn("each", stands_for).where(
        F.pmod(F.xxhash64("name"), F.lit(1 << 30)) < F.col("copies") / F.col("each") * (1 << 30)).select(
        "name", "votes", F.greatest("copies", "each").alias("weight"))
    # ``chosen`` is bounded by ``most_rows``, so every task can hold it
    table = named.join(F.broadcast(chosen), "name").select("name", "votes", "weight", "text").mapInArrow(
        _shapes, "name long, votes int, weight double, shape array<int>, share array<double>").dropDuplicates(
        ["name"]).toArrow().sort_by("name").combine_chunks()
    kind = np.searchsorted(pattern, table.column("votes").to_numpy())
    weight = table.column("weight").to_numpy() * np.maximum(1, rows.sum() / 1000 / rows)[kind]
    shape, share = (table.column(c).combine_chunks() for c in ("shape", "share"))
    row = np.repeat(np.arange(len(kind)), np.diff(shape.offsets.to_numpy()))
    return fit_linear(row, shape.values.to_numpy(), share.values.to_numpy(), poor[kind], SHAPES, penalty=1e-5, weight=weight)


def _scores(texts: pa.Array, model: tuple[np.ndarray, float], known: dict[str, int]) -> np.ndarray:
    weights, bias = model
    shares = [shape_shares(t.as_py() or "", known) for t in texts]
    odds = [bias + sum(weights[s] * v for s, v in found.items()) if found else math.inf for found in shares]
    return 1 / (1 + np.exp(np.clip(np.array(odds, float), -40, 40)))


def score_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, score) of every row: 1 for good texts, 0 for poor ones and for null, empty or blank ones."""
    model = fit_quality(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(batch.column(1), model, known))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def of_good_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has words and scores at least ``threshold``, with all their columns."""
    model, at = fit_quality(docs), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(at), model, known) >= threshold))
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document and whether a corpus should keep it."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet")).withColumn("kept", F.col("score") >= 0.5)
