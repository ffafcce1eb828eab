"""Toxicity scores, learnt from many weak voters.

Voters are insults of a lexicon, patterns of address, and words or word beginnings that
labelled toxic texts have far more often than others.  A generative model weighs them, and
a linear classifier on hashed words learns its verdicts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.weaklabels import fit_label_model, fit_linear

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool imbecile
bastard bitch asshole fuck fucking fucker cunt whore slut retard
idiotin dummkopf arschloch trottel abschaum schlampe hurensohn wichser
imbécile connard connasse salope débile ordure crétin abruti
idiota imbécil estúpido estúpida gilipollas puta cabrón basura pendejo
""".split())
ADDRESSED = re.compile(r"\b(?:you(?:'re| are)|du bist|tu es|eres)(?: such)?(?: an?| eine?| une?| una?)? \w+", re.I)
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
#: Features with numbers below this are lexicon and pattern voters, the others hashed words.
STATIC = 4


def terms(word: str) -> tuple[int, ...]:
    """Hashes of a word and its beginnings."""
    return tuple({zlib.crc32(t.encode()) | STATIC for t in (word, *("^" + word[:n] for n in PREFIXES if len(word) > n))})


def text_features(text: str | None, known: dict[str, tuple[int, ...]], of: Callable[[str], tuple[int, ...]]) -> set[int]:
    """Numbers of all features that occur in a text; ``known`` remembers those of each word."""
    words = set(WORD.findall((text or "").lower()))
    if len(known) > 300_000:
        known.clear()
    found: set[int] = set()
    for word in words:
        own = known.get(word)
        if own is None:
            own = known[word] = of(word)
        if own:
            found.update(own)
    insults = len(words & INSULTS)
    found.update(i for i, fires in enumerate((insults > 0, insults > 1)) if fires)
    if insults and ADDRESSED.search(text):
        found.add(2)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 8000, most_terms: int = 400) -> tuple[dict[int, float], float]:
    """Feature weights and intercept, from at most about ``most_rows`` labelled texts.

    ``labels`` has doc_id and toxic (0, 1 or null).  The rows are chosen by a hash of doc_id, so the
    sample is the same in every run; of rows that repeat a doc_id one is learnt from.  At most ``most_terms`` terms, those in the most toxic texts, are voters
    that correct the labels; the classifier then learns from all terms, and more readily from those that
    toxic texts have more often.  Without positive or negative labels every text scores alike.
    """
    usable = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most_rows / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            found = [np.sort(np.fromiter(text_features(t.as_py(), known, terms), np.uint32)).view(np.int32) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int32()))],
                                             ["doc_id", "toxic", "found"])

    # ``chosen`` is bounded by ``most_rows``, so every task can hold it
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", "toxic").mapInArrow(
        run, "doc_id long, toxic int, found array<int>").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min("found").alias("found")).toArrow().sort_by("doc_id").select(["toxic", "found"])
    label = table.column(0).to_numpy().astype(float)
    lists = table.column(1).combine_chunks()
    if not len(label) or not 0 < label.sum() < len(label):
        return {}, float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)) - 2)
    row = np.repeat(np.arange(len(label), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    names, place = np.unique(lists.values.to_numpy().view(np.uint32), return_inverse=True)
    with_term = np.bincount(place, minlength=len(names))
    toxic = np.bincount(place, label[row], len(names))
    lift = (toxic + 0.1) / label.sum() * (len(label) - label.sum()) / (with_term - toxic + 0.5)
    voters = np.flatnonzero((toxic >= 3) & (lift >= 10))
    voters = voters[np.argsort(-toxic[voters], kind="stable")][:most_terms]
    column = np.full(len(names), -1)
    column[voters] = np.arange(len(voters))
    entry = np.flatnonzero(column[place] >= 0)
    votes = np.zeros((len(label), len(voters)), np.float32)
    votes[row[entry], column[place[entry]]] = 1
    posterior = fit_label_model(votes, label, trust=4.0)[1] if len(voters) else label
    share = label.mean()
    more_often = np.log((toxic / (3 * share) + 1) / ((with_term - toxic) / (3 * (1 - share)) + 1))
    value = np.maximum(more_often, 0) ** 2 + 0.02
    weights, bias = fit_linear(row, place, value[place], posterior, len(names), steps=100)
    return dict(zip(names.tolist(), (weights * value).tolist())), bias


def toxicity_scorer(model: tuple[dict[int, float], float]) -> Callable[[str | None], float]:
    """A function from a text to its score between 0 and 1."""
    weights, bias = model
    known: dict[str, tuple[int, ...]] = {}

    def score(text: str | None) -> float:
        found = text_features(text, known, lambda word: tuple(t for t in terms(word) if t in weights))
        odds = bias + sum(sorted(weights.get(f, 0.0) for f in found))
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: how likely its text is toxic.

    Whole texts count; null and empty ones get the score of a text without any known word.
    """
    model = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = toxicity_scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    model, at = fit_toxicity(docs, labels), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = toxicity_scorer(model)
        for batch in batches:
            yield batch.filter(pa.array([score(t.as_py()) < threshold for t in batch.column(at)], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """True for the documents whose labels are never learnt from: a third, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
