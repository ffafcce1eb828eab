"""Token totals of a corpus, kept current by signed changes.

Documents come, go and are revised.  Each batch of changes becomes a table of signed counts by
document and a small one of signed totals by source, language and tokenizer version.  The
current totals are the sum of all committed batches, and what a document counted before is
looked up, so no text is ever encoded again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bpe import encoder

KEYS = ["source", "lang", "version"]
SIGNED = "source string, lang string, version string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, source, lang, n_tokens) of every row of ``docs``; a null text has no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            sizes = [len(known.encode(t.as_py())) // 4 for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())],
                                             ["doc_id", "source", "lang", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, source string, lang string, n_tokens long")


class TokenRollup:
    """Additive totals in a folder of committed batches.

    Every attempt at a batch writes files of its own, and one appended row commits them as a whole.  A
    batch counts once: when it is tried again after its commit, nothing happens, and files
    of an attempt that broke off are never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """The attempt that counts for each batch."""
        schema, path = "batch string, attempt string", f"{self.path}/commits"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return dict(self.spark.read.schema(schema).parquet(path).groupBy("batch").agg(F.min("attempt")).collect())

    def _read(self, kind: str, schema: str, attempts: list[str]) -> DataFrame:
        paths = [f"{self.path}/{kind}/{attempt}" for attempt in attempts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame, version: str, tokenizer: str | None = None) -> None:
        """Apply ``changes`` (doc_id, source, lang, text, removed) as one batch, whole or not at all.

        What the documents counted before, under any version, is taken off.  Their rows in ``changes``
        count instead, unless ``removed`` is true.  A document may have several rows, which all count; rows
        without doc_id are only added.  Null sources and languages have totals of their own.  One job
        may commit at a time.
        """
        done = self._committed()
        if batch in done:
            return
        counts = count_tokens(changes.where("removed is not true"), tokenizer).select(
            "doc_id", "source", "lang", F.lit(version).alias("version"), F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))
        if done:
            before = self._read("documents", f"doc_id long, {SIGNED}", list(done.values())).join(
                changes.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")
            counts = counts.unionByName(before.groupBy("doc_id", *KEYS).agg(
                (-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents <> 0"))
        attempt = uuid.uuid4().hex
        counts.write.parquet(f"{self.path}/documents/{attempt}")
        self._read("documents", f"doc_id long, {SIGNED}", [attempt]).groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).coalesce(1).write.parquet(
            f"{self.path}/totals/{attempt}")
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode(
            "append").parquet(f"{self.path}/commits")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version over all batches."""
        return self._read("totals", SIGNED, list(self._committed().values())).groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
