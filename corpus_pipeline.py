"""A corpus for language-model training: filtered, deduplicated, made private and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.packing import pack_documents
from shopflow.llm.pseudonyms import own_key, with_pseudonyms
from shopflow.llm.quality import of_good_quality
from shopflow.llm.setjoin import similar_documents
from shopflow.llm.stored import stored
from shopflow.llm.toxicity import held_out, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that a classifier learnt from ``labels`` finds toxic."""
    return without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents of poor quality."""
    return of_good_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its runs of five words, the one with the smallest doc_id.

    Every row is a document of its own, also where rows repeat a doc_id or have none.
    Documents without words are no duplicates of each other and stay.
    """
    # stored, as the numbers may differ when they are made again
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by pseudonyms, under the key in ``PSEUDONYM_KEY`` or else a new one."""
    return with_pseudonyms(docs, own_key())


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents in training sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before has written."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "corpus")
    return STAGES[-1][1](spark, docs, root)
