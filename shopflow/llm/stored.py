"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return a reader of the written table.

    Later steps read the files instead of computing the rows again, so a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
