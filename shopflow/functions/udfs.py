"""Extension points for user code: scalar, aggregate and table functions and
per-partition processing.

All of them move data through Arrow in batches (``pandas_udf``,
``mapInPandas``, Arrow-optimised Python UDTFs); none works row at a time
through pickled Python objects.  The library's own jobs use built-in
expressions instead and only offer these for callers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def scalar_udf(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: str):
    """A vectorised scalar function of pandas Series, usable from DataFrames and registered for SQL."""
    f = pandas_udf(fn, return_type)
    spark.udf.register(name, f)
    return f


def aggregate_udf(fn: Callable[[pd.Series], object], return_type: str):
    """A grouped-aggregate function (Series -> scalar).

    It sees a whole group at once and has no partial merge, so keep it for
    bounded groups; for large groups express the aggregate as a two-level
    built-in aggregate instead.
    """
    def reduce(values: pd.Series) -> float:
        return fn(values)
    return pandas_udf(reduce, return_type)


def mean_udf():
    """Example aggregate: the arithmetic mean of a numeric column."""
    return aggregate_udf(lambda s: float(s.mean()) if len(s) else None, "double")


def register_split_words(spark: SparkSession, name: str = "split_words"):
    """A table function yielding one (word) row per space-separated token of its input."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="word: string", useArrow=True)
    class SplitWords:
        def eval(self, text: str | None):
            for w in (text or "").split(" "):
                if w:
                    yield (w,)

    spark.udtf.register(name, SplitWords)
    return SplitWords


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                   setup: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of each partition, with one optional set-up per partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if setup is not None:
            setup()
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def with_partition_index(df: DataFrame, col: str = "partition") -> DataFrame:
    return df.withColumn(col, F.spark_partition_id())
