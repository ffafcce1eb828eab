"""Feature preparation on ``array<double>`` columns and ``pyspark.ml`` vectors.

Statistics that need a pass over the data (means, deviations, minima,
maxima, principal components) come from ``pyspark.ml`` estimators, which
aggregate with tree-reduces on the executors; only the fitted parameters
(one value per dimension) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import MinMaxScaler, PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.vectors import as_doubles


def labeled_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label as double, features as array<double> (same order and length)."""
    return embeddings.select("vec_id", F.col("label").cast("double").alias("label"),
                             as_doubles("embedding").alias("features"))


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def standard_scaled(df: DataFrame, fit_on: DataFrame | None = None, col: str = "vec",
                    out: str = "scaled") -> DataFrame:
    """Centre by the mean and divide by the sample standard deviation (0 for constant dims)."""
    model = StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True).fit(
        fit_on if fit_on is not None else df)
    return model.transform(df)


def minmax_scaled(df: DataFrame, col: str = "vec", out: str = "scaled") -> DataFrame:
    """Rescale each dimension to [0, 1]; a constant dimension becomes 0.5."""
    return MinMaxScaler(inputCol=col, outputCol=out).fit(df).transform(df)


def with_interaction(df: DataFrame, col: str = "features", out: str = "features") -> DataFrame:
    """Append element 0 times element 1 to the feature array."""
    return df.withColumn(out, F.concat(F.col(col), F.array(F.col(col)[0] * F.col(col)[1])))


def pca_projected(df: DataFrame, k: int, col: str = "scaled", out: str = "projection") -> DataFrame:
    """Project on the first ``k`` principal components of ``col``."""
    return PCA(k=k, inputCol=col, outputCol=out).fit(df).transform(df)


def binary_label(label_col: str = "label", threshold: int = 5):
    return (F.col(label_col) >= threshold).cast("int")


def balanced(df: DataFrame, y: str = "y", base: int = 5) -> DataFrame:
    """Oversample a binary-labelled frame: majority rows ``base`` times, minority
    rows ``floor(base * major / minor)`` times.

    Class counts are one small aggregate joined back by class; the copies are
    an ``explode(sequence())``, so no row is gathered anywhere.
    """
    counts = df.groupBy(y).agg(F.count(F.lit(1)).alias("_n"))
    c0 = F.coalesce(F.sum(F.when(F.col(y) == 0, F.col("_n"))), F.lit(0))
    c1 = F.coalesce(F.sum(F.when(F.col(y) == 1, F.col("_n"))), F.lit(0))
    plan = counts.agg(c0.alias("_c0"), c1.alias("_c1")).select(F.struct(
        F.when(F.col("_c0") >= F.col("_c1"), 0).otherwise(1).alias("major"),
        F.greatest("_c0", "_c1").alias("maj_n"), F.least("_c0", "_c1").alias("min_n")))
    p = plan.scalar()
    copies = F.when(F.col(y) == p["major"], F.lit(base)).otherwise(
        F.floor(F.try_divide(F.lit(base) * p["maj_n"], p["min_n"])))
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .drop("_copy"))


def scale_by_dimension(df: DataFrame, how: str, col: str = "features", out: str = "scaled"
                       ) -> DataFrame:
    """Per-dimension standard ('standard') or min-max ('minmax') scaling of an array column.

    Statistics come from one aggregate over exploded (dimension, value) pairs,
    so values present count and missing values are ignored; the result is one
    row per dimension, passed to every row as one scalar-subquery array.  A constant dimension scales
    to 0.0 (standard) or 0.5 (min-max); a missing vector or element stays missing.
    """
    elems = df.select(F.posexplode(col).alias("_j", "_x"))
    stats = elems.groupBy("_j").agg(F.avg("_x").alias("_m"), F.stddev_samp("_x").alias("_s"),
                                    F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    packed = stats.agg(F.array_sort(F.collect_list(F.struct("_j", "_m", "_s", "_lo", "_hi")))
                       .alias("_stats"))
    joined = df.withColumn("_stats", packed.scalar())
    if how == "standard":
        def f(x, st):
            return F.when((st["_s"] == 0) | st["_s"].isNull(), F.when(x.isNotNull(), F.lit(0.0))
                          ).otherwise((x - st["_m"]) / st["_s"])
    else:
        def f(x, st):
            return F.when(st["_hi"] == st["_lo"], F.when(x.isNotNull(), F.lit(0.5))).otherwise(
                (x - st["_lo"]) / (st["_hi"] - st["_lo"]))
    return joined.withColumn(out, F.zip_with(col, "_stats", f)).drop("_stats")


def to_array(col: str) -> F.Column:
    return vector_to_array(F.col(col))
