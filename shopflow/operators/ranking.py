"""Top-n per group, global ordinals and dense row indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import work_dir


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``; ties do not widen the result.

    ``order`` must be a total order.  Filtering ``row_number`` by a literal lets
    Spark insert a partial group limit before the shuffle, so a hot group
    ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` with a 1-based rank; a bounded result, so ranking it in one task is fine."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_ordinal(df: DataFrame, order: Sequence[Column], col: str = "ordinal",
                   start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number every row in one global order without moving all rows into one task.

    Rows are range-partitioned by the order (sampled bounds) into a fixed
    number of partitions and sorted inside each; a row's ordinal is its
    position in its partition plus the row count of all earlier partitions.
    Only the per-partition counts (one row per partition) meet in one task.
    The partitioned rows are written to shared storage once: sampled bounds may
    differ from one run to the next, so positions and counts must share one.
    ``order`` must be a total order.
    """
    order = list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33)))
    path = work_dir(df.sparkSession, "ordinal")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(col, (local + F.col("_offset") + start).cast("bigint"))
            .drop("_part", "_mid", "_offset"))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[Column],
             right_order: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of each side in the given orders; unequal lengths are an error."""
    numbered = [global_ordinal(side, order, "_i") for side, order in ((left, left_order), (right, right_order))]
    counts = [side.count() for side in numbered]
    if counts[0] != counts[1]:
        raise ValueError(f"zip_rows needs equal lengths, got {counts[0]} and {counts[1]}")
    return numbered[0].join(numbered[1], "_i").drop("_i")
