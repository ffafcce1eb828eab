"""Ordered neighbours within a key, safe for hot keys.

``lead``/``lag`` over ``Window.partitionBy(key)`` puts every row of a key in
one task, which fails when one key holds a large share of the data.  Here the
window is partitioned by (key, time bucket) instead; the rows at bucket edges
find their neighbour through a small table of bucket first/last rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], bucket: Column, direction: str = "next",
                   prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><value>`` columns holding the next (or previous) row's values.

    ``order`` columns must be ascending, non-null and, together with ``keys``,
    give a total order (add a sequence column to break ties).  ``bucket`` must
    be non-decreasing along that order within a key (e.g. the event hour).
    The first/last row of a key gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    prefix = prefix or ("next_" if direction == "next" else "prev_")
    fwd = direction == "next"
    carried = list(dict.fromkeys(order + values))
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    fn = F.lead if fwd else F.lag
    b = b.withColumn("_has", fn(F.lit(True)).over(w))
    for v in values:
        b = b.withColumn(prefix + v, fn(F.col(v)).over(w))
    # first and last row of every (key, bucket); the frame is already partitioned by them
    edge = (b.groupBy(*keys, "_bucket")
            .agg(F.min(_struct(carried)).alias("_first"), F.max(_struct(carried)).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    edge = edge.withColumn("_other", (F.lead if fwd else F.lag)("_first" if fwd else "_last").over(wb))
    inner = b.where(F.col("_has").isNotNull())
    outer = (b.where(F.col("_has").isNull())
             .drop(*[prefix + v for v in values])
             .join(edge.select(*keys, "_bucket", "_other"), [*keys, "_bucket"], "left"))
    for v in values:
        outer = outer.withColumn(prefix + v, F.col("_other")[v])
    outer = outer.drop("_other")
    return inner.unionByName(outer).drop("_bucket", "_has")


def fill_from_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         bucket: Column, out: str, direction: str = "forward") -> DataFrame:
    """Add ``out``: the nearest non-null ``value`` at or before (``forward``) or at or
    after (``backward``) each row within its key, in ``order``.

    Like :func:`with_neighbour`, the window runs per (key, bucket); values
    carried across bucket edges come from a one-row-per-bucket table.
    """
    keys, order = list(keys), list(order)
    fwd = direction == "forward"
    b = df.withColumn("_bucket", bucket)
    ordered = [F.col(c) if fwd else F.col(c).desc() for c in order]
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*ordered)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(w))
    tagged = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(value)
                                                        .alias("_v")))
    edge = b.groupBy(*keys, "_bucket").agg((F.max(tagged) if fwd else F.min(tagged)).alias("_e"))
    wb = (Window.partitionBy(*keys).orderBy(F.col("_bucket") if fwd else F.col("_bucket").desc())
          .rowsBetween(Window.unboundedPreceding, -1))
    edge = edge.select(*keys, "_bucket",
                       F.last(F.col("_e._v"), ignorenulls=True).over(wb).alias("_carry"))
    return (b.join(edge, [*keys, "_bucket"], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_bucket", "_local", "_carry"))


def position_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                    out: str = "position") -> DataFrame:
    """0-based position of every row within its key under ``order`` (a total order)."""
    keys, order = list(keys), list(order)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    b = b.withColumn("_local", F.row_number().over(w) - 1)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    return (b.join(sizes, [*keys, "_bucket"])
            .withColumn(out, (F.col("_local") + F.col("_before")).cast("bigint"))
            .drop("_bucket", "_local", "_before"))
