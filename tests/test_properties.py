"""Results must not depend on row order or on how rows are partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shopflow.operators.sequences import with_neighbour
from shopflow.operators.timewindows import sliding_count

rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), min_size=1, max_size=60)


def _frame(spark, data, parts):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(data)],
                               "k int, t int, seq int")
    return df.repartition(parts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_neighbours_and_windows_ignore_partitioning(spark, data, parts):
    one = _frame(spark, data, 1)
    many = _frame(spark, list(reversed(data)), parts).withColumn(
        "seq", F.lit(len(data) - 1) - F.col("seq"))

    def nxt(df):
        out = with_neighbour(df, ["k"], ["t", "seq"], ["seq"], F.floor(F.col("t") / 50), "next")
        return sorted((r["seq"], r["next_seq"]) for r in out.collect())
    assert nxt(one) == nxt(many)

    def win(df):
        ts = df.withColumn("ts", F.timestamp_seconds("t"))
        out = sliding_count(ts, "ts", "60 seconds", "20 seconds", ["k"], "n")
        return sorted(tuple(r) for r in out.collect())
    assert win(one) == win(many)
