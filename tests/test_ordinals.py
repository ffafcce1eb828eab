from pyspark.sql import functions as F

from shopflow.operators.ranking import global_ordinal


def test_ordinals_are_dense_with_columns_beside_the_order(spark):
    rows = spark.range(60_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("other"), "id")
    found = global_ordinal(rows, [F.col("key")], partitions=8)
    n, least, most, distinct = found.agg(F.count("*"), F.min("ordinal"), F.max("ordinal"), F.countDistinct("ordinal")).first()
    assert (n, least, most, distinct) == (60_000, 1, 60_000, 60_000)
    head = [r.key for r in found.orderBy("ordinal").limit(500).collect()]
    assert head == sorted(head)
