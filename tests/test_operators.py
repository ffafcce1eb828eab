import pytest
from pyspark.sql import functions as F

from shopflow.functions import structs, udfs
from shopflow.operators.ranking import zip_rows
from shopflow.sources.files import from_rows, sql_over_views

from tests.conftest import collect_set


def test_rows_are_paired_by_their_places(spark):
    a = from_rows(spark, [(3, "z"), (1, "x"), (1, "y"), (2, None)], "k int, v string")
    b = from_rows(spark, [(10,), (40,), (30,), (20,)], "n int")
    paired = zip_rows(a, b, [F.col("k"), F.col("v")], [F.col("n")])
    assert sorted((r["n"], r["k"], r["v"]) for r in paired.collect()) == [
        (10, 1, "x"), (20, 1, "y"), (30, 2, None), (40, 3, "z")]
    with pytest.raises(ValueError, match="equal lengths"):
        zip_rows(a, b.where("n > 10"), [F.col("k")], [F.col("n")])


def test_struct_helpers_and_sql(spark):
    df = spark.createDataFrame(
        [("ann", {"age": 30, "g": "f"}, [{"s": "math", "p": 90}, {"s": "art", "p": None}]),
         ("bob", {"age": None, "g": "m"}, [])],
        "name string, infos struct<age:int,g:string>, scores array<struct<s:string,p:int>>")
    assert collect_set(structs.nested_fields(df, {"n": "name", "age": "infos.age"}), "n", "age") == [
        ("ann", 30), ("bob", None)]
    assert collect_set(structs.explode_structs(df, "scores", ["name"]), "name", "s", "p") == [
        ("ann", "art", None), ("ann", "math", 90)]
    label = structs.case_labels(F.col("infos.age"), [(F.col("infos.age") >= 18, "adult")], "unknown")
    assert collect_set(df.select("name", label.alias("l")), "name", "l") == [
        ("ann", "adult"), ("bob", "unknown")]
    m = structs.row_as_map(df, ["name"]).first()["fields"]
    assert m == {"name": "ann"} or m == {"name": "bob"}
    out = sql_over_views(spark, "SELECT name FROM people WHERE infos.age > :a", {"a": 20}, people=df)
    assert [r["name"] for r in out.collect()] == ["ann"]


def test_udf_surface(spark):
    df = from_rows(spark, [(1, 2.0), (1, 4.0), (2, 5.0)], "k int, x double")
    double = udfs.scalar_udf(spark, "twice", lambda s: s * 2, "double")
    assert sorted(r[0] for r in df.select(double("x")).collect()) == [4.0, 8.0, 10.0]
    assert sorted(r[0] for r in spark.sql("SELECT twice(3.0D)").collect()) == [6.0]
    mean = udfs.mean_udf()
    assert collect_set(df.groupBy("k").agg(mean("x").alias("m")), "k", "m") == [(1, 3.0), (2, 5.0)]
    udfs.register_split_words(spark)
    assert sorted(r[0] for r in spark.sql("SELECT * FROM split_words('a  b c')").collect()) == [
        "a", "b", "c"]
    tagged = udfs.map_partitions(df, lambda b: b.assign(y=b["x"] + 1), "k int, x double, y double")
    assert sorted(r["y"] for r in tagged.collect()) == [3.0, 5.0, 6.0]
