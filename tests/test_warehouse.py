"""Catalogue tables, and sketches against exact counts."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopflow.plans import commerce, warehouse
from shopflow.sources.tables import read_table

from tests.reference import rows_by_sql, rows_of


def test_activity_joins_stored_tables_without_moving_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):  # a second run replaces the tables
        found = rows_of(warehouse.user_activity_table(spark, root, buckets=4, out=str(tmp_path / "tables")))
    assert found == rows_by_sql(root, warehouse.USER_ACTIVITY_TABLE_SQL)
    assert rows_of(spark.table("user_activity")) == found
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.activity(spark.table("profiles_by_user"), spark.table("actions_by_user"))
        assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_frequent_keys_against_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = defaultdict(dict)
    for r in warehouse.frequent_join_keys(spark, root).collect():
        found[r.table_name, r.column_name][r.key_value] = (r.row_count, r.table_rows)
    for table, columns in warehouse.JOIN_KEYS.items():
        for column in columns:
            exact = Counter(str(r[0]) for r in read_table(spark, root, table).select(column).collect())
            n = sum(exact.values())
            values = found[table, column]
            assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(values)
            assert all(exact[k] >= 0.009 * n and abs(c - exact[k]) <= 0.001 * n and rows == n for k, (c, rows) in values.items())


def test_session_quantiles_are_within_their_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sessions = commerce.summarise_sessions(read_table(spark, root, "visit_actions"))
    lengths = defaultdict(list)
    for r in sessions.select(F.to_date("start_time").alias("d"), "visit_length", "step_length").collect():
        lengths[r.d, "visit_length"].append(r.visit_length)
        lengths[r.d, "step_length"].append(r.step_length)
    found = warehouse.session_length_quantiles(spark, root).collect()
    assert len(found) == len(lengths)
    for r in found:
        exact = lengths[r.start_day, r.measure]
        assert r.session_count == len(exact) and r.median <= r.p90 <= r.p99
        for q, v in ((0.5, r.median), (0.9, r.p90), (0.99, r.p99)):
            assert v in exact
            assert sum(x < v for x in exact) <= (q + 0.01) * len(exact)
            assert sum(x <= v for x in exact) >= (q - 0.01) * len(exact)
