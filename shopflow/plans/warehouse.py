"""Catalogue tables and figures that are worked out in fixed memory, however large or uneven the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.lists import id_array
from shopflow.functions.times import parse_time, seconds_between
from shopflow.plans.commerce import read_actions
from shopflow.session import use_utc, work_dir
from shopflow.sources.tables import read_table

#: Columns that large joins use, by table.
JOIN_KEYS = {"visit_actions": ["user_id", "session_id", "click_product_id"], "behavior_log": ["user_id", "item_id"],
             "ad_clicks": ["user_id", "ad_id"], "login_events": ["user_id"], "order_events": ["order_id"]}


def frequent_values(df: DataFrame, columns: list[str], share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values that hold at least ``share`` of the rows, per column: (column_name, key_value, row_count, table_rows).

    One pass keeps a frequent-items sketch of ``tracked`` values per column.  It counts a value wrongly
    by at most 3.5 / ``tracked`` of the rows, so values from 0.95 of ``share`` on are taken.
    """
    most = int(1 / (0.9 * share)) + 1
    top = df.agg(F.count(F.lit(1)).alias("table_rows"), *[
        F.expr(f"approx_top_k(cast(`{c}` as string), {most}, {tracked})").alias(c) for c in columns])
    rows = top.select("table_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("found")) for c in columns])).alias("c"))
    return rows.select("table_rows", "c.column_name", F.explode("c.found").alias("f")).select(
        "column_name", F.col("f.item").alias("key_value"), F.col("f.count").alias("row_count"), "table_rows").where(
        F.col("row_count") >= 0.95 * share * F.col("table_rows"))


def frequent_join_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """The values that would make a join on them uneven, for each key column of the large tables."""
    reports = [frequent_values(read_table(spark, root, table), columns, share).select(F.lit(table).alias("table_name"), "*")
               for table, columns in JOIN_KEYS.items()]
    return reduce(DataFrame.unionByName, reports)


def session_length_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of session length in seconds and in steps, per start day.

    Quantiles come from mergeable sketches, off by at most 1 / ``accuracy`` in rank, so no day's
    sessions are sorted or brought together.
    """
    use_utc(spark)
    time = parse_time("action_time")
    # repeated rows meet by their whole content, which spreads a very long session over all tasks
    sessions = read_actions(spark, root).dropDuplicates().groupBy("session_id").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("steps"))
    measures = sessions.select(F.to_date("first").alias("start_day"), F.explode(F.create_map(
        F.lit("visit_length"), seconds_between(F.col("last"), F.col("first")), F.lit("step_length"), F.col("steps"))
    ).alias("measure", "length"))
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return measures.groupBy("start_day", "measure").agg(F.count(F.lit(1)).alias("session_count"), quantiles.alias("q")).select(
        "start_day", "measure", "session_count", *[F.col("q")[i].alias(n) for i, n in enumerate(("median", "p90", "p99"))])


def save_by_key(df: DataFrame, name: str, key: str, buckets: int, out: str, writers: int = 4) -> DataFrame:
    """Save ``df`` as a catalogue table whose files are dealt and sorted by ``key``, in place of an earlier one.

    Each bucket is written by ``writers`` tasks, which share the rows of a busy key.
    """
    share = F.pmod(F.xxhash64(*df.columns), F.lit(writers))
    place = (F.pmod(F.hash(key), F.lit(buckets)) * writers + share).cast("int")
    df.repartitionById(buckets * writers, place).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option(
        "path", f"{out}/{name}").saveAsTable(name)
    return df.sparkSession.table(name)


def activity(profiles: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per profile with what its user did; both tables are stored by user_id, so no row moves."""
    time = parse_time("action_time")
    per_user = actions.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("session_count"), F.count(F.lit(1)).alias("action_count"),
        F.count_if(F.size(id_array("pay_product_ids")) > 0).alias("payment_count"), F.max(time).alias("last_action_time"))
    counts = ["session_count", "action_count", "payment_count"]
    return profiles.join(per_user, "user_id", "left").select(
        "user_id", "age", "sex", "city", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "last_action_time")


def user_activity_table(spark: SparkSession, root: str, buckets: int = 32, out: str | None = None) -> DataFrame:
    """Actions and profiles as catalogue tables stored by user, and every user's activity as a third.

    Exact repeats of an action are removed before it is stored.
    """
    use_utc(spark)
    out = out or work_dir(spark, "user-activity")
    actions = save_by_key(read_actions(spark, root).dropDuplicates(), "actions_by_user", "user_id", buckets, out)
    profiles = save_by_key(read_table(spark, root, "user_profiles"), "profiles_by_user", "user_id", buckets, out)
    return save_by_key(activity(profiles, actions), "user_activity", "user_id", buckets, out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

USER_ACTIVITY_TABLE_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM visit_actions),
g AS (SELECT user_id, count(DISTINCT session_id) AS s, count(*) AS n,
             count(*) FILTER (regexp_matches(pay_product_ids, '[^, ]')) AS p,
             max(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS t FROM a GROUP BY user_id)
SELECT u.user_id, age, sex, city, coalesce(s, 0) AS session_count, coalesce(n, 0) AS action_count,
       coalesce(p, 0) AS payment_count, t AS last_action_time FROM user_profiles u LEFT JOIN g USING (user_id)
"""
