"""Advertising click analytics over ``ad_clicks``.

Click-fraud capping (the first 100 clicks per user, ad and UTC day pass),
blocklists, per-ad reports and per-province sliding counts.  Click bots
concentrate many rows on one (user, ad, day), so the cap never sorts a
whole group: the 101st click comes from a ``row_number`` filtered by a
literal, which Spark cuts to 101 rows per group on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.ranking import top_n_per_group
from shopflow.operators.sizing import broadcast_if_small
from shopflow.operators.timewindows import sliding_count
from shopflow.session import use_utc, work_dir
from shopflow.sources.files import land_once, time_waves
from shopflow.sources.tables import read_table
from shopflow.streaming.replay import Replay

CAP = 100
GROUP = ["user_id", "ad_id", "day"]


def with_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("day", F.to_date(F.timestamp_seconds("timestamp")))


def _click_order():
    return [F.col("timestamp").asc(), F.col("province").asc_nulls_first(),
            F.col("city").asc_nulls_first()]


def cap_clicks(clicks: DataFrame, cap: int = CAP) -> tuple[DataFrame, DataFrame]:
    """Split clicks into (passing clicks, warnings).

    Warnings: one row per (user_id, ad_id, day) with more than ``cap`` clicks,
    at the time of click ``cap + 1``, with the number of blocked clicks.
    Passing: every click of a group within the cap, plus the first ``cap``
    clicks of each capped group.
    """
    c = with_day(clicks)
    sizes = c.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"))
    over = sizes.where(F.col("_n") > cap)
    head = top_n_per_group(c, GROUP, _click_order(), cap + 1, "_rn")
    warnings = (head.where(F.col("_rn") == cap + 1).join(over, GROUP)
                .select("user_id", "ad_id", "day",
                        F.timestamp_seconds("timestamp").alias("warn_time"),
                        (F.col("_n") - cap).cast("bigint").alias("blocked_clicks")))
    capped_groups = over.select(*GROUP)
    free = c.join(broadcast_if_small(capped_groups, 1_000_000), GROUP, "left_anti")
    kept_head = head.where(F.col("_rn") <= cap).join(capped_groups, GROUP, "left_semi").drop("_rn")
    passing = free.unionByName(kept_head)
    return passing, warnings


def ad_click_cap(spark: SparkSession, root: str, cap: int = CAP, delay: str = "1 day", last: bool = True,
                 job_dir: str | None = None) -> DataFrame:
    """Click-fraud blacklist as a streaming job: warnings, with passing clicks as a side output.

    The stream holds each user's, ad's and UTC day's clicks until the watermark, ``delay`` back,
    passes the end of the day, and then drops them from its state.  As all clicks of a day close
    together, :func:`cap_clicks` splits them at once.  A micro-batch that is repeated after a
    failure replaces its own files.
    """
    from shopflow.streaming.replay import END_OF_INPUT_SECONDS
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "ad-click-cap"), "ad_clicks")
    fields = ["user_id", "ad_id", "province", "city", "timestamp"]
    clicks = job.source(root).withColumn("t", F.timestamp_seconds("timestamp")).withWatermark("t", delay)
    closed = clicks.groupBy(F.window("t", "1 day"), *fields).agg(F.count(F.lit(1)).alias("n")).select(*fields, "n")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        repeated = batch.select(*fields, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy")).drop("_copy")
        passing, warnings = cap_clicks(repeated, cap)
        passing.drop("day").write.mode("overwrite").parquet(f"{job.output}/kind=pass/batch={batch_id}")
        warnings.write.mode("overwrite").parquet(f"{job.output}/kind=warning/batch={batch_id}")
        batch.unpersist()

    def start():
        return (closed.writeStream.foreachBatch(publish).outputMode("append")
                .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    job.run(start, *[{"user_id": -1, "ad_id": -1, "province": "", "city": None,
                      "timestamp": END_OF_INPUT_SECONDS}] if last else [])
    return spark.read.schema("user_id bigint, ad_id bigint, day date, warn_time timestamp, blocked_clicks bigint").parquet(
        f"{job.output}/kind=warning").drop("batch")


def ad_click_cap_batch(spark: SparkSession, root: str, cap: int = CAP, out: str | None = None
                       ) -> DataFrame:
    """Batch form of :func:`ad_click_cap`; the passing clicks are written as a side output."""
    use_utc(spark)
    out = out or work_dir(spark, "ad-click-cap")
    passing, warnings = cap_clicks(read_table(spark, root, "ad_clicks"), cap)
    passing.write.mode("overwrite").parquet(f"{out}/passing")
    warnings.write.mode("overwrite").parquet(f"{out}/warnings")
    return spark.read.parquet(f"{out}/warnings")


def ad_clicks_by_province(spark: SparkSession, root: str, size: str = "1 hour",
                          slide: str = "5 seconds", cap: int = CAP, delay: str = "1 day",
                          job_dir: str | None = None) -> DataFrame:
    """Whole job: clicks passing the daily cap, counted per province over sliding windows.

    The cap stage writes passing clicks and warnings to their own outputs;
    the window stage reads the passing clicks as a stream, behind a watermark
    on click time, and appends each closed window once.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "ad-clicks-by-province"), "ad_clicks")
    passing, warnings = cap_clicks(read_table(spark, root, "ad_clicks"), cap)
    warnings.write.mode("overwrite").parquet(f"{job.job_dir}/warnings")
    passing.drop("day").write.mode("overwrite").parquet(f"{job.job_dir}/passing")
    stream = (job.source(f"{job.job_dir}/passing", glob="*.parquet")
              .withColumn("click_time", F.timestamp_seconds("timestamp"))
              .withWatermark("click_time", delay))
    from shopflow.streaming.panes import SlidingWindowStream
    from shopflow.streaming.replay import END_OF_INPUT_SECONDS
    windows = SlidingWindowStream(job, stream, "click_time", size, slide, ["province"],
                                  {"click_count": (F.count(F.lit(1)), "sum")})
    out = windows.run({"user_id": 0, "ad_id": 0, "province": "", "city": None,
                       "timestamp": END_OF_INPUT_SECONDS})
    return out.select("window_start", "window_end", "province", "click_count")


def ad_clicks_by_province_batch(spark: SparkSession, root: str, size: str = "1 hour",
                                slide: str = "5 seconds", cap: int = CAP) -> DataFrame:
    """Batch form of :func:`ad_clicks_by_province`."""
    use_utc(spark)
    passing, _ = cap_clicks(read_table(spark, root, "ad_clicks"), cap)
    return sliding_count(passing.withColumn("click_time", F.timestamp_seconds("timestamp")),
                         "click_time", size, slide, ["province"], "click_count")


def blocked_users(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """Users who ever clicked one ad more than ``cap`` times in one UTC day."""
    return (with_day(clicks).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > cap).select("user_id").distinct())


def exclude_blocked_clickers(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Ad clicks of users not on the blocklist; the blocklist is broadcast after a size check."""
    use_utc(spark)
    clicks = read_table(spark, root, "ad_clicks")
    blocklist = broadcast_if_small(blocked_users(clicks, cap), 1_000_000)
    return clicks.join(blocklist, "user_id", "left_anti").select(
        "user_id", "ad_id", "province", "city", "timestamp")


def exclude_blocked_stream(spark: SparkSession, root: str, cap: int = CAP,
                           job_dir: str | None = None) -> DataFrame:
    """Streaming form: clicks read as a stream, anti-joined with the static blocklist."""
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "exclude-blocked"), "ad_clicks")
    blocklist = broadcast_if_small(blocked_users(read_table(spark, root, "ad_clicks"), cap),
                                   1_000_000)
    kept = job.source(root).join(blocklist, "user_id", "left_anti")

    def start():
        return (kept.writeStream.format("parquet").option("path", job.output)
                .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    job.run(start)
    return spark.read.parquet(job.output)


def ad_click_volume(spark: SparkSession, root: str) -> DataFrame:
    """Click rows per ad, most clicked first, ranked from 1."""
    counts = read_table(spark, root, "ad_clicks").groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("click_count"))
    from shopflow.operators.ranking import global_ordinal
    ranked = global_ordinal(counts, [F.col("click_count").desc(), F.col("ad_id").asc()], "rank")
    return ranked.select("ad_id", "click_count", F.col("rank").cast("int").alias("rank"))


def ad_unique_clickers(spark: SparkSession, root: str, province: str | None = None) -> DataFrame:
    """Distinct users per ad, optionally within one province."""
    clicks = read_table(spark, root, "ad_clicks")
    if province is not None:
        clicks = clicks.where(F.col("province") == province)
    pairs = clicks.select("ad_id", "user_id").distinct()
    return pairs.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicker_count"))


def ad_top_provinces(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three provinces with most clicks per ad."""
    counts = read_table(spark, root, "ad_clicks").groupBy("ad_id", "province").agg(
        F.count(F.lit(1)).alias("click_count"))
    return top_n_per_group(counts, ["ad_id"], [F.col("click_count").desc(),
                                               F.col("province").asc()], n).select(
        "ad_id", "rank", "province", "click_count")


def ad_top_clickers(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three users with most clicks per ad."""
    counts = read_table(spark, root, "ad_clicks").groupBy("ad_id", "user_id").agg(
        F.count(F.lit(1)).alias("click_count"))
    return top_n_per_group(counts, ["ad_id"], [F.col("click_count").desc(),
                                               F.col("user_id").asc()], n).select(
        "ad_id", "rank", "user_id", "click_count")


def daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    return (with_day(read_table(spark, root, "ad_clicks"))
            .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("day_clicks")))


def running_click_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: clicks, running total by day, and the user's overall total.

    The windows run over one row per (user, day), so a user's partition holds
    at most one row per day however many clicks they made.
    """
    use_utc(spark)
    d = daily_clicks(spark, root)
    running = Window.partitionBy("user_id").orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return d.select("user_id", "day", "day_clicks",
                    F.sum("day_clicks").over(running).cast("bigint").alias("running_clicks"),
                    F.sum("day_clicks").over(Window.partitionBy("user_id")).cast("bigint")
                    .alias("total_clicks"))


def moving_two_day_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Per user and active day: that day's clicks plus those of the previous active day."""
    use_utc(spark)
    d = daily_clicks(spark, root)
    frame = Window.partitionBy("user_id").orderBy("day").rowsBetween(-1, 0)
    return d.select("user_id", "day", "day_clicks",
                    F.sum("day_clicks").over(frame).cast("bigint").alias("moving_clicks"))


def late_tolerant_count(spark: SparkSession, root: str, size: str = "1 minute",
                        lateness: str = "60 seconds", waves: int = 6,
                        job_dir: str | None = None) -> DataFrame:
    """Per-minute click counts that accept rows up to ``lateness`` late and revise the window.

    The clicks land in ``waves`` of event time, each of them one micro-batch, so none is later
    than allowed however the table was split into files.  In update mode a
    window's count is re-emitted whenever late rows within the watermark
    revise it; rows later than that are dropped and show up in the query's
    ``numRowsDroppedByWatermark`` metric.  Returns, per window, the last
    emitted count and how many times it was emitted.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "late-tolerant-count"), "ad_clicks")
    clicks, landing = read_table(spark, root, "ad_clicks"), f"{job.job_dir}/landing"
    clicks.limit(0).write.mode("ignore").parquet(landing)
    stream = (job.source(landing, glob="*.parquet")
              .withColumn("click_time", F.timestamp_seconds("timestamp"))
              .withWatermark("click_time", lateness))
    counts = stream.groupBy(F.window("click_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("click_count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "click_count")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{job.output}/batch={batch_id}")

    def start():
        return (counts.writeStream.foreachBatch(write).outputMode("update")
                .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    for i, part in enumerate(time_waves(clicks, "timestamp", waves)):
        land_once(part, f"{landing}/{i}")
        job.run(start)
    emitted = spark.read.parquet(job.output)
    return emitted.groupBy("window_start", "window_end").agg(
        F.max_by("click_count", "batch_id").alias("click_count"),
        F.count(F.lit(1)).alias("emissions"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CAP_CTE = """
c AS (SELECT *, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day FROM ad_clicks),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day
                                   ORDER BY timestamp, province NULLS FIRST, city NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY user_id, ad_id, day) AS n FROM c)
"""

AD_CLICK_CAP_SQL = "WITH " + _CAP_CTE + """
SELECT user_id, ad_id, day, make_timestamp(timestamp * 1000000) AS warn_time, n - 100 AS blocked_clicks
FROM r WHERE rn = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = "WITH " + _CAP_CTE + """,
p AS (SELECT province, CAST(floor(timestamp / 5) AS BIGINT) AS pane FROM r WHERE rn <= 100),
w AS (SELECT province, (pane - i) * 5 AS ws FROM p, range(0, 720) t(i))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       province, count(*) AS click_count
FROM w GROUP BY ws, province
"""

EXCLUDE_BLOCKED_CLICKERS_SQL = """
WITH b AS (SELECT DISTINCT user_id FROM (
  SELECT user_id, ad_id, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day, count(*) AS n
  FROM ad_clicks GROUP BY 1, 2, 3) WHERE n > 100)
SELECT user_id, ad_id, province, city, timestamp FROM ad_clicks
WHERE user_id NOT IN (SELECT user_id FROM b)
"""

AD_CLICK_VOLUME_SQL = """
SELECT ad_id, count(*) AS click_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ad_id) AS INTEGER) AS rank
FROM ad_clicks GROUP BY ad_id
"""

AD_UNIQUE_CLICKERS_SQL = """
SELECT ad_id, count(DISTINCT user_id) AS clicker_count FROM ad_clicks GROUP BY ad_id
"""

AD_TOP_PROVINCES_SQL = """
WITH c AS (SELECT ad_id, province, count(*) AS click_count FROM ad_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY click_count DESC, province) AS rk FROM c)
SELECT ad_id, CAST(rk AS INTEGER) AS rank, province, click_count FROM r WHERE rk <= 3
"""

AD_TOP_CLICKERS_SQL = """
WITH c AS (SELECT ad_id, user_id, count(*) AS click_count FROM ad_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY click_count DESC, user_id) AS rk FROM c)
SELECT ad_id, CAST(rk AS INTEGER) AS rank, user_id, click_count FROM r WHERE rk <= 3
"""

RUNNING_CLICK_TOTALS_SQL = """
WITH d AS (SELECT user_id, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day, count(*) AS day_clicks
           FROM ad_clicks GROUP BY 1, 2)
SELECT user_id, day, day_clicks,
       CAST(sum(day_clicks) OVER (PARTITION BY user_id ORDER BY day) AS BIGINT) AS running_clicks,
       CAST(sum(day_clicks) OVER (PARTITION BY user_id) AS BIGINT) AS total_clicks
FROM d
"""

MOVING_TWO_DAY_CLICKS_SQL = """
WITH d AS (SELECT user_id, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day, count(*) AS day_clicks
           FROM ad_clicks GROUP BY 1, 2)
SELECT user_id, day, day_clicks,
       day_clicks + coalesce(lag(day_clicks) OVER (PARTITION BY user_id ORDER BY day), 0) AS moving_clicks
FROM d
"""
