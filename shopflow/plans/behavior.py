"""Item views and basket actions from ``behavior_log``.

Hourly page views and unique visitors (exact, bitmap and approximate), the
sliding hot-items ranking as a whole streaming job, daily category rankings
and de-duplication.  Item popularity is heavily skewed, so every count is a
partial-then-final aggregate and rankings filter ``row_number`` by a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.hashing import decimal_string_hash
from shopflow.operators.ranking import top_n_per_group
from shopflow.operators.timewindows import sliding_count, tumbling
from shopflow.session import use_utc, work_dir
from shopflow.sources.tables import read_table
from shopflow.streaming.panes import SlidingWindowStream
from shopflow.streaming.replay import END_OF_INPUT_SECONDS, Replay

LIVE_DELAY = "1 day"


def views(df: DataFrame) -> DataFrame:
    """'pv' rows with their event time."""
    return df.where(F.col("behavior") == "pv").withColumn(
        "event_time", F.timestamp_seconds("timestamp"))


def rank_hot_items(counts: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(counts, ["window_end"],
                           [F.col("view_count").desc(), F.col("item_id").asc()], n).select(
        "window_end", "rank", "item_id", "view_count")


def hot_items_batch(spark: SparkSession, root: str, size: str = "1 hour",
                    slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """The three most viewed items per sliding window, computed in one batch pass."""
    use_utc(spark)
    counts = sliding_count(views(read_table(spark, root, "behavior_log")), "event_time", size,
                           slide, ["item_id"], "view_count")
    return rank_hot_items(counts, n)


def hot_items(spark: SparkSession, root: str, size: str = "1 hour", slide: str = "5 minutes",
              n: int = 3, delay: str = LIVE_DELAY, last: bool = True, job_dir: str | None = None) -> DataFrame:
    """Whole streaming job: the hot-items ranking from the behaviour log read as a stream.

    The stream holds one count per item and pane of ``slide``, behind a watermark that lies
    ``delay`` back (long enough for the log's late rows).  Windows are added up from closed panes,
    ranked, and appended to the output table, so no count is held once for each window it is in.
    Progress is checkpointed, so a restart neither loses nor recounts rows.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "hot-items"), "behavior_log")
    windows = SlidingWindowStream(
        job, views(job.source(root)).withWatermark("event_time", delay), "event_time", size, slide, ["item_id"],
        {"view_count": (F.count(F.lit(1)), "sum")}, finish=lambda counts: rank_hot_items(counts, n))
    return windows.run({"user_id": 0, "item_id": 0, "category_id": None, "behavior": "pv",
                        "timestamp": END_OF_INPUT_SECONDS} if last else None)


def page_views_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Item views per one-hour tumbling window."""
    use_utc(spark)
    return tumbling(views(read_table(spark, root, "behavior_log")), "event_time", "1 hour", [],
                    [F.count(F.lit(1)).alias("view_count")])


def unique_visitors_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct viewers per one-hour window.

    Distinct (hour, user) pairs are formed first (a shuffle spread over users),
    then counted per hour, so no hour's users are gathered into one set.
    """
    use_utc(spark)
    pairs = (views(read_table(spark, root, "behavior_log"))
             .select(F.window("event_time", "1 hour").alias("w"), "user_id").distinct())
    return pairs.groupBy("w").agg(F.count(F.lit(1)).alias("visitor_count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "visitor_count")


def unique_visitors_bitmap(spark: SparkSession, root: str, bits: int = 29) -> DataFrame:
    """Distinct viewers per hour as set bits of one single-hash bitmap per window.

    Each user id hashes to a position in a ``2^bits`` bitmap; the estimate is
    the number of set bits, so hash collisions can only undercount.  The
    bitmap is built from 32,768-bit chunks with Spark's bitmap aggregates,
    which merge partially on the map side, so memory per window is bounded
    by the bitmap size whatever the traffic.
    """
    use_utc(spark)
    v = views(read_table(spark, root, "behavior_log")).select(
        F.window("event_time", "1 hour").alias("w"),
        (decimal_string_hash(F.col("user_id"), bits) + 1).alias("_pos"))
    chunks = (v.groupBy("w", F.bitmap_bucket_number("_pos").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_pos")).alias("_bits")))
    return (chunks.groupBy("w").agg(F.sum(F.bitmap_count("_bits")).cast("bigint")
                                    .alias("visitor_estimate"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "visitor_estimate"))


def unique_visitors_approx(spark: SparkSession, root: str, log2_registers: int = 16) -> DataFrame:
    """Approximate distinct viewers per hour, from one HyperLogLog sketch per window.

    A sketch takes at most ``2 ** log2_registers`` bytes whatever the traffic; its relative
    standard error is about ``1.04 / sqrt(2 ** log2_registers)``, 0.4 % by default.
    """
    use_utc(spark)
    v = views(read_table(spark, root, "behavior_log")).select(
        F.window("event_time", "1 hour").alias("w"), "user_id")
    sketches = v.groupBy("w").agg(F.hll_sketch_agg("user_id", log2_registers).alias("s"))
    return sketches.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           F.hll_sketch_estimate("s").alias("visitor_estimate"))


def dedupe_behavior_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each distinct behaviour-log row once, written as Parquet (overwriting earlier output)."""
    out = out or work_dir(spark, "behavior-log-distinct")
    read_table(spark, root, "behavior_log").dropDuplicates().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def max_per_hour_summed(spark: SparkSession, root: str) -> DataFrame:
    """Per item, the largest hourly view count of each day summed over days."""
    use_utc(spark)
    v = views(read_table(spark, root, "behavior_log"))
    hourly = v.groupBy("item_id", F.to_date("event_time").alias("day"),
                       F.hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    daily = hourly.groupBy("item_id", "day").agg(F.max("n").alias("peak"))
    return daily.groupBy("item_id").agg(F.sum("peak").cast("bigint").alias("sum_of_daily_peaks"))


def views_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    """View rows of items the same user never bought; repeated rows kept."""
    log = read_table(spark, root, "behavior_log")
    bought = log.where(F.col("behavior") == "buy").select("user_id", "item_id").distinct()
    return (log.where(F.col("behavior") == "pv").join(bought, ["user_id", "item_id"], "left_anti")
            .select("user_id", "item_id", "category_id", "timestamp"))


def daily_top_categories(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top three categories per UTC day by purchase rows."""
    use_utc(spark)
    buys = read_table(spark, root, "behavior_log").where(
        (F.col("behavior") == "buy") & F.col("category_id").isNotNull())
    counts = buys.groupBy(F.to_date(F.timestamp_seconds("timestamp")).alias("day"),
                          "category_id").agg(F.count(F.lit(1)).alias("buy_count"))
    return top_n_per_group(counts, ["day"], [F.col("buy_count").desc(),
                                             F.col("category_id").asc()], n).select(
        "day", "rank", "category_id", "buy_count")


# ---------------------------------------------------------------- reference SQL (DuckDB)

HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, CAST(floor(timestamp / 300) AS BIGINT) AS pane FROM behavior_log
           WHERE behavior = 'pv'),
w AS (SELECT item_id, (pane - i) * 300 + 3600 AS we FROM v, range(0, 12) r(i)),
g AS (SELECT we, item_id, count(*) AS view_count FROM w GROUP BY we, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY view_count DESC, item_id) AS rk FROM g)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, view_count
FROM r WHERE rk <= 3
"""

PAGE_VIEWS_HOURLY_SQL = """
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) AS view_count
FROM (SELECT CAST(floor(timestamp / 3600) AS BIGINT) AS h FROM behavior_log WHERE behavior = 'pv')
GROUP BY h
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS visitor_count
FROM (SELECT CAST(floor(timestamp / 3600) AS BIGINT) AS h, user_id FROM behavior_log WHERE behavior = 'pv')
GROUP BY h
"""

UNIQUE_VISITORS_BITMAP_SQL = """
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(DISTINCT list_reduce(str_split(CAST(abs(user_id) AS VARCHAR), ''),
                                  lambda acc, c: (acc * 61 + ascii(c)) % 536870912, 0::BIGINT)) AS visitor_estimate
FROM (SELECT CAST(floor(timestamp / 3600) AS BIGINT) AS h, user_id FROM behavior_log WHERE behavior = 'pv')
GROUP BY h
"""

DEDUPE_BEHAVIOR_LOG_SQL = "SELECT DISTINCT * FROM behavior_log"

MAX_PER_HOUR_SUMMED_SQL = """
WITH h AS (SELECT item_id, CAST(floor(timestamp / 3600) AS BIGINT) AS hr, count(*) AS n
           FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2),
d AS (SELECT item_id, hr // 24 AS day, max(n) AS peak FROM h GROUP BY 1, 2)
SELECT item_id, CAST(sum(peak) AS BIGINT) AS sum_of_daily_peaks FROM d GROUP BY item_id
"""

VIEWS_WITHOUT_PURCHASE_SQL = """
SELECT v.user_id, v.item_id, v.category_id, v.timestamp FROM behavior_log v
WHERE v.behavior = 'pv' AND NOT EXISTS (
  SELECT 1 FROM behavior_log b WHERE b.behavior = 'buy' AND b.user_id = v.user_id AND b.item_id = v.item_id)
"""

DAILY_TOP_CATEGORIES_SQL = """
WITH c AS (SELECT CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day, category_id, count(*) AS buy_count
           FROM behavior_log WHERE behavior = 'buy' AND category_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY buy_count DESC, category_id) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, category_id, buy_count FROM r WHERE rk <= 3
"""
