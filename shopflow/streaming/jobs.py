"""Structured Streaming jobs: marketing windows, file ingest, resumable counts,
early window results and per-batch counters.

Each job reads its input as a file stream under a declared schema, keeps its
progress in a checkpoint under the shared folder, and writes idempotently
(a replayed micro-batch rewrites its own output), so a restart after a lost
executor or driver neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import space_tokens
from shopflow.functions.times import parse_time
from shopflow.operators.timewindows import sliding_count
from shopflow.session import use_utc, work_dir
from shopflow.sources.files import land_in_chunks, land_once, rows_for_batches, time_waves
from shopflow.sources.tables import SCHEMAS, read_table, stream_table
from shopflow.streaming.replay import END_OF_INPUT_SECONDS, Replay

MARKETING_MARKER = {"user_id": "end-of-input", "behavior": "CLICK", "channel": "end-of-input",
                    "timestamp": END_OF_INPUT_SECONDS * 1000}


def promotions(events: DataFrame) -> DataFrame:
    """App-promotion events other than uninstalls, stamped with their event time."""
    return events.where(F.col("behavior") != "UNINSTALL").withColumn(
        "event_time", F.timestamp_millis("timestamp"))


def _marketing_job(spark: SparkSession, root: str, keys: list[str], size: str, slide: str,
                   delay: str, label: str, job_dir: str | None) -> DataFrame:
    from shopflow.streaming.panes import SlidingWindowStream
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, label), "marketing_events")
    stream = promotions(job.source(root)).withWatermark("event_time", delay)
    windows = SlidingWindowStream(job, stream, "event_time", size, slide, keys,
                                  {"event_count": (F.count(F.lit(1)), "sum")})
    return windows.run(MARKETING_MARKER)


def marketing_totals(spark: SparkSession, root: str, size: str = "1 hour",
                     slide: str = "10 seconds", delay: str = "1 day",
                     job_dir: str | None = None) -> DataFrame:
    """Whole streaming job: promotion events (uninstalls excluded) per sliding window.

    The stream's state is one partial count per ten-second pane instead of
    360 copies of every event; each window is appended once, computed from
    the closed panes when the watermark passes its end.
    """
    out = _marketing_job(spark, root, [], size, slide, delay, "marketing-totals", job_dir)
    return out.select("window_start", "window_end", "event_count")


def marketing_by_channel(spark: SparkSession, root: str, size: str = "1 hour",
                         slide: str = "10 seconds", delay: str = "1 day",
                         job_dir: str | None = None) -> DataFrame:
    """Whole streaming job: promotion events per channel and behaviour per sliding window."""
    out = _marketing_job(spark, root, ["channel", "behavior"], size, slide, delay,
                         "marketing-by-channel", job_dir)
    return out.select("window_start", "window_end", "channel", "behavior", "event_count")


def ingest_files(spark: SparkSession, folder: str, table: str, out: str, checkpoint: str,
                 pattern: str = "*.parquet", max_files_per_trigger: int = 1):
    """Start a stream copying every accepted file landing in ``folder`` to ``out`` once.

    Only names matching ``pattern`` are read (in-flight copies with another
    suffix are ignored), at most ``max_files_per_trigger`` files per
    micro-batch; the checkpoint records which files were read, so none is
    read twice after a restart.
    """
    stream = (spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder))
    return (stream.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_file_ingest(spark: SparkSession, root: str, rows_per_file: int | None = None,
                       job_dir: str | None = None) -> DataFrame:
    """Behaviour-log files ingested as they land, one file per trigger.

    Started again with the same ``job_dir``, it goes on where it stopped: the log lands once.
    """
    job = job_dir or work_dir(spark, "stream-file-ingest")
    log = read_table(spark, root, "behavior_log")
    land_once(log, f"{job}/landing", rows_per_file or rows_for_batches(log, 6))
    ingest_files(spark, f"{job}/landing", "behavior_log", f"{job}/output",
                 f"{job}/checkpoint").awaitTermination()
    return spark.read.schema(SCHEMAS["behavior_log"]).parquet(f"{job}/output")


def resumable_behavior_count(spark: SparkSession, root: str, rows_per_file: int | None = None,
                             job_dir: str | None = None) -> DataFrame:
    """All-time event count per behaviour, surviving a stop and restart midway.

    The log lands in two waves of files of at most ``rows_per_file`` rows, read
    one file per trigger (a per-trigger row cap).  The job stops after the
    first wave and restarts from its checkpoint for the second; the running
    counts live in the checkpointed state and the complete-mode result table
    is rewritten by every micro-batch, so nothing is lost or counted twice.
    Each wave lands once, so the whole job can be started again with the same ``job_dir``.
    """
    job = job_dir or work_dir(spark, "resumable-behavior-count")
    log = read_table(spark, root, "behavior_log")
    rows_per_file = rows_per_file or rows_for_batches(log, 6)
    first, *later = time_waves(log, "timestamp", 2)
    land_once(first, f"{job}/landing/0", rows_per_file)
    counts = (stream_table(spark, f"{job}/landing", "behavior_log", 1, glob="*.parquet")
              .groupBy("behavior").agg(F.count(F.lit(1)).alias("event_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{job}/result/v={batch_id}")

    def start():
        return (counts.writeStream.foreachBatch(publish).outputMode("complete")
                .option("checkpointLocation", f"{job}/checkpoint").trigger(availableNow=True)
                .start())
    start().awaitTermination()
    for i, wave in enumerate(later, 1):
        land_once(wave, f"{job}/landing/{i}", rows_per_file)
        start().awaitTermination()
    latest = spark.read.parquet(f"{job}/result").agg(F.max("v")).first()[0]
    return spark.read.parquet(f"{job}/result/v={latest}").select("behavior", "event_count")


def early_window_results(spark: SparkSession, root: str, size: str = "1 hour",
                         waves: int = 6, delay: str = "1 day",
                         job_dir: str | None = None) -> DataFrame:
    """Hourly view counts published before each window closes.

    In update mode every micro-batch publishes the current value of each
    window it touched, so a consumer sees a running count long before the
    watermark closes the window.  The log lands in ``waves`` of event time, each
    of them one micro-batch, so no view is late however the log was split into
    files.  Returns every published value with its batch id; ``is_latest`` marks
    the last value published for a window.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "early-window-results"), "behavior_log")
    log = read_table(spark, root, "behavior_log")
    landing = f"{job.job_dir}/landing"
    log.limit(0).write.mode("ignore").parquet(landing)
    views = (job.source(landing, glob="*.parquet")
             .where(F.col("behavior") == "pv")
             .withColumn("event_time", F.timestamp_seconds("timestamp"))
             .withWatermark("event_time", delay))
    counts = views.groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("view_count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "view_count")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite").parquet(f"{job.output}/b={batch_id}")

    def start():
        return (counts.writeStream.foreachBatch(publish).outputMode("update")
                .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    for i, part in enumerate(time_waves(log, "timestamp", waves)):
        land_once(part, f"{landing}/{i}")
        job.run(start)
    from pyspark.sql import Window
    published = spark.read.parquet(job.output).drop("b")
    last = F.max("batch_id").over(Window.partitionBy("window_start"))
    return published.select("window_start", "window_end", "batch_id", "view_count",
                            (F.col("batch_id") == last).alias("is_latest"))


def per_batch_counts(spark: SparkSession, root: str, rows_per_file: int | None = None,
                     job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: events per behaviour, the batch total and the running total.

    The running total is carried from the previous batch's published row, so
    it is exact under retries (a replayed batch recomputes the same values).
    """
    job = job_dir or work_dir(spark, "per-batch-counts")
    land_in_chunks(read_table(spark, root, "marketing_events"), f"{job}/landing",
                   "marketing_events", rows_per_file)
    stream = (spark.readStream.schema(SCHEMAS["marketing_events"])
              .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", "1")
              .parquet(f"{job}/landing"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = 0
        if batch_id > 0:
            prev = spark.read.parquet(f"{job}/totals/b={batch_id - 1}").first()
            before = prev["cumulative_total"] if prev else 0
        counts = batch.groupBy("behavior").agg(F.count(F.lit(1)).alias("batch_count"))
        total = counts.agg(F.coalesce(F.sum("batch_count"), F.lit(0)).alias("batch_total"))
        out = counts.withColumn("batch_total", total.scalar()).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "behavior", "batch_count",
            F.col("batch_total").cast("bigint").alias("batch_total"),
            (F.col("batch_total") + F.lit(before)).cast("bigint").alias("cumulative_total"))
        out.write.mode("overwrite").parquet(f"{job}/counts/b={batch_id}")
        total.select((F.col("batch_total") + F.lit(before)).cast("bigint")
                     .alias("cumulative_total")).write.mode("overwrite").parquet(
            f"{job}/totals/b={batch_id}")

    (stream.writeStream.foreachBatch(publish).option("checkpointLocation", f"{job}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(f"{job}/counts").drop("b")


def windowed_keyword_count(spark: SparkSession, root: str, size: str = "15 seconds",
                           slide: str = "5 seconds") -> DataFrame:
    """Search-word counts per sliding event-time window; windows without the word have no row."""
    use_utc(spark)
    acts = read_table(spark, root, "visit_actions").where(F.col("search_keywords").isNotNull())
    words = acts.select(parse_time("action_time").alias("t"),
                        F.explode(space_tokens("search_keywords")).alias("word"))
    return sliding_count(words, "t", size, slide, ["word"], "word_count").select(
        "window_start", "window_end", "word", "word_count")


# ---------------------------------------------------------------- reference SQL (DuckDB)

MARKETING_TOTALS_SQL = """
WITH p AS (SELECT CAST(floor(timestamp / 10000) AS BIGINT) AS pane FROM marketing_events
           WHERE behavior <> 'UNINSTALL'),
w AS (SELECT (pane - i) * 10 AS ws FROM p, range(0, 360) t(i))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(*) AS event_count FROM w GROUP BY ws
"""

MARKETING_BY_CHANNEL_SQL = """
WITH p AS (SELECT channel, behavior, CAST(floor(timestamp / 10000) AS BIGINT) AS pane FROM marketing_events
           WHERE behavior <> 'UNINSTALL'),
w AS (SELECT channel, behavior, (pane - i) * 10 AS ws FROM p, range(0, 360) t(i))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       channel, behavior, count(*) AS event_count FROM w GROUP BY ws, channel, behavior
"""

STREAM_FILE_INGEST_SQL = "SELECT * FROM behavior_log"

RESUMABLE_BEHAVIOR_COUNT_SQL = """
SELECT behavior, count(*) AS event_count FROM behavior_log GROUP BY behavior
"""

WINDOWED_KEYWORD_COUNT_SQL = """
WITH t AS (SELECT CAST(floor(epoch(strptime(action_time, '%Y-%m-%d %H:%M:%S')) / 5) AS BIGINT) AS pane,
                  unnest(string_split(search_keywords, ' ')) AS word
           FROM visit_actions WHERE search_keywords IS NOT NULL),
w AS (SELECT word, (pane - i) * 5 AS ws FROM t, range(0, 3) r(i) WHERE word <> '')
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       word, count(*) AS word_count FROM w GROUP BY ws, word
"""
