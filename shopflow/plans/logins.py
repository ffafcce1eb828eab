"""Login-failure detection over ``login_events``.

Events of a user are taken in event-time order (``event_time``, then
``event_type``, then ``ip``), never in arrival order.  Identical rows are
separate events; a row-unique tiebreak makes the order total.  Neighbours
come from hot-key-safe bucketed windows, so one very active account does not
end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.sequences import fill_from_neighbours, with_neighbour
from shopflow.session import use_utc, work_dir
from shopflow.sources.tables import read_table

ORDER = ["event_time", "event_type", "ip", "_tie"]


def ordered_logins(logins: DataFrame) -> DataFrame:
    return logins.withColumn("_tie", F.monotonically_increasing_id())


def hour_bucket(col: str = "event_time") -> Column:
    return F.floor(F.col(col) / 3600)


def fail_pairs(logins: DataFrame, within_s: int = 2) -> DataFrame:
    """Consecutive events of one user that are both failures less than ``within_s`` apart."""
    nxt = with_neighbour(ordered_logins(logins), ["user_id"], ORDER,
                         ["event_time", "event_type", "ip"], hour_bucket(), "next")
    hits = nxt.where((F.col("event_type") == "fail") & (F.col("next_event_type") == "fail")
                     & (F.col("next_event_time") - F.col("event_time") < within_s))
    return hits.select("user_id", F.col("event_time").alias("first_fail"),
                       F.col("next_event_time").alias("last_fail"),
                       F.col("next_ip").alias("fail_ip"))


def quick_failures(events: DataFrame, within_s: int) -> DataFrame:
    """Pairs of failures in a row less than ``within_s`` apart, from a stream with the watermark on ``t``.

    Each user's events are put in order per minute.  Two minutes that follow each other then meet
    in one window, so that the last event of one is compared with the first of the next.
    """
    pane_s = max(60, within_s)
    minutes = events.groupBy(F.window("t", f"{pane_s} seconds").alias("pane"), "user_id").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "event_type", "ip"))).alias("e"))
    size = F.size("e")
    inside = F.zip_with(F.slice("e", 1, size - 1), F.slice("e", 2, size), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def quick(pair):
        return ((pair["a"]["event_type"] == "fail") & (pair["b"]["event_type"] == "fail")
                & (pair["b"]["event_time"] - pair["a"]["event_time"] < within_s))

    # kept as a number, as the end of a minute is the event time from here on
    ends = minutes.select("user_id", F.window_time("pane").alias("time"), F.unix_seconds("pane.start").alias("at"),
                          F.filter(inside, quick).alias("pairs"), F.get("e", F.lit(0)).alias("first"),
                          F.element_at("e", -1).alias("last"))
    earlier = F.col("at") == F.unix_seconds("w.start")
    met = ends.select(F.window("time", f"{2 * pane_s} seconds", f"{pane_s} seconds").alias("w"), "*").groupBy("w", "user_id").agg(
        F.max(F.when(earlier, F.col("pairs"))).alias("pairs"), F.max(F.when(earlier, F.col("last"))).alias("a"),
        F.max(F.when(~earlier, F.col("first"))).alias("b"))
    across = F.filter(F.array(F.struct("a", "b")), quick)
    return met.where("a IS NOT NULL").select("user_id", F.explode(F.concat("pairs", across)).alias("p")).select(
        "user_id", F.timestamp_seconds("p.a.event_time").alias("first_fail_time"),
        F.timestamp_seconds("p.b.event_time").alias("last_fail_time"), F.col("p.b.ip").alias("fail_ip"))


def login_fail_pairs(spark: SparkSession, root: str, within_s: int = 2, delay: str = "1 day", last: bool = True,
                     job_dir: str | None = None) -> DataFrame:
    """Whole detection job: warnings for two failed logins in a row less than two seconds apart.

    Events are read as a stream in arrival order and held until the watermark, ``delay`` back,
    has passed them, so that pairs follow event time (then outcome, then address).
    """
    from shopflow.streaming.replay import END_OF_INPUT_SECONDS, Replay, published
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "login-fail-pairs"), "login_events")
    events = job.source(root).withColumn("t", F.timestamp_seconds("event_time")).withWatermark("t", delay)
    return published(job, quick_failures(events, within_s),
                     "user_id bigint, first_fail_time timestamp, last_fail_time timestamp, fail_ip string",
                     [{"user_id": -1, "ip": "", "event_type": "success", "event_time": END_OF_INPUT_SECONDS}] if last else [])


def login_fail_pairs_batch(spark: SparkSession, root: str, within_s: int = 2,
                           out: str | None = None) -> DataFrame:
    """Batch form of :func:`login_fail_pairs`, written out."""
    use_utc(spark)
    out = out or work_dir(spark, "login-fail-pairs")
    pairs = fail_pairs(read_table(spark, root, "login_events"), within_s)
    warnings = pairs.select("user_id", F.timestamp_seconds("first_fail").alias("first_fail_time"),
                            F.timestamp_seconds("last_fail").alias("last_fail_time"), "fail_ip")
    warnings.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_warning_documents(spark: SparkSession, root: str, out: str | None = None
                             ) -> DataFrame:
    """Login warnings as compact JSON documents of string fields, written as text files."""
    from shopflow.sources.files import export_documents
    out = out or work_dir(spark, "warning-documents")
    pairs = fail_pairs(read_table(spark, root, "login_events")).select(
        "user_id", "first_fail", "last_fail", F.col("fail_ip").alias("ip"))
    export_documents(pairs, out, ["user_id", "first_fail", "last_fail", "ip"])
    return spark.read.text(out)


def _burst_fold(events: Column, max_fails: int, within_s: int) -> Column:
    """Fold one island's ordered (t, is_fail) events through the failure-timer machine."""
    init = F.struct(F.lit(False).alias("open"), F.lit(0).cast("bigint").alias("deadline"),
                    F.lit(0).cast("bigint").alias("cnt"), F.lit(0).cast("bigint").alias("first"),
                    F.lit(0).cast("bigint").alias("last"),
                    F.array().cast("array<struct<first:bigint,last:bigint,cnt:bigint>>")
                    .alias("out"))

    def step(s, e):
        expired = s["open"] & (e["t"] >= s["deadline"])
        emit = expired & (s["cnt"] >= max_fails)
        out = F.when(emit, F.concat(s["out"], F.array(F.struct(
            s["first"].alias("first"), s["last"].alias("last"), s["cnt"].alias("cnt"))))
        ).otherwise(s["out"])
        still_open = s["open"] & ~expired
        is_fail = e["fail"]
        return F.struct(
            F.when(is_fail, F.lit(True)).otherwise(F.lit(False)).alias("open"),
            F.when(is_fail & still_open, s["deadline"]).otherwise(e["t"] + within_s).alias("deadline"),
            F.when(is_fail & still_open, s["cnt"] + 1).otherwise(F.lit(1).cast("bigint")).alias("cnt"),
            F.when(is_fail & still_open, s["first"]).otherwise(e["t"]).alias("first"),
            e["t"].alias("last"),
            out.alias("out"))

    def finish(s):
        return F.when(s["open"] & (s["cnt"] >= max_fails), F.concat(s["out"], F.array(F.struct(
            s["first"].alias("first"), s["last"].alias("last"), s["cnt"].alias("cnt"))))
        ).otherwise(s["out"])
    return F.aggregate(events, init, step, finish)


def fail_bursts(logins: DataFrame, max_fails: int = 2, within_s: int = 2) -> DataFrame:
    """Timer-based failure bursts per user.

    A timer can only span events less than ``within_s`` apart, so a user's
    events split into islands at every gap of ``within_s`` or more, and each
    island is folded on its own with a higher-order ``aggregate``.
    """
    ev = ordered_logins(logins)
    prev = with_neighbour(ev, ["user_id"], ORDER, ["event_time"], hour_bucket(), "prev")
    starts = prev.withColumn("_start", F.when(
        F.col("prev_event_time").isNull()
        | (F.col("event_time") - F.col("prev_event_time") >= within_s),
        F.struct(*[F.col(c) for c in ORDER])))
    islands = fill_from_neighbours(starts, ["user_id"], ORDER, "_start", hour_bucket(),
                                   "_island", "forward")
    per_island = (islands.groupBy("user_id", "_island")
                  .agg(F.count_if(F.col("event_type") == "fail").alias("_fails"),
                       F.array_sort(F.collect_list(F.struct(
                           *[F.col(c) for c in ORDER],
                           F.col("event_time").alias("t"),
                           (F.col("event_type") == "fail").alias("fail")))).alias("_events"))
                  .where(F.col("_fails") >= max_fails))
    bursts = per_island.select("user_id", F.explode(_burst_fold(
        F.transform("_events", lambda e: F.struct(e["t"].alias("t"), e["fail"].alias("fail"))),
        max_fails, within_s)).alias("b"))
    return bursts.select("user_id", F.col("b.first").alias("first_fail"),
                         F.col("b.last").alias("last_fail"), F.col("b.cnt").alias("fail_count"))


def login_fail_bursts(spark: SparkSession, root: str, max_fails: int = 2, within_s: int = 2
                      ) -> DataFrame:
    """Warnings from the failure timer: two or more failures before a 2-second deadline."""
    use_utc(spark)
    b = fail_bursts(read_table(spark, root, "login_events"), max_fails, within_s)
    return b.select("user_id", F.timestamp_seconds("first_fail").alias("first_fail_time"),
                    F.timestamp_seconds("last_fail").alias("last_fail_time"), "fail_count")


def login_fail_bursts_stream(spark: SparkSession, root: str, max_fails: int = 2,
                             within_s: int = 2, delay: str = "1 day",
                             job_dir: str | None = None) -> DataFrame:
    """Streaming form of :func:`login_fail_bursts`: the failure timer over sessions of each user.

    A timer spans events less than ``within_s`` apart, so a user's events are held in session windows
    with that gap.  Once the watermark, ``delay`` back, has passed a session, its events are put in order
    and folded through the timer, even when the user sends nothing more.
    """
    from shopflow.streaming.replay import END_OF_INPUT_SECONDS, Replay, published
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "login-fail-bursts"), "login_events")
    events = job.source(root).withColumn("t", F.timestamp_seconds("event_time")).withWatermark("t", delay)
    sessions = events.groupBy(F.session_window("t", f"{within_s} seconds"), "user_id").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "event_type", "ip"))).alias("events"))
    timed = F.transform("events", lambda e: F.struct(e["event_time"].alias("t"), (e["event_type"] == "fail").alias("fail")))
    bursts = sessions.where(F.size("events") >= max_fails).select("user_id", F.explode(_burst_fold(timed, max_fails, within_s)).alias("b"))
    return published(job, bursts.select("user_id", F.timestamp_seconds("b.first").alias("first_fail_time"),
                                        F.timestamp_seconds("b.last").alias("last_fail_time"), F.col("b.cnt").alias("fail_count")),
                     "user_id bigint, first_fail_time timestamp, last_fail_time timestamp, fail_count bigint",
                     [{"user_id": -1, "ip": "", "event_type": "success", "event_time": END_OF_INPUT_SECONDS}])


def login_status_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The event just before each switch between success and failure, exported as CSV."""
    use_utc(spark)
    nxt = with_neighbour(ordered_logins(read_table(spark, root, "login_events")), ["user_id"],
                         ORDER, ["event_type"], hour_bucket(), "next")
    changes = nxt.where(F.col("next_event_type") != F.col("event_type")).select(
        "user_id", F.timestamp_seconds("event_time").alias("event_time"), "event_type", "ip",
        "next_event_type")
    out = out or work_dir(spark, "login-status-changes")
    changes.write.mode("overwrite").option("header", "true").csv(out)
    return changes


def follow_sequence(spark: SparkSession, root: str, within_s: int = 60, strict: bool = False,
                    out: str | None = None) -> DataFrame:
    """A failed login followed by a successful one of the same user within ``within_s``.

    Not strict: the first later success (any events between).  Strict: the
    very next event must be the success.  Failures without a match are
    timed-out starts, written to a side output.
    """
    use_utc(spark)
    ev = ordered_logins(read_table(spark, root, "login_events"))
    if strict:
        nxt = with_neighbour(ev, ["user_id"], ORDER, ["event_time", "event_type"], hour_bucket(),
                             "next")
        match = F.when(F.col("next_event_type") == "success", F.col("next_event_time"))
        cand = nxt.withColumn("_succ", match)
    else:
        succ = ev.withColumn("_succ_t", F.when(F.col("event_type") == "success",
                                                F.col("event_time")))
        cand = fill_from_neighbours(succ, ["user_id"], ORDER, "_succ_t", hour_bucket(), "_succ",
                                    "backward")
    fails = cand.where(F.col("event_type") == "fail")
    ok = F.col("_succ").isNotNull() & (F.col("_succ") - F.col("event_time") <= within_s)
    out = out or work_dir(spark, "follow-sequence")
    fails.where(~ok).select("user_id", F.timestamp_seconds("event_time").alias("fail_time")
                            ).write.mode("overwrite").parquet(f"{out}/timed_out")
    return fails.where(ok).select("user_id", F.timestamp_seconds("event_time").alias("fail_time"),
                                  F.timestamp_seconds("_succ").alias("success_time"))


def shared_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses seen in both the web-server log and the login log."""
    lines = read_table(spark, root, "request_log").where(F.col("line") != "")
    web = lines.select(F.substring_index("line", " ", 1).alias("ip"))
    return web.intersect(read_table(spark, root, "login_events").select("ip"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ORDERED_LOGINS = """
o AS (SELECT *, lead(event_type) OVER w AS nt, lead(event_time) OVER w AS nx, lead(ip) OVER w AS nip
      FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_type, ip))
"""

LOGIN_FAIL_PAIRS_SQL = "WITH " + _ORDERED_LOGINS + """
SELECT user_id, make_timestamp(event_time * 1000000) AS first_fail_time,
       make_timestamp(nx * 1000000) AS last_fail_time, nip AS fail_ip
FROM o WHERE event_type = 'fail' AND nt = 'fail' AND nx - event_time < 2
"""

EXPORT_WARNING_DOCUMENTS_SQL = "WITH " + _ORDERED_LOGINS + """
SELECT '{"user_id":"' || user_id || '","first_fail":"' || event_time || '","last_fail":"' || nx
       || '","ip":"' || nip || '"}' AS value
FROM o WHERE event_type = 'fail' AND nt = 'fail' AND nx - event_time < 2
"""

LOGIN_STATUS_CHANGES_SQL = "WITH " + _ORDERED_LOGINS + """
SELECT DISTINCT user_id, make_timestamp(event_time * 1000000) AS event_time, event_type, ip, nt AS next_event_type
FROM o WHERE nt IS NOT NULL AND nt <> event_type
"""

FOLLOW_SEQUENCE_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_type, ip) AS pos
           FROM login_events),
m AS (SELECT f.user_id, f.event_time AS ft,
             (SELECT s.event_time FROM e s WHERE s.user_id = f.user_id AND s.event_type = 'success'
                AND s.pos > f.pos ORDER BY s.pos LIMIT 1) AS st
      FROM e f WHERE f.event_type = 'fail')
SELECT user_id, make_timestamp(ft * 1000000) AS fail_time, make_timestamp(st * 1000000) AS success_time
FROM m WHERE st IS NOT NULL AND st - ft <= 60
"""

LOGIN_FAIL_BURSTS_SQL = """
WITH RECURSIVE e AS (
  SELECT user_id, event_time AS t, event_type = 'fail' AS fail,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_type, ip) AS pos
  FROM login_events),
m AS (SELECT max(pos) AS top FROM e),
s(user_id, pos, open, deadline, cnt, first, last, emitted) AS (
  SELECT DISTINCT user_id, 0::BIGINT, false, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT,
         NULL::STRUCT(first BIGINT, last BIGINT, cnt BIGINT) FROM e
  UNION ALL
  SELECT s.user_id, s.pos + 1,
         e.fail,
         CASE WHEN e.fail AND s.open AND e.t < s.deadline THEN s.deadline ELSE e.t + 2 END,
         CASE WHEN e.fail AND s.open AND e.t < s.deadline THEN s.cnt + 1 ELSE 1 END,
         CASE WHEN e.fail AND s.open AND e.t < s.deadline THEN s.first ELSE e.t END,
         e.t,
         CASE WHEN s.open AND e.t >= s.deadline AND s.cnt >= 2
              THEN {'first': s.first, 'last': s.last, 'cnt': s.cnt} END
  FROM s JOIN e ON e.user_id = s.user_id AND e.pos = s.pos + 1),
fin AS (SELECT user_id, open, cnt, first, last FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos DESC) AS r FROM s) WHERE r = 1),
all_b AS (SELECT user_id, emitted.first AS f, emitted.last AS l, emitted.cnt AS c FROM s WHERE emitted IS NOT NULL
          UNION ALL
          SELECT user_id, first, last, cnt FROM fin WHERE open AND cnt >= 2)
SELECT user_id, make_timestamp(f * 1000000) AS first_fail_time, make_timestamp(l * 1000000) AS last_fail_time,
       c AS fail_count FROM all_b
"""

SHARED_CLIENT_IPS_SQL = """
SELECT DISTINCT split_part(line, ' ', 1) AS ip FROM request_log WHERE line <> ''
INTERSECT
SELECT DISTINCT ip FROM login_events
"""
