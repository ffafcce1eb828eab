"""Monitors that publish a result once, when nothing more can change it.

Each is one append-mode query of chained stateful steps: panes or distinct keys first, then
what is made of them once they are closed.  Late rows count as long as they come within
``delay`` of the newest row.  With ``last=True`` the input is taken as complete, so everything
still open is closed at the end; leave it off where the log still grows, and call the job again
with the same ``job_dir`` for what has arrived since.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shopflow.functions.text import static_asset
from shopflow.functions.times import parse_time
from shopflow.operators.addresses import with_city
from shopflow.operators.ranking import top_n_per_group
from shopflow.plans.weblog import parse_requests
from shopflow.session import use_utc, work_dir
from shopflow.sources.tables import read_table
from shopflow.streaming.replay import END_OF_INPUT_SECONDS, Replay, published

DAY_MS = 86_400_000
LATER = "2100-01-01 00:00:00"


def conversions(events: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Each distinct click with the same device's earliest install at or after it, if one comes in time.

    ``events`` is a stream with the watermark on ``time``.  The outer join gives a click without
    install only after the watermark has passed its last chance.  A click with several installs
    gives several rows, of which the next step keeps the earliest.
    """
    clicks = events.where("behavior = 'CLICK'").select("user_id", "channel", F.col("time").alias("click_time"))
    installs = events.where("behavior = 'INSTALL'").select(
        F.col("user_id").alias("device"), F.col("time").alias("install_time"))
    latest = F.expr(f"click_time + INTERVAL {within_ms // 1000} SECONDS")
    pairs = clicks.join(installs, (F.col("user_id") == F.col("device")) & (F.col("install_time") >= F.col("click_time"))
                        & (F.col("install_time") <= latest), "left")
    # as a number, the install time no longer counts as an event time, of which a row may have one
    first = pairs.select("user_id", "channel", "click_time", F.unix_millis("install_time").alias("ms")).groupBy(
        "user_id", "channel", "click_time").agg(F.min("ms").alias("ms"))
    return first.select("user_id", "channel", "click_time", F.col("ms").isNotNull().alias("converted"),
                        F.timestamp_millis("ms").alias("install_time"))


def promotion_conversions(spark: SparkSession, root: str, delay: str = "3 days", last: bool = True,
                          job_dir: str | None = None) -> DataFrame:
    """For each promotion click, whether the device installed the app within 24 hours.

    Expired clicks also go to a side output.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "promotion-conversions"), "marketing_events")
    events = job.source(root).withColumn("time", F.timestamp_millis("timestamp")).withWatermark("time", delay)
    end = {"user_id": "end-of-input", "channel": "end-of-input", "timestamp": END_OF_INPUT_SECONDS * 1000}
    return published(
        job, conversions(events),
        "user_id string, channel string, click_time timestamp, converted boolean, install_time timestamp",
        [{**end, "behavior": b} for b in ("CLICK", "INSTALL")] if last else [],
        aside=lambda rows: rows.where("NOT converted"))


def page_traffic_monitor(spark: SparkSession, root: str, delay: str = "3 days", last: bool = True,
                         job_dir: str | None = None) -> DataFrame:
    """Page requests and distinct client addresses per hour, published when the hour closes.

    The first step keeps one count per address and hour, the second adds them up, so no step
    holds the addresses of an hour as one set.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "page-traffic"), "request_log")
    views = (parse_requests(job.source(root)).where(F.col("parsed") & ~static_asset(F.col("url")))
             .withWatermark("event_time", delay))
    visitors = views.groupBy(F.window("event_time", "1 hour"), "ip").agg(F.count(F.lit(1)).alias("n"))
    hours = visitors.groupBy(F.window(F.window_time("window"), "1 hour").alias("hour")).agg(
        F.sum("n").alias("view_count"), F.count(F.lit(1)).alias("visitor_count"))
    return published(
        job, hours.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"),
                          "view_count", "visitor_count"),
        "window_start timestamp, window_end timestamp, view_count bigint, visitor_count bigint",
        [{"line": "0.0.0.0 - - 01/01/2100:00:00:00 +0000 GET /end-of-input"}] if last else [])


class StatusChanges(StatefulProcessor):
    """Passes on the closed windows of a sensor whose status differs from that of the window before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.status = handle.getValueState("status", "status string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers: object) -> Iterator[pd.DataFrame]:
        windows = pd.concat(list(rows)).sort_values("window_start")
        before = windows["status"].shift(1)
        before.iloc[0] = self.status.get()[0] if self.status.exists() else None
        self.status.update((windows["status"].iloc[-1],))
        yield windows[windows["status"] != before]

    def close(self) -> None:
        pass


def sensor_status_changes(spark: SparkSession, root: str, limit: float = 30.0, delay: str = "3 days",
                          last: bool = True, job_dir: str | None = None) -> DataFrame:
    """When a sensor starts or stops staying above ``limit`` for a whole ten-second window, sliding by five.

    Readings are reduced to one minimum per sensor and window; only these reach the state
    that follows a sensor from window to window.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "sensor-status"), "events")
    readings = (job.source(root).where("user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL")
                .select(F.col("user_id").alias("sensor"), "ts", "value").withWatermark("ts", delay))
    panes = readings.groupBy(F.window("ts", "5 seconds").alias("pane"), "sensor").agg(F.min("value").alias("low"))
    lowest = panes.groupBy(F.window(F.window_time("pane"), "10 seconds", "5 seconds").alias("w"), "sensor").agg(
        F.min("low").alias("min_temperature"))
    schema = "sensor bigint, window_start timestamp, status string, min_temperature double"
    changes = lowest.select(
        "sensor", F.col("w.start").alias("window_start"),
        F.when(F.col("min_temperature") > limit, "warning").otherwise("healthy").alias("status"),
        "min_temperature").groupBy("sensor").transformWithStateInPandas(StatusChanges(), schema, "Append", "None")
    end = {"event_id": -1, "ts": pd.Timestamp(LATER).to_pydatetime(), "user_id": -1, "event_type": None, "value": 0.0, "props": None}
    return published(job, changes, schema, [end] if last else [])


def trending_searches(spark: SparkSession, root: str, n: int = 10, delay: str = "3 days", last: bool = True,
                      job_dir: str | None = None) -> DataFrame:
    """The search phrases that gained most on the hour before, per one-hour window sliding by five minutes.

    Searches are counted per phrase and five minutes.  One window of two hours over these counts
    holds an hour and the one before it, so both are known when it closes.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "trending-searches"), "visit_actions")
    searches = (job.source(root).select(F.lower(F.trim("search_keywords")).alias("phrase"),
                                        parse_time("action_time").alias("time"))
                .where("phrase <> '' AND time IS NOT NULL").withWatermark("time", delay))
    panes = searches.groupBy(F.window("time", "5 minutes").alias("pane"), "phrase").agg(F.count(F.lit(1)).alias("n"))
    time = F.window_time("pane")
    # kept as a number, as the end of a pane is the event time from here on
    counted = panes.select("phrase", "n", time.alias("time"), F.unix_seconds("pane.start").alias("at"))
    hour = F.unix_seconds("w.start") + 3600
    two = counted.select(F.window("time", "2 hours", "5 minutes").alias("w"), "phrase", "n", "at").groupBy("w", "phrase").agg(
        F.sum(F.when(F.col("at") >= hour, F.col("n")).otherwise(0)).alias("search_count"),
        F.sum(F.when(F.col("at") < hour, F.col("n")).otherwise(0)).alias("previous_count"))
    gains = two.select(F.timestamp_seconds(hour).alias("window_start"), F.col("w.end").alias("window_end"), "phrase",
                       "search_count", "previous_count", (F.col("search_count") - F.col("previous_count")).alias("gain"))
    end = {"date": LATER[:10], "user_id": -1, "session_id": "end-of-input", "page_id": -1, "action_time": LATER,
           "search_keywords": "end-of-input", "click_category_id": -1, "click_product_id": -1, "order_category_ids": None,
           "order_product_ids": None, "pay_category_ids": None, "pay_product_ids": None, "city_id": -1}
    order = [F.col("gain").desc(), F.col("search_count").desc(), F.col("phrase")]
    return published(
        job, gains.where("gain > 0"),
        "window_start timestamp, window_end timestamp, rank int, phrase string, search_count bigint, "
        "previous_count bigint, gain bigint", [end] if last else [],
        finish=lambda rows: top_n_per_group(rows, ["window_start", "window_end"], order, n).select(
            "window_start", "window_end", "rank", "phrase", "search_count", "previous_count", "gain"))


class NewCities(StatefulProcessor):
    """Passes on a user's first login from each city, except cities of the user's very first second."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.cities = handle.getMapState("cities", "city string", "login_time timestamp")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers: object) -> Iterator[pd.DataFrame]:
        logins = pd.concat(list(rows)).sort_values("login_time").drop_duplicates("city")
        start = None if self.cities.exists() else logins["login_time"].iloc[0]
        new = logins[[not self.cities.containsKey((city,)) for city in logins["city"]]]
        for city, time in zip(new["city"], new["login_time"]):
            self.cities.updateValue((city,), (time.to_pydatetime(),))
        yield new[new["login_time"] != start]

    def close(self) -> None:
        pass


def new_city_logins(spark: SparkSession, root: str, delay: str = "3 days", last: bool = True,
                    job_dir: str | None = None) -> DataFrame:
    """Warn when a user logs in from a city where that user has never logged in before.

    Logins are reduced to the first one per user, city and hour.  Closed hours reach the state that
    knows a user's cities in the order of their time, so late logins count where they belong.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "new-city-logins"), "login_events")
    logins = (job.source(root).where("event_type = 'success'").withColumn("time", F.timestamp_seconds("event_time"))
              .withWatermark("time", delay))
    located = with_city(logins, "ip", read_table(spark, root, "address_ranges")).where("city IS NOT NULL")
    hours = located.groupBy(F.window("time", "1 hour").alias("hour"), "user_id", "city").agg(F.min("time").alias("login_time"))
    schema = "user_id bigint, city string, login_time timestamp"
    found = hours.select("user_id", "city", "login_time").groupBy("user_id").transformWithStateInPandas(
        NewCities(), schema, "Append", "None")
    end = {"user_id": -1, "ip": "0.0.0.0", "event_type": "success", "event_time": END_OF_INPUT_SECONDS}
    return published(job, found, schema, [end] if last else [])


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROMOTION_CONVERSIONS_SQL = """
WITH c AS (SELECT DISTINCT user_id, channel, timestamp AS t FROM marketing_events WHERE behavior = 'CLICK'),
j AS (SELECT c.user_id, c.channel, c.t, min(i.timestamp) AS i FROM c LEFT JOIN marketing_events i
      ON i.behavior = 'INSTALL' AND i.user_id = c.user_id AND i.timestamp BETWEEN c.t AND c.t + 86400000
      GROUP BY c.user_id, c.channel, c.t)
SELECT user_id, channel, make_timestamp(t * 1000) AS click_time, i IS NOT NULL AS converted,
       make_timestamp(i * 1000) AS install_time FROM j
"""

PAGE_TRAFFIC_MONITOR_SQL = r"""
WITH f AS (SELECT string_split(line, ' ') AS f FROM request_log),
v AS (SELECT f[1] AS ip, date_trunc('hour', try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS h FROM f
      WHERE len(f) >= 7 AND NOT regexp_matches(f[7], '\.(css|js|ico|png)$'))
SELECT h AS window_start, h + INTERVAL 1 HOUR AS window_end, count(*) AS view_count,
       count(DISTINCT ip) AS visitor_count FROM v WHERE h IS NOT NULL GROUP BY h
"""

SENSOR_STATUS_CHANGES_SQL = """
WITH r AS (SELECT user_id AS sensor, CAST(floor(epoch(ts) / 5) AS BIGINT) AS p, value FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
w AS (SELECT sensor, (p - i) * 5 AS s, min(value) AS m FROM r, range(0, 2) t(i) GROUP BY ALL),
x AS (SELECT sensor, s, m, CASE WHEN m > 30 THEN 'warning' ELSE 'healthy' END AS status FROM w),
y AS (SELECT *, lag(status) OVER (PARTITION BY sensor ORDER BY s) AS b FROM x)
SELECT sensor, make_timestamp(s * 1000000) AS window_start, status, m AS min_temperature FROM y
WHERE b IS DISTINCT FROM status
"""

TRENDING_SEARCHES_SQL = """
WITH a AS (SELECT lower(trim(search_keywords)) AS phrase,
                  CAST(floor(epoch(strptime(action_time, '%Y-%m-%d %H:%M:%S')) / 300) AS BIGINT) AS p
           FROM visit_actions WHERE trim(search_keywords) <> ''),
w AS (SELECT phrase, p - i AS s, count(*) AS n FROM a, range(0, 12) t(i) GROUP BY ALL),
g AS (SELECT w.phrase, w.s, w.n, coalesce(b.n, 0) AS b FROM w LEFT JOIN w b ON b.phrase = w.phrase AND b.s = w.s - 12),
k AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY n - b DESC, n DESC, phrase) AS rank FROM g WHERE n > b)
SELECT make_timestamp(s * 300000000) AS window_start, make_timestamp((s + 12) * 300000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, phrase, n AS search_count, b AS previous_count, n - b AS gain FROM k WHERE rank <= 10
"""

NEW_CITY_LOGINS_SQL = r"""
WITH l AS (SELECT DISTINCT user_id, event_time AS t, CAST(string_split(ip, '.') AS BIGINT[]) AS a
           FROM login_events WHERE event_type = 'success' AND regexp_full_match(ip, '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+')),
n AS (SELECT user_id, t, a[1] * 16777216 + a[2] * 65536 + a[3] * 256 + a[4] AS n FROM l
      WHERE greatest(a[1], a[2], a[3], a[4]) <= 255),
c AS (SELECT user_id, t, arg_max(coalesce(city, ''), range_start) AS city FROM n
      JOIN address_ranges ON n BETWEEN range_start AND range_end GROUP BY user_id, t, n),
f AS (SELECT user_id, city, min(t) AS t FROM c WHERE city <> '' GROUP BY user_id, city),
g AS (SELECT *, min(t) OVER (PARTITION BY user_id) AS first FROM f)
SELECT user_id, city, make_timestamp(t * 1000000) AS login_time FROM g WHERE t > first
"""
