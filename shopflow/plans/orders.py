"""Order lifecycle and payment reconciliation over ``order_events`` and ``receipts``.

Order timeouts (paid within fifteen minutes or not), one final payment status
per order, the interval join of payments with provider receipts, the
reconciliation of every transaction id, a keyed latest-state snapshot kept
by upsert, and calendar flags.  Every per-order figure is a keyed aggregate
over ``order_id``; payments and receipts meet in equi-joins on ``tx_id`` with
the time band as a residual condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.ranking import global_ordinal
from shopflow.operators.sampling import sample_exact as sample_rows
from shopflow.session import use_utc, work_dir
from shopflow.sources.tables import read_table
from shopflow.streaming.replay import END_OF_INPUT_SECONDS, Replay, idempotent_batch_writer, published

LIMIT_S = 900
BAND_S = 5


def valid_payments(orders: DataFrame) -> DataFrame:
    """'pay' rows whose transaction id is neither null nor empty."""
    return orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                        & (F.col("tx_id") != ""))


def timeouts(orders: DataFrame, limit_s: int = LIMIT_S) -> DataFrame:
    """Per created order: 'paid' when a payment at or after the create comes within the limit."""
    creates = (orders.where(F.col("event_type") == "create").groupBy("order_id")
               .agg(F.min("event_time").alias("c")))
    pays = orders.where(F.col("event_type") == "pay").select("order_id",
                                                             F.col("event_time").alias("t"))
    firsts = (creates.join(pays, "order_id", "left")
              .groupBy("order_id", "c")
              .agg(F.min(F.when(F.col("t") >= F.col("c"), F.col("t"))).alias("p")))
    paid = F.col("p").isNotNull() & (F.col("p") < F.col("c") + limit_s)
    return firsts.select("order_id", F.when(paid, "paid").otherwise("timeout").alias("status"),
                         F.timestamp_seconds("c").alias("create_time"),
                         F.when(paid, F.timestamp_seconds("p")).alias("pay_time"))


def order_timeouts(spark: SparkSession, root: str, limit_s: int = LIMIT_S, delay: str = "1 day", last: bool = True,
                   job_dir: str | None = None) -> DataFrame:
    """Whole monitoring job: per created order, paid within the limit or timed out.

    Creates and payments are read as streams and meet in an outer join, which gives a create
    without payment only once the watermark has passed its limit.  The next step keeps the
    earliest payment.  Where an order was created several times, the first create counts.  Paid and
    timed-out orders land in separate output folders (``status=paid`` / ``status=timeout``).
    With ``last=False`` open orders are kept waiting for the next start with the same ``job_dir``.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "order-timeouts"), "order_events")
    events = job.source(root).withColumn("t", F.timestamp_seconds("event_time")).withWatermark("t", delay)
    creates = events.where("event_type = 'create'").select("order_id", F.col("t").alias("create_time"))
    pays = events.where("event_type = 'pay'").select(F.col("order_id").alias("paid_order"), F.col("t").alias("pay_time"))
    met = creates.join(pays, F.expr(f"order_id = paid_order AND pay_time >= create_time AND "
                                    f"pay_time < create_time + INTERVAL {limit_s} SECONDS"), "left")
    # as a number, the payment time no longer counts as an event time, of which a row may have one
    firsts = met.select("order_id", "create_time", F.unix_seconds("pay_time").alias("p")).groupBy(
        "order_id", "create_time").agg(F.min("p").alias("p"))
    end = {"order_id": -1, "tx_id": None, "event_time": END_OF_INPUT_SECONDS}
    found = published(job, firsts, "order_id bigint, create_time timestamp, p bigint",
                      [{**end, "event_type": e} for e in ("create", "pay")] if last else [])
    result = found.groupBy("order_id").agg(F.min(F.struct("create_time", "p")).alias("o")).select(
        "order_id", F.when(F.col("o.p").isNull(), "timeout").otherwise("paid").alias("status"), "o.create_time",
        F.timestamp_seconds("o.p").alias("pay_time"))
    result.write.mode("overwrite").partitionBy("status").parquet(f"{job.job_dir}/settled")
    return spark.read.schema(result.schema).parquet(f"{job.job_dir}/settled").select(result.columns)


def order_timeouts_batch(spark: SparkSession, root: str, limit_s: int = LIMIT_S,
                         out: str | None = None) -> DataFrame:
    """Batch form of :func:`order_timeouts`; paid and timed-out orders in separate outputs."""
    use_utc(spark)
    out = out or work_dir(spark, "order-timeouts")
    result = timeouts(read_table(spark, root, "order_events"), limit_s)
    result.write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.parquet(out).select("order_id", "status", "create_time", "pay_time")


def order_payment_status(spark: SparkSession, root: str, limit_s: int = LIMIT_S) -> DataFrame:
    """One final status per order: paid, paid_late, timeout or paid_without_create."""
    use_utc(spark)
    firsts = read_table(spark, root, "order_events").groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("event_time"))).alias("p"))
    status = (F.when(F.col("c").isNull(), "paid_without_create")
              .when(F.col("p").isNull(), "timeout")
              .when(F.col("p") < F.col("c") + limit_s, "paid").otherwise("paid_late"))
    return firsts.where(F.col("c").isNotNull() | F.col("p").isNotNull()).select(
        "order_id", status.alias("status"), F.timestamp_seconds("c").alias("create_time"),
        F.timestamp_seconds("p").alias("pay_time"))


def interval_join(pays: DataFrame, receipts: DataFrame, band_s: int = BAND_S) -> DataFrame:
    """Every (payment, receipt) with equal tx_id and receipt time within ``band_s`` either side."""
    p = pays.select("tx_id", "order_id", F.col("event_time").alias("pay_t"))
    r = receipts.select("tx_id", "pay_channel", F.col("event_time").alias("receipt_t"))
    return p.join(r, (p.tx_id == r.tx_id)
                  & F.col("receipt_t").between(F.col("pay_t") - band_s, F.col("pay_t") + band_s)
                  ).select(p.tx_id, "order_id", "pay_t", "receipt_t", "pay_channel")


def payment_receipt_join(spark: SparkSession, root: str, band_s: int = BAND_S,
                         delay: str = "1 day", job_dir: str | None = None) -> DataFrame:
    """Streaming interval join of payments with receipts on tx_id, within five seconds.

    Both sides are read as streams with event-time watermarks; the time band
    in the join condition lets Spark drop each side's state once the band has
    passed the watermark.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "payment-receipt-join"), "order_events")
    receipts_job = Replay(spark, f"{job.job_dir}/receipts", "receipts")
    pays = (valid_payments(job.source(root))
            .withColumn("pay_time", F.timestamp_seconds("event_time"))
            .withWatermark("pay_time", delay).dropDuplicates().alias("p"))
    rec = (receipts_job.source(root).withColumn("receipt_time", F.timestamp_seconds("event_time"))
           .withWatermark("receipt_time", delay).alias("r"))
    joined = pays.join(rec, F.expr(
        f"p.tx_id = r.tx_id AND r.receipt_time BETWEEN p.pay_time - INTERVAL {band_s} SECONDS "
        f"AND p.pay_time + INTERVAL {band_s} SECONDS")).select(
        F.col("p.tx_id").alias("tx_id"), F.col("p.order_id").alias("order_id"),
        F.col("p.pay_time").alias("pay_time"), F.col("r.receipt_time").alias("receipt_time"),
        F.col("r.pay_channel").alias("pay_channel"))

    def start():
        return (joined.writeStream.format("parquet").option("path", job.output)
                .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    job.run(start)
    return spark.read.parquet(job.output)


def payment_receipt_join_batch(spark: SparkSession, root: str, band_s: int = BAND_S
                               ) -> DataFrame:
    """Batch form of :func:`payment_receipt_join`."""
    use_utc(spark)
    pays = valid_payments(read_table(spark, root, "order_events")).dropDuplicates()
    j = interval_join(pays, read_table(spark, root, "receipts"), band_s)
    return j.select("tx_id", "order_id", F.timestamp_seconds("pay_t").alias("pay_time"),
                    F.timestamp_seconds("receipt_t").alias("receipt_time"), "pay_channel")


def reconcile(orders: DataFrame, receipts: DataFrame, band_s: int = BAND_S) -> DataFrame:
    """Every transaction id as matched, unmatched_pay or unmatched_receipt.

    Payments are reduced to the earliest pay row per tx_id; a full outer join
    on tx_id then classifies each id, an out-of-band pair giving one row for
    each side.
    """
    first = (valid_payments(orders).groupBy("tx_id")
             .agg(F.min(F.struct("event_time", "order_id")).alias("_p"))
             .select("tx_id", F.col("_p.order_id").alias("order_id"),
                     F.col("_p.event_time").alias("pay_t")))
    rec = receipts.select("tx_id", "pay_channel", F.col("event_time").alias("receipt_t"))
    j = first.join(rec, "tx_id", "full")
    in_band = (F.col("pay_t").isNotNull() & F.col("receipt_t").isNotNull()
               & F.col("receipt_t").between(F.col("pay_t") - band_s, F.col("pay_t") + band_s))
    pay_side = F.struct(F.lit("unmatched_pay").alias("status"), F.col("order_id"),
                        F.col("pay_t"), F.lit(None).cast("bigint").alias("receipt_t"),
                        F.lit(None).cast("string").alias("pay_channel"))
    receipt_side = F.struct(F.lit("unmatched_receipt").alias("status"),
                            F.lit(None).cast("bigint").alias("order_id"),
                            F.lit(None).cast("bigint").alias("pay_t"), F.col("receipt_t"),
                            F.col("pay_channel"))
    matched = F.struct(F.lit("matched").alias("status"), F.col("order_id"), F.col("pay_t"),
                       F.col("receipt_t"), F.col("pay_channel"))
    rows = (F.when(in_band, F.array(matched))
            .when(F.col("pay_t").isNull(), F.array(receipt_side))
            .when(F.col("receipt_t").isNull(), F.array(pay_side))
            .otherwise(F.array(pay_side, receipt_side)))
    return j.select("tx_id", F.explode(rows).alias("r")).select(
        "tx_id", "r.status", "r.order_id", F.timestamp_seconds("r.pay_t").alias("pay_time"),
        F.timestamp_seconds("r.receipt_t").alias("receipt_time"), "r.pay_channel")


def settled(met: DataFrame) -> DataFrame:
    """What the outer join of payments and receipts says about each transaction id.

    Only the earliest payment of an id counts.  A receipt that met another one is unmatched.
    """
    pay = F.struct("pay_time", "order_id")
    first = met.where("pay_time IS NOT NULL").groupBy("tx_id").agg(F.min(pay).alias("first"))
    seen = met.join(first, "tx_id", "left").withColumn("counts", F.coalesce(pay == F.col("first"), F.lit(False)))
    pays = seen.where("counts").select("tx_id", F.when(F.col("receipt_time").isNull(), "unmatched_pay").otherwise("matched").alias(
        "status"), "order_id", "pay_time", "receipt_time", "pay_channel")
    alone = seen.where("receipt_time IS NOT NULL").groupBy("tx_id", "receipt_time", "pay_channel").agg(
        F.max("counts").alias("counts")).where("NOT counts")
    return pays.unionByName(alone.select("tx_id", F.lit("unmatched_receipt").alias("status"), "receipt_time", "pay_channel"),
                            allowMissingColumns=True)


def reconcile_payments(spark: SparkSession, root: str, band_s: int = BAND_S, delay: str = "3 days", last: bool = True,
                       job_dir: str | None = None) -> DataFrame:
    """Whole reconciliation job: every transaction id matched, or unmatched on either side.

    Payments and receipts are read as streams and meet in a full outer join.  A side without
    partner comes out only once the watermark has passed its last chance, ``band_s`` after it.
    Unmatched payments and receipts go to outputs of their own.  With ``last=False`` rows that may
    still find a partner are kept waiting for the next start with the same ``job_dir``.
    """
    use_utc(spark)
    job = Replay(spark, job_dir or work_dir(spark, "reconcile-payments"), "order_events")
    provider = Replay(spark, f"{job.job_dir}/receipts", "receipts")
    pays = valid_payments(job.source(root)).select(
        "tx_id", "order_id", F.timestamp_seconds("event_time").alias("pay_time")).withWatermark("pay_time", delay).dropDuplicates()
    receipts = provider.source(root).select(F.col("tx_id").alias("receipt_id"), "pay_channel", F.timestamp_seconds(
        "event_time").alias("receipt_time")).withWatermark("receipt_time", delay)
    band = f"INTERVAL {band_s} SECONDS"
    met = pays.join(receipts, F.expr(f"tx_id = receipt_id AND receipt_time BETWEEN pay_time - {band} AND pay_time + {band}"), "full").select(
        F.coalesce("tx_id", "receipt_id").alias("tx_id"), "order_id", "pay_time", "receipt_time", "pay_channel")
    publish = idempotent_batch_writer(job.output)
    end = {"tx_id": "end-of-input", "event_time": END_OF_INPUT_SECONDS}

    def start():
        return (met.writeStream.foreachBatch(publish).outputMode("append")
                .option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start())
    job.run(start)
    if last:
        # both ends in one start: a stream without rows since the start holds the watermark back
        job.mark({**end, "order_id": -1, "event_type": "pay"})
        provider.mark({**end, "pay_channel": "card"})
        job.run(start)
    found = spark.read.schema("tx_id string, order_id bigint, pay_time timestamp, receipt_time timestamp, pay_channel string").parquet(
        job.output).where("tx_id <> 'end-of-input'")
    result = settled(found.drop("batch_id"))
    result.write.mode("overwrite").partitionBy("status").parquet(f"{job.job_dir}/settled")
    return spark.read.schema(result.schema).parquet(f"{job.job_dir}/settled").select(result.columns)


def order_receipt_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of payments (repeats kept) and receipts on tx_id, no time condition."""
    pays = valid_payments(read_table(spark, root, "order_events")).select(
        "tx_id", "order_id", F.col("event_time").alias("pay_time"))
    rec = read_table(spark, root, "receipts").select(
        "tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    return pays.join(rec, "tx_id", "full").select("tx_id", "order_id", "pay_time",
                                                  "receipt_time", "pay_channel")


def order_event_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the sorted create times and payment times; an absent side is empty."""
    ev = read_table(spark, root, "order_events")
    return ev.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("event_type") == "create",
                                           F.col("event_time")))).alias("create_times"),
        F.array_sort(F.collect_list(F.when(F.col("event_type") == "pay",
                                           F.col("event_time")))).alias("pay_times"))


def order_period_flags(spark: SparkSession, root: str, as_of: str = "2026-03-30") -> DataFrame:
    """Calendar flags per order create relative to a reporting date."""
    use_utc(spark)
    creates = (read_table(spark, root, "order_events").where(F.col("event_type") == "create")
               .select("order_id", "event_time").distinct())
    from shopflow.functions.structs import period_flags
    day = F.to_date(F.timestamp_seconds("event_time"))
    flags = period_flags(F.col("create_day"), as_of)
    return creates.withColumn("create_day", day).select(
        "order_id", "create_day", *[c.alias(n) for n, c in flags.items()])


def receipt_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based index over receipts in time order."""
    rec = read_table(spark, root, "receipts")
    return global_ordinal(rec, [F.col("event_time").asc(), F.col("tx_id").asc()], "row_index",
                          start=0).select("row_index", "tx_id", "pay_channel", "event_time")


def sample_exact(spark: SparkSession, root: str, n: int = 10, seed: int = 100) -> DataFrame:
    """Exactly ten distinct receipts drawn without replacement, fixed by the seed."""
    return sample_rows(read_table(spark, root, "receipts"), "tx_id", n, seed)


def newest_per_order(events: DataFrame) -> DataFrame:
    """The newest event of each order: greatest time, then 'pay' over 'create', then greater tx_id."""
    rank = F.struct("event_time", (F.col("event_type") == "pay").alias("_is_pay"),
                    F.coalesce(F.col("tx_id").isNotNull(), F.lit(False)).alias("_has_tx"),
                    "tx_id", "event_type")
    return (events.groupBy("order_id").agg(F.max(rank).alias("_n"))
            .select("order_id", F.col("_n.event_type").alias("event_type"),
                    F.col("_n.tx_id").alias("tx_id"), F.col("_n.event_time").alias("event_time")))


def without_lowest_bit(n: int) -> int:
    return n & (n - 1)


def latest_order_state(spark: SparkSession, root: str, rows_per_file: int | None = None,
                       job_dir: str | None = None) -> DataFrame:
    """Keyed snapshot of the newest event per order, merged micro-batch by micro-batch.

    The snapshot is a few parts of growing size.  A micro-batch is reduced to its
    newest event per order and merged with the newest parts only, so that over
    n micro-batches a row is written at most log2(n) times and a reader
    merges at most log2(n) parts.  An older event never overwrites a newer one.  A
    part is derived only from its micro-batch and earlier parts, so a
    micro-batch replayed after a restart writes the same part again.
    """
    from shopflow.sources.files import land_in_chunks
    job = Replay(spark, job_dir or work_dir(spark, "latest-order-state"), "order_events")
    land_in_chunks(read_table(spark, root, "order_events"), f"{job.job_dir}/landing",
                   "order_events", rows_per_file)
    stream = job.source(f"{job.job_dir}/landing", max_files_per_trigger=1, glob="*.parquet")
    snapshots = f"{job.job_dir}/snapshot"

    def parts(last: int, after: int = 0) -> list[str]:
        """The parts that together cover the micro-batches from ``after`` + 1 to ``last``, counted from 1."""
        found = []
        while last > after:
            found.append(f"{snapshots}/upto={last}")
            last = without_lowest_bit(last)
        return found

    def merge(batch: DataFrame, batch_id: int) -> None:
        update = newest_per_order(batch)
        older = parts(batch_id, without_lowest_bit(batch_id + 1))
        if older:
            update = newest_per_order(spark.read.schema(update.schema).parquet(*older).unionByName(update))
        update.write.mode("overwrite").parquet(f"{snapshots}/upto={batch_id + 1}")

    def start():
        return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", job.checkpoint)
                .trigger(availableNow=True).start())
    job.run(start)
    last = spark.read.parquet(snapshots).agg(F.max("upto")).first()[0]
    return newest_per_order(spark.read.parquet(*parts(last)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_TIMEOUTS_SQL = """
WITH c AS (SELECT order_id, min(event_time) AS c FROM order_events WHERE event_type = 'create' GROUP BY 1),
p AS (SELECT c.order_id, c.c, (SELECT min(event_time) FROM order_events o WHERE o.order_id = c.order_id
        AND o.event_type = 'pay' AND o.event_time >= c.c) AS p FROM c)
SELECT order_id, CASE WHEN p IS NOT NULL AND p < c + 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(c * 1000000) AS create_time,
       CASE WHEN p IS NOT NULL AND p < c + 900 THEN make_timestamp(p * 1000000) END AS pay_time
FROM p
"""

ORDER_PAYMENT_STATUS_SQL = """
WITH f AS (SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS c,
                  min(event_time) FILTER (WHERE event_type = 'pay') AS p FROM order_events GROUP BY 1)
SELECT order_id,
       CASE WHEN c IS NULL THEN 'paid_without_create' WHEN p IS NULL THEN 'timeout'
            WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp(c * 1000000) AS create_time, make_timestamp(p * 1000000) AS pay_time
FROM f WHERE c IS NOT NULL OR p IS NOT NULL
"""

PAYMENT_RECEIPT_JOIN_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '')
SELECT p.tx_id, p.order_id, make_timestamp(p.event_time * 1000000) AS pay_time,
       make_timestamp(r.event_time * 1000000) AS receipt_time, r.pay_channel
FROM p JOIN receipts r ON r.tx_id = p.tx_id AND r.event_time - p.event_time BETWEEN -5 AND 5
"""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT tx_id, order_id, event_time FROM (
             SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY event_time, order_id) AS r
             FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '') WHERE r = 1),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.event_time AS pt, r.event_time AS rt, r.pay_channel
      FROM p FULL JOIN receipts r ON r.tx_id = p.tx_id)
SELECT tx_id, 'matched' AS status, order_id, make_timestamp(pt * 1000000) AS pay_time,
       make_timestamp(rt * 1000000) AS receipt_time, pay_channel
FROM j WHERE pt IS NOT NULL AND rt IS NOT NULL AND rt - pt BETWEEN -5 AND 5
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, make_timestamp(pt * 1000000), NULL, NULL
FROM j WHERE pt IS NOT NULL AND (rt IS NULL OR rt - pt NOT BETWEEN -5 AND 5)
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, make_timestamp(rt * 1000000), pay_channel
FROM j WHERE rt IS NOT NULL AND (pt IS NULL OR rt - pt NOT BETWEEN -5 AND 5)
"""

ORDER_RECEIPT_FULL_JOIN_SQL = """
WITH p AS (SELECT tx_id, order_id, event_time FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '')
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.event_time AS pay_time,
       r.event_time AS receipt_time, r.pay_channel
FROM p FULL JOIN receipts r ON r.tx_id = p.tx_id
"""

ORDER_EVENT_COGROUP_SQL = """
SELECT order_id,
       coalesce(list_sort(list(event_time) FILTER (WHERE event_type = 'create')), []) AS create_times,
       coalesce(list_sort(list(event_time) FILTER (WHERE event_type = 'pay')), []) AS pay_times
FROM order_events GROUP BY order_id
"""

ORDER_PERIOD_FLAGS_SQL = """
WITH c AS (SELECT DISTINCT order_id, event_time FROM order_events WHERE event_type = 'create'),
d AS (SELECT order_id, CAST(make_timestamp(event_time * 1000000) AS DATE) AS create_day FROM c),
a AS (SELECT *, CAST(DATE '2026-03-30' - create_day AS INTEGER) AS days_ago FROM d)
SELECT order_id, create_day, days_ago, days_ago = 0 AS is_today, days_ago = 1 AS is_yesterday,
       days_ago BETWEEN 0 AND 6 AS in_last_7, days_ago BETWEEN 0 AND 14 AS in_last_15,
       days_ago BETWEEN 0 AND 29 AS in_last_30, CAST(date_trunc('month', create_day) AS DATE) AS month_start
FROM a
"""

RECEIPT_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY event_time, tx_id) - 1 AS row_index, tx_id, pay_channel, event_time
FROM receipts
"""

LATEST_ORDER_STATE_SQL = """
SELECT order_id, event_type, tx_id, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
         ORDER BY event_time DESC, (event_type = 'pay') DESC, tx_id DESC NULLS LAST) AS r
  FROM order_events) WHERE r = 1
"""
