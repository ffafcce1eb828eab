import pytest

from shopflow.plans import behavior, orders
from shopflow.streaming import jobs

from tests.conftest import collect_set


def _log(n=400):
    base = 1_772_323_200
    rows = [(i % 11, i % 6, i % 4, "pv" if i % 5 else "cart", base + (i * 53) % 20000)
            for i in range(n)]
    rows += rows[:10]  # repeats; the time order is scrambled, so rows arrive late
    return rows


def test_hot_items_stream_equals_batch(spark, tables, tmp_path):
    root = tables(behavior_log=_log())
    stream = behavior.hot_items(spark, root, job_dir=str(tmp_path / "job"))
    batch = behavior.hot_items_batch(spark, root)
    cols = ["window_end", "rank", "item_id", "view_count"]
    assert collect_set(stream, *cols) == collect_set(batch, *cols)


def test_hot_items_stream_holds_no_count_per_window(spark, tables, tmp_path):
    root, job = tables(behavior_log=_log()), str(tmp_path / "job")
    early = behavior.hot_items(spark, root, last=False, delay="40 days", job_dir=job)
    assert early.columns == ["window_end", "rank", "item_id", "view_count"] and early.isEmpty()
    held = spark.read.format("state-metadata").load(f"{job}/checkpoint").select("operatorId").distinct()
    assert held.count() == 1  # panes only
    done = behavior.hot_items(spark, root, delay="40 days", job_dir=job)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, behavior.hot_items_batch(spark, root).collect()))


def test_resumable_count_equals_batch(spark, tables, tmp_path):
    root = tables(behavior_log=_log())
    got = collect_set(jobs.resumable_behavior_count(spark, root, rows_per_file=50,
                                                    job_dir=str(tmp_path / "job")),
                      "behavior", "event_count")
    df = spark.read.parquet(f"{root}/behavior_log.parquet").groupBy("behavior").count()
    assert got == collect_set(df, "behavior", "count")


def test_latest_order_state_any_batching(spark, tables, tmp_path):
    rows = [(1, "create", "", 10), (1, "pay", "b", 20), (1, "pay", "a", 20), (1, "create", "", 5),
            (2, "create", None, 7), (2, "create", None, 7), (3, "pay", None, 9), (3, "pay", "z", 9)]
    root = tables(order_events=rows)
    for per_file in (1, 3):
        got = collect_set(orders.latest_order_state(spark, root, rows_per_file=per_file,
                                                    job_dir=str(tmp_path / f"j{per_file}")),
                          "order_id", "event_type", "tx_id", "event_time")
        assert got == [(1, "pay", "b", 20), (2, "create", None, 7), (3, "pay", "z", 9)]


def test_order_snapshot_rewrites_few_rows(spark, tables, tmp_path):
    rows = [(i, "create", "", 1000 + i) for i in range(64)]
    root, job = tables(order_events=rows), tmp_path / "job"
    assert orders.latest_order_state(spark, root, rows_per_file=4, job_dir=str(job)).count() == 64
    written = sum(spark.read.parquet(str(part)).count() for part in (job / "snapshot").glob("upto=*"))
    assert written <= 64 * 5  # sixteen micro-batches, each row once per doubling


def test_payment_join_stream_equals_batch(spark, tables, tmp_path):
    rows = [(1, "pay", "t1", 100), (1, "pay", "t1", 100), (2, "pay", "t2", 200), (3, "pay", "", 5)]
    rec = [("t1", "card", 105), ("t2", "wallet", 194)]
    root = tables(order_events=rows, receipts=rec)
    cols = ["tx_id", "order_id", "pay_time", "receipt_time", "pay_channel"]
    s = collect_set(orders.payment_receipt_join(spark, root, job_dir=str(tmp_path / "j")), *cols)
    b = collect_set(orders.payment_receipt_join_batch(spark, root), *cols)
    assert s == b and len(s) == 1


def test_login_pairs_and_order_timeouts_stream_equal_batch(spark, tables, tmp_path):
    import random
    from shopflow.plans import logins
    rnd = random.Random(9)
    # made-up login attempts and orders, shuffled so rows arrive out of event-time order
    logs, orders_rows, t = [], [], 1_000_000
    for i in range(300):
        t += rnd.choice([0, 1, 1, 2, 5])
        logs.append((rnd.randint(1, 5), f"10.0.0.{rnd.randint(1, 4)}",
                     rnd.choice(["fail", "fail", "success"]), t))
    for o in range(60):
        c = 2_000_000 + o * 50
        orders_rows.append((o, "create", "", c))
        if o % 3:
            orders_rows.append((o, "pay", f"t{o}", c + rnd.choice([0, 30, 899, 900, 2000])))
        if o % 7 == 0:
            orders_rows.append((o, "pay", f"u{o}", c - 10))
    logs += logs[:5]
    rnd.shuffle(logs)
    rnd.shuffle(orders_rows)
    root = tables(login_events=logs, order_events=orders_rows)
    cols = ["user_id", "first_fail_time", "last_fail_time", "fail_ip"]
    assert (collect_set(logins.login_fail_pairs(spark, root, job_dir=str(tmp_path / "a")), *cols)
            == collect_set(logins.login_fail_pairs_batch(spark, root), *cols))
    cols = ["order_id", "status", "create_time", "pay_time"]
    assert (collect_set(orders.order_timeouts(spark, root, job_dir=str(tmp_path / "b")), *cols)
            == collect_set(orders.order_timeouts_batch(spark, root), *cols))


def test_click_cap_stream_equals_batch(spark, tables, tmp_path):
    import random
    from shopflow.plans import ads
    rnd = random.Random(4)
    base = 1_772_323_200
    # made-up clicks: one bot over the cap on two days, ordinary users, repeats, shuffled arrival
    rows = [(7, 1, "p", None, base + i * 30) for i in range(130)]
    rows += [(7, 1, "q", "c", base + 86400 + i) for i in range(105)]
    rows += [(u, 2, "p", "c", base + rnd.randint(0, 2 * 86400)) for u in range(20) for _ in range(5)]
    rows += rows[:3]
    rnd.shuffle(rows)
    root = tables(ad_clicks=rows)
    cols = ["user_id", "ad_id", "day", "warn_time", "blocked_clicks"]
    stream = collect_set(ads.ad_click_cap(spark, root, job_dir=str(tmp_path / "j")), *cols)
    batch = collect_set(ads.ad_click_cap_batch(spark, root), *cols)
    assert stream == batch and len(stream) == 2


def test_click_cap_counts_late_clicks_of_a_day_that_is_open(spark, tmp_path):
    from shopflow.plans import ads
    from shopflow.sources.tables import SCHEMAS
    root, base = str(tmp_path / "in"), 1_772_323_200

    def run(rows, last):  # made-up clicks of one user on one ad
        spark.createDataFrame(rows, SCHEMAS["ad_clicks"]).coalesce(1).write.mode("append").parquet(f"{root}/ad_clicks.parquet")
        return ads.ad_click_cap(spark, root, delay="1 minute", last=last, job_dir=str(tmp_path / "job")).collect()
    assert run([(1, 1, "p", None, base + 50_000 + i) for i in range(95)], False) == []
    late = run([(1, 1, "p", None, base + 100)] * 10, True)
    assert [(r.user_id, r.warn_time.timestamp() - base, r.blocked_clicks) for r in late] == [(1, 50_090, 5)]
    passing = spark.read.parquet(f"{tmp_path}/job/output/kind=pass")
    assert passing.count() == 100 and passing.where(passing.timestamp == base + 100).count() == 10


def test_burst_stream_holds_sessions_without_a_python_call_per_user(spark, tables, tmp_path):
    from shopflow.plans import logins
    from tests.test_detectors import burst_reference
    # made-up logins of three users, in no order: gaps just under and at the length of the timer
    rows = [(u, "a", "success" if (i + u) % 7 == 0 else "fail", 1_000_000 + i + i // 3 + i // 5) for u in range(3) for i in range(60)]
    root = tables(login_events=rows[::2] + rows[1::2])
    found = logins.login_fail_bursts_stream(spark, root, job_dir=str(tmp_path / "job")).collect()
    expected = []
    for u in range(3):
        expected += [(u, *b) for b in burst_reference([(r[3], r[2]) for r in sorted(rows, key=lambda r: (r[3], r[2])) if r[0] == u])]
    assert sorted((r.user_id, r.first_fail_time.timestamp(), r.last_fail_time.timestamp(), r.fail_count) for r in found) == sorted(expected)
    held = spark.read.format("state-metadata").load(f"{tmp_path}/job/checkpoint").collect()
    assert held and not any("python" in r.operatorName.lower() or "pandas" in r.operatorName.lower() for r in held), held


def test_windows_are_published_while_the_stream_runs(spark, tmp_path):
    from pyspark.sql import functions as F

    from shopflow.sources.tables import SCHEMAS
    from shopflow.streaming.panes import SlidingWindowStream
    from shopflow.streaming.replay import Replay
    root, base = str(tmp_path / "in"), 1_772_323_200
    for step in (0, 5_000):
        rows = [(1, i % 3, 1, "pv", base + step + i * 10) for i in range(200)]
        spark.createDataFrame(rows, SCHEMAS["behavior_log"]).coalesce(1).write.mode("append").parquet(f"{root}/behavior_log.parquet")
    job = Replay(spark, str(tmp_path / "job"), "behavior_log")
    clicks = job.source(root).withColumn("t", F.timestamp_seconds("timestamp")).withWatermark("t", "1 minute")
    windows = SlidingWindowStream(job, clicks, "t", "10 minutes", "1 minute", [], {"n": (F.count(F.lit(1)), "sum")})
    windows.start().awaitTermination()  # no end marker has landed
    early = spark.read.parquet(job.output).orderBy("window_start").collect()
    expected = {}
    for t in [step + i * 10 for step in (0, 5_000) for i in range(200)]:
        for w in range(t // 60 - 9, t // 60 + 1):
            expected[w] = expected.get(w, 0) + 1
    assert len(early) > 30 and all(r["n"] == expected[(int(r["window_start"].timestamp()) - base) // 60] for r in early)
    done = windows.run({"user_id": 0, "item_id": 0, "category_id": None, "behavior": "pv", "timestamp": 4102444800})
    assert sorted(r["n"] for r in done.collect()) == sorted(expected.values())
