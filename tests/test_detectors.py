import random

from shopflow.plans import logins, orders

from tests.conftest import collect_set


def burst_reference(events, max_fails=2, within=2):
    """Plain-Python failure timer over one user's ordered (t, type) events."""
    out, timer = [], None
    for t, kind in events:
        if timer and t >= timer["deadline"]:
            if timer["cnt"] >= max_fails:
                out.append((timer["first"], timer["last"], timer["cnt"]))
            timer = None
        if kind == "fail":
            if timer:
                timer["cnt"] += 1
                timer["last"] = t
            else:
                timer = {"deadline": t + within, "cnt": 1, "first": t, "last": t}
        elif timer:
            timer = None
    if timer and timer["cnt"] >= max_fails:
        out.append((timer["first"], timer["last"], timer["cnt"]))
    return out


def test_login_bursts_match_reference(spark, tables):
    rnd = random.Random(5)
    rows = []
    for user in range(4):
        t = 1_000_000
        for _ in range(60):
            t += rnd.choice([0, 0, 1, 1, 2, 3, 7])
            rows.append((user, f"10.0.0.{rnd.randint(1, 3)}", rnd.choice(["fail", "fail", "success"]), t))
    rows.append(rows[5])  # an identical repeated row
    root = tables(login_events=rows)
    got = collect_set(logins.fail_bursts(spark.read.parquet(f"{root}/login_events.parquet")),
                      "user_id", "first_fail", "last_fail", "fail_count")
    expected = []
    for user in range(4):
        ev = sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[2], r[1]))
        expected += [(user, *b) for b in burst_reference([(r[3], r[2]) for r in ev])]
    assert got == sorted(expected)


def test_login_fail_pairs_overlap_and_identical(spark, tables):
    # made-up login attempts: three quick failures, then an identical pair
    rows = [(1, "a", "fail", 100), (1, "b", "fail", 101), (1, "c", "fail", 102),
            (1, "d", "success", 102), (2, "x", "fail", 50), (2, "x", "fail", 50),
            (3, "y", "fail", 10), (3, "y", "fail", 12)]
    root = tables(login_events=rows)
    got = collect_set(logins.fail_pairs(spark.read.parquet(f"{root}/login_events.parquet")),
                      "user_id", "first_fail", "last_fail", "fail_ip")
    assert got == [(1, 100, 101, "b"), (1, 101, 102, "c"), (2, 50, 50, "x")]


def test_order_timeouts_and_status(spark, tables):
    rows = [(1, "create", "", 1000), (1, "pay", "t1", 1000),          # paid in the same second
            (2, "create", None, 1000), (2, "pay", "t2", 1900),        # exactly at the limit: late
            (3, "pay", "t3", 500), (3, "create", "", 600),            # payment before its create
            (4, "create", "", 10), (4, "create", "", 10),             # never paid, repeated
            (5, "pay", "t5", 70)]                                     # no create
    root = tables(order_events=rows, receipts=[("t1", "card", 1003), ("t2", "wallet", 1890),
                                               ("t9", "bank_transfer", 5)])
    t = {r["order_id"]: r["status"] for r in orders.order_timeouts(spark, root).collect()}
    assert t == {1: "paid", 2: "timeout", 3: "timeout", 4: "timeout"}
    s = {r["order_id"]: r["status"] for r in orders.order_payment_status(spark, root).collect()}
    assert s == {1: "paid", 2: "paid_late", 3: "paid", 4: "timeout", 5: "paid_without_create"}
    rec = collect_set(orders.reconcile_payments(spark, root), "tx_id", "status")
    assert rec == [("t1", "matched"), ("t2", "unmatched_pay"), ("t2", "unmatched_receipt"),
                   ("t3", "unmatched_pay"), ("t5", "unmatched_pay"), ("t9", "unmatched_receipt")]


def rising_reference(readings, duration):
    out, prev, due, start = [], None, None, None
    for t, v in readings:
        if due is not None and t >= due:
            out.append((start, due))
            due = None
        if prev is not None:
            if v > prev and due is None:
                start, due = t, t + duration
            elif v <= prev:
                due = None
        prev = v
    if due is not None:
        out.append((start, due))
    return out
