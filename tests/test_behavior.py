import collections

from shopflow.functions.hashing import decimal_string_hash
from shopflow.plans import ads, behavior

from tests.conftest import collect_set


def py_hash(n, bits=29):
    h = 0
    for c in str(abs(n)):
        h = (h * 61 + ord(c)) % (1 << bits)
    return h


def test_bitmap_hash_matches_definition(spark):
    ids = [0, 7, 42, 1000003, 9223372036854775807, 123456789012]
    df = spark.createDataFrame([(i,) for i in ids], "u bigint")
    got = [r[0] for r in df.select(decimal_string_hash(df.u)).collect()]
    assert got == [py_hash(i) for i in ids]


def test_hot_items_batch_matches_brute_force(spark, tables):
    rows = []
    base = 1_772_323_200  # 2026-03-01 00:00:00 UTC
    for i in range(200):
        rows.append((i % 7, (i * 13) % 5, 1, "pv" if i % 9 else "buy", base + i * 97))
    rows.append(rows[3])  # repeated row counts twice
    root = tables(behavior_log=rows)
    got = collect_set(behavior.hot_items_batch(spark, root), "window_end", "rank", "item_id",
                      "view_count")
    counts = collections.Counter()
    for _, item, _, kind, ts in rows:
        if kind != "pv":
            continue
        first = (ts // 300) * 300
        for k in range(12):
            counts[(first - k * 300 + 3600, item)] += 1
    expected = []
    for end in sorted({e for e, _ in counts}):
        ranked = sorted(((-c, i) for (e, i), c in counts.items() if e == end))[:3]
        import datetime as dt
        expected += [(dt.datetime.fromtimestamp(end, dt.timezone.utc).replace(tzinfo=None), r + 1, i, -c)
                     for r, (c, i) in enumerate(ranked)]
    assert got == sorted(expected)


def test_approx_visitors_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["window_start"]: r["visitor_count"]
             for r in behavior.unique_visitors_hourly(spark, root).collect()}
    approx = {r["window_start"]: r["visitor_estimate"]
              for r in behavior.unique_visitors_approx(spark, root).collect()}
    bitmap = {r["window_start"]: r["visitor_estimate"]
              for r in behavior.unique_visitors_bitmap(spark, root).collect()}
    assert exact.keys() == approx.keys() == bitmap.keys()
    for w, n in exact.items():
        assert abs(approx[w] - n) <= 0.05 * n
        assert bitmap[w] <= n


def test_click_cap_warning_and_passing(spark, tables):
    base = 1_772_323_200
    rows = [(1, 9, "p", None, base + i) for i in range(103)]
    rows += [(1, 9, "p", "c", base + 5), (2, 9, "p", None, base)]
    root = tables(ad_clicks=rows)
    passing, warnings = ads.cap_clicks(spark.read.parquet(f"{root}/ad_clicks.parquet"))
    w = warnings.collect()
    assert len(w) == 1 and w[0]["blocked_clicks"] == 4
    # clicks ordered by time, then province, city (nulls first): the 101st is at base + 99
    assert w[0]["warn_time"].timestamp() == base + 99
    assert passing.count() == 101
    kept = {r["user_id"] for r in ads.exclude_blocked_clickers(spark, root).collect()}
    assert kept == {2}
