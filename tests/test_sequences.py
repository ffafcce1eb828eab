import random

from pyspark.sql import functions as F

from shopflow.operators.ranking import global_ordinal
from shopflow.operators.sequences import fill_from_neighbours, position_in_key, with_neighbour


def _rows(seed, n=300, keys=3):
    rnd = random.Random(seed)
    # one hot key holds most rows, to exercise the bucket edges
    return [(rnd.choice([0, 0, 0, 1, 2][:keys + 2]), rnd.randint(0, 50), i,
             rnd.choice([None, rnd.randint(0, 9)])) for i in range(n)]


def test_with_neighbour_matches_plain_lead(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "k int, t int, seq int, v int")
        out = with_neighbour(df, ["k"], ["t", "seq"], ["v", "seq"], F.floor(F.col("t") / 7), "next")
        got = {r["seq"]: (r["next_seq"], r["next_v"]) for r in out.collect()}
        by_key = {}
        for k, t, s, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
            by_key.setdefault(k, []).append((s, v))
        for seqs in by_key.values():
            for i, (s, _) in enumerate(seqs):
                nxt = seqs[i + 1] if i + 1 < len(seqs) else (None, None)
                assert got[s] == (nxt[0], nxt[1])
        prev = with_neighbour(df, ["k"], ["t", "seq"], ["seq"], F.floor(F.col("t") / 7), "prev")
        got_prev = {r["seq"]: r["prev_seq"] for r in prev.collect()}
        for seqs in by_key.values():
            for i, (s, _) in enumerate(seqs):
                assert got_prev[s] == (seqs[i - 1][0] if i else None)


def test_fill_and_position(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k int, t int, seq int, v int")
    bucket = F.floor(F.col("t") / 5)
    fwd = {r["seq"]: r["f"] for r in fill_from_neighbours(df, ["k"], ["t", "seq"], "v", bucket, "f",
                                                          "forward").collect()}
    bwd = {r["seq"]: r["b"] for r in fill_from_neighbours(df, ["k"], ["t", "seq"], "v", bucket, "b",
                                                          "backward").collect()}
    pos = {r["seq"]: r["p"] for r in position_in_key(df, ["k"], ["t", "seq"], bucket, "p").collect()}
    by_key = {}
    for k, t, s, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append((s, v))
    for seqs in by_key.values():
        last = None
        for i, (s, v) in enumerate(seqs):
            last = v if v is not None else last
            assert fwd[s] == last and pos[s] == i
        nxt = None
        for s, v in reversed(seqs):
            nxt = v if v is not None else nxt
            assert bwd[s] == nxt


def test_global_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    out = global_ordinal(df, [F.col("x").desc()], "o", partitions=5).collect()
    assert sorted((r["o"], r["x"]) for r in out) == [(i + 1, 999 - i) for i in range(1000)]
