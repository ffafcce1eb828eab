"""Importance resampling against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from shopflow.llm import resampling
from shopflow.llm.resampling import resample


def plain(docs, target, percent, least, seed):
    """{doc_id: (n_features, weight, score, rank)}, straight from the definitions."""
    def runs(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]

    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000)))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, words, len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return {r[0]: (*r[2:], ranks.get(r[0])) for r in rows}


def corpus(n):
    rng = random.Random(2)
    words = ["Alpha", "beta", "gamma7", "Ünder", "ünder", "42", "delta", "漢字", "it's", "x-y", "fin."]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 19, 20, 25, 60])))) for i in range(n)]
    return docs + [(n, None), (n + 1, ""), (n + 2, "Alpha " * 5000)]


def test_equals_plain_version(spark, monkeypatch):
    docs, target = corpus(400), ["alpha beta gamma7 delta", None, "ünder 42 42 alpha"]
    expected = plain(docs, target, 30, 20, 42)
    monkeypatch.setattr(resampling, "AT_ONCE", 50)
    found = resample(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5),
                     spark.createDataFrame([(t,) for t in target], "text string"), 30)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()} == expected


def test_equal_rows_fill_only_the_places_left(spark):
    docs = spark.createDataFrame([(7, "one two " * 20)] * 10 + [(None, "one two " * 20)], "doc_id long, text string")
    found = resample(docs, docs, 50).collect()
    assert len(found) == 11
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resample(one, empty, 100).collect()] == [1]
