import random

from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.urls import filter_urls, host_and_path

SCHEMA = "page_id long, url string, html string"


def verdicts(spark, rows):
    found = filter_urls(spark.createDataFrame(rows, SCHEMA))
    return sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect()), key=str)


def test_rules_and_odd_urls(spark):
    rows = [
        (1, "HTTP://A.Example.NET/en/1?x=1", None),
        (2, "http://example.net/de/1#en/", ""),
        (3, "https://x.example.com/de/", "<p>"),
        (4, "https://notexample.com/de/", "<p>"),
        (5, "no address", "<p>"),
        (None, None, None),
        (6, "http://a.org?fr/", ""),
        (6, "http://a.org?fr/", ""),
        (7, "http://a.org/fr/x y", ""),
    ]
    assert verdicts(spark, rows) == sorted([
        (1, "a.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "example.net", "/de/1", "net/", "block"),
        (3, "x.example.com", "/de/", "example.com/de/", "block"),
        (4, "notexample.com", "/de/", None, "allow"),
        (5, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (6, "a.org", "", None, "allow"),
        (6, "a.org", "", None, "allow"),
        (7, "a.org", "/fr/x y", "org/fr/", "allow"),
    ], key=str)


def test_blocks_reach_aliases_and_allows_win(spark):
    rows = [
        # forwards to a blocked address
        (1, "http://short.example/1", '<meta http-equiv="refresh" content="0; url=http://bad.net/x">'),
        # its canonical address forwards to the blocked one as well: two steps away
        (2, "http://copy.example/2", '<link rel="canonical" href="http://short.example/1">'),
        # one alias is blocked, another explicitly allowed
        (3, "http://both.example/3", '<link href="http://a.example.net/en/3" rel=canonical>'
                                     '<meta http-equiv=refresh content="1;url=http://b.net/3">'),
        (4, "http://free.example/4", '<link rel="canonical" href="/four">'),
    ]
    assert [v[-1] for v in verdicts(spark, rows)] == ["block", "block", "allow", "allow"]


def test_empty_table(spark):
    assert verdicts(spark, []) == []


def test_host_and_path_take_the_first_separator(spark):
    host, path = host_and_path(F.col("u"))
    rows = spark.createDataFrame([("a://b://c/d",), ("://x",), ("x:/y",)], "u string").select(host, path).collect()
    assert [tuple(r) for r in rows] == [("b:", "//c/d"), ("x", ""), ("", "")]


def test_components_equal_a_union_find(spark):
    chance = random.Random(5)
    pairs = [(chance.randrange(300), chance.randrange(300)) for _ in range(200)]
    pairs += [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(2001, 2100)] + [(None, 1), (7, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in pairs:
        if a is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent}
    assert len(found) == len(parent)


def test_few_edges_are_not_dealt_over_many_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long").coalesce(1)
    spark.sparkContext.setJobGroup("few edges", "few edges")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = connected_components(edges, "a", "b").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few edges") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert {r.component for r in found} == {0} and len(found) == 21
    assert 0 < tasks < 400
