"""URL filtering: host and path rules, carried over to the aliases of a page.

A page is often reachable under several addresses: its canonical address, the
target it forwards to, and spellings with ``www.``, ``m.``, ``.html`` or a closing
slash.  Those links join addresses into groups, and a decision about one address
holds for the group unless a rule names the address itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.stored import stored

#: (verdict, host and path): a rule holds for its host, all subdomains and every path below.
RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path up to any query or fragment; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct (host, path), with its verdict.

    Every suffix of a host is looked up in the rules by equality, so a long rule
    list is joined by key and never scanned for each address.
    """
    suffixes = F.expr("transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")
    keyed = addresses.select("host", "path").distinct().withColumn("labels", F.split("host", r"\.")).select(
        "host", "path", F.explode(suffixes).alias("rule_host"))
    fits = keyed.join(rules, "rule_host").where(F.expr("startswith(path, rule_path)"))
    return fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), "rule", "rule_verdict")).alias("best")).select(
        "host", "path", "best.rule", "best.rule_verdict")


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses (host with path) that lead to the same page.

    Links come from the page's canonical address, from a forwarding ``refresh``
    tag, and from common spellings of one address.
    """
    own = F.concat("host", "path")
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    links = pages.select("host", "path", F.explode(targets).alias("target")).where("target <> ''")
    absolute = F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")).when(
        F.col("target").startswith("/"), F.concat(F.lit("http://"), "host", "target")).otherwise(F.col("target"))
    to_host, to_path = host_and_path(F.col("target"))
    declared = links.withColumn("target", absolute).where("instr(target, '://') > 0").select(
        own.alias("a"), F.concat(to_host, to_path).alias("b"))
    spelling = F.concat(F.regexp_replace("host", r"^(www|m)\.", ""), F.regexp_replace("path", r"(\.html?|/)$", ""))
    return declared.unionByName(pages.where("host <> ''").select(own.alias("a"), spelling.alias("b"))).where(
        "a <> b").distinct()


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict for the ``url`` of every row of ``pages`` (page_id, url, html).

    The longest rule that fits the address decides.  Without one, an explicit
    allow among the addresses of the same page wins over a block among them, and
    an address with neither is allowed.  Null or malformed urls have an empty host
    and path and are allowed; null html has no links; repeated rows each get a row.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    table = spark.createDataFrame(
        [(r.split("/", 1)[0], "/" + r.split("/", 1)[1], r, v) for v, r in rules],
        "rule_host string, rule_path string, rule string, rule_verdict string")
    links = stored(alias_links(parsed), "aliases")
    groups = connected_components(links, "a", "b")
    where = F.regexp_extract("node", r"^[^/]*", 0)
    members = groups.select("component", "node", where.alias("host"),
                            F.expr("substring(node, length(regexp_extract(node, '^[^/]*', 0)) + 1)").alias("path"))
    decided = members.join(matched_rules(members, table), ["host", "path"]).groupBy("component").agg(
        F.min("rule_verdict").alias("shared"))  # "allow" sorts before "block"
    carried = groups.join(decided, "component").select("node", "shared")
    found = parsed.drop("html").join(matched_rules(parsed, table), ["host", "path"], "left")
    return found.withColumn("node", F.concat("host", "path")).join(carried, "node", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", "shared", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every crawled page by its address and the addresses it shares a page with."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet"))
