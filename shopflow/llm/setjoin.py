"""Exact similarity join of documents as sets of word shingles.

Two sets whose Jaccard similarity reaches the threshold differ in few tokens for
their size.  Tokens are hashed into segments, more of them than tokens may differ,
so at least one segment of such a pair is equal (or, where a segment may miss one
token, equal but for that token).  Each set is therefore indexed under its
segments, documents that meet there are candidates, and candidates are compared
token by token.  No linked pair can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.shingles import mixed, shingle_hashes
from shopflow.llm.stored import stored
from shopflow.operators.sizing import broadcast_if_small

#: Sets of one size band share a segment scheme; a band is this much wider than its smallest size.
BAND_WIDTH = 1.4
#: What the documents that meet under one empty segment cost, in index entries.
CROWD = 100.0
#: Words of 64 bits in the parity sketch of every set, and in the wider one that large sets have besides.
SKETCH, WIDE = 8, 128
#: Others that a set meets under one entry in a round, and the share of sets (one in so many) that makes another round worthwhile.
PARTNERS, FEW = 4, 50
_SALTS = (0, 0x2545F4914F6CDD1D, -0x61C8864680B583EB)


@lru_cache(maxsize=None)
def allocation(lo: int, hi: int, percent: int) -> tuple[int, int, int]:
    """Cheapest (segments, segments with one-deletion neighbours, spare) for a size band.

    Sets of at most ``hi`` tokens that link differ in at most ``differ`` tokens.  A plain
    segment absorbs one difference and one with deletions two, so ``segments + deleting``
    must exceed ``differ``.  ``spare`` further segments let a document leave out that many
    empty ones, which unrelated documents share.  The cost is the number of index entries
    plus what empty segments are expected to bring in.
    """
    differ = (100 - percent) * 2 * hi // (100 + percent)
    if not differ:
        return 1, 0, 0
    smallest = max(1, lo * percent // 100)
    best = (math.inf, 1, 0, 0)
    for spare in range(0, 12 + differ // 3, 1 + differ // 60):
        need = differ + 1 + spare
        for deleting in sorted({0, 1, 2, need // 4, need // 2}):
            segments = need - deleting
            if deleting > segments:
                continue
            mean = smallest / segments
            weak = (segments - deleting) * math.exp(-mean)
            chance, enough = math.exp(-weak), math.exp(-weak)
            for i in range(1, spare + 1):
                chance *= weak / i
                enough += chance
            few = deleting * math.exp(-mean) * (1 + mean)
            cost = segments + deleting * hi / segments + CROWD * (max(0.0, 1 - enough) * weak + few)
            best = min(best, (cost, segments, deleting, spare))
    return best[1:]


@lru_cache(maxsize=None)
def bands(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """The size bands in which a set of ``size`` tokens may meet a partner as large or larger."""
    found, lo = [], 1
    while lo * percent <= size * 100:
        hi = max(lo, int(lo * BAND_WIDTH))
        if hi >= size:
            found.append((lo, hi))
        lo = hi + 1
    return tuple(found)


def signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set, given its sorted distinct 64-bit tokens."""
    found = []
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens)))
    for lo, hi in bands(len(tokens), percent):
        segments, deleting, spare = allocation(lo, hi, percent)
        place = ((tokens >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        count = np.bincount(place, minlength=segments)
        end = np.cumsum(count)
        total = prefix[end] - prefix[end - count]
        label = (np.arange(segments, dtype=np.uint64) + np.uint64(1 + (hi << 32))) * np.uint64(0x9E3779B97F4A7C15)
        weak = count == 0
        weak[:deleting] = False
        keep = ~weak if weak.sum() <= spare else np.ones(segments, bool)
        found.append((mixed(total) + label)[keep])
        if deleting:
            part = slice(0, end[deleting - 1])
            found.append(mixed(total[place[part]] - tokens[part]) + label[place[part]])
    return mixed(np.concatenate(found)).view(np.int64)


def parity_sketch(tokens: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """Parities of token counts in 64 * ``words`` cells.

    Two sketches differ in no more bits than their sets in tokens.
    """
    cell = (tokens & np.uint64(64 * words - 1)).astype(np.int64)
    odd = np.bincount(cell, minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _key(tokens: np.ndarray) -> int:
    """A 64-bit name of the set itself: equal sets have equal names."""
    spread = mixed(tokens ^ np.uint64(0xA0761D6478BD642F))
    return int(mixed(np.array([spread.sum(dtype=np.uint64) ^ np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, sketches, wide = [], [], [], []
            for text in batch.column(1):
                tokens = shingle_hashes(text.as_py(), width)
                names.append(_key(tokens) if len(tokens) else None)
                sizes.append(len(tokens))
                sketches.append(parity_sketch(tokens))
                wide.append(parity_sketch(tokens, WIDE) if len(tokens) > 64 * SKETCH else None)
            flat = np.array(sketches, np.int64).reshape(-1, SKETCH)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(names, pa.int64()), pa.array(sizes, pa.int64())]
                + [pa.array(flat[:, i]) for i in range(SKETCH)] + [pa.array(wide, pa.list_(pa.int64()))],
                ["doc_id", "key", "node", "size", *(f"odd{i}" for i in range(SKETCH)), "wide"])
    return run


def _index(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            entries, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column(0):
                tokens = shingle_hashes(text.as_py(), width)
                if len(tokens) and (name := _key(tokens)) not in seen:
                    seen.add(name)
                    entries.append(signatures(tokens, percent))
                    owners.append(np.full(len(entries[-1]), name, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(entries)), pa.array(np.concatenate(owners))], ["entry", "node"])
    return run


def _tokens(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), width).view(np.int64) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_key(s.view(np.uint64)) for s in sets], pa.int64()),
                 pa.array(sets, pa.list_(pa.int64()))], ["node", "tokens"])
    return run


def _odd_bits() -> Column:
    """In how many places the sketches of sides ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col(f"a.odd{i}").bitwiseXOR(F.col(f"b.odd{i}"))) for i in range(SKETCH)), F.lit(0))


def _apart(percent: int) -> Column:
    """Sides ``a`` and ``b`` meet under an entry and may link."""
    return (F.col("a.entry") == F.col("b.entry")) & _may_link(percent)


def _may_link(percent: int) -> Column:
    """What sizes and sketches of sides ``a`` and ``b`` must satisfy; true for every linked pair."""
    sizes = F.col("a.size") + F.col("b.size")
    return ((100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
            & ((100 + percent) * _odd_bits() <= (100 - percent) * sizes))


def _linked(pairs: DataFrame, docs: DataFrame, info: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose token sets reach the similarity.

    Wide sketches rule out most pairs of large sets.  Only texts that occur in the remaining
    pairs are cut into tokens and moved.
    """
    wide = info.where("wide is not null").select("node", F.struct("size", "wide").alias("s")).dropDuplicates(["node"])
    bits = F.aggregate(F.zip_with("x.wide", "y.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    pairs = stored(pairs.join(wide.select(F.col("node").alias("a"), F.col("s").alias("x")), "a", "left").join(
        wide.select(F.col("node").alias("b"), F.col("s").alias("y")), "b", "left").where(
        F.col("x").isNull() | F.col("y").isNull()
        | ((100 + percent) * bits <= (100 - percent) * (F.col("x.size") + F.col("y.size")))).select("a", "b"), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = info.join(broadcast_if_small(ends, 1_000_000), "node").groupBy("node").agg(
        F.coalesce(F.min("doc_id"), F.min("key")).alias("key")).select("key").distinct()
    sets = stored(docs.join(broadcast_if_small(wanted, 1_000_000), "key").select("text").mapInArrow(
        _tokens(width), "node long, tokens array<long>").dropDuplicates(["node"]), "tokens")
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _leaders() -> Column:
    """A few nodes of a group, each the first in an order of its own."""
    return F.array(*(F.min(F.col("node").bitwiseXOR(F.lit(s))).bitwiseXOR(F.lit(s)) for s in _SALTS)).alias("leaders")


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the component of each, which is the node itself where it has no link."""
    return nodes.drop("doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _open_entries(entries: DataFrame, grouped: DataFrame) -> DataFrame:
    """The rows of ``entries`` under which several components meet, with their number as ``crowd``."""
    placed = entries.join(grouped.select("node", "component"), "node")
    split = placed.groupBy("entry").agg(
        F.count(F.lit(1)).alias("crowd"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return entries.join(split.select("entry", "crowd"), "entry")


def _likest(rest: DataFrame, draw: int, percent: int) -> DataFrame:
    """Pairs (a, b): each set with the likest, by sketch, of some sets of other components under its entries.

    About ``PARTNERS`` are drawn by hash under each entry, others with each ``draw``.
    """
    drawn = rest.where(F.pmod(F.xxhash64("node", F.lit(draw)), F.col("crowd")) < PARTNERS)
    return rest.alias("a").join(drawn.alias("b"), _apart(percent) & (F.col("a.component") != F.col("b.component"))).groupBy(
        F.col("a.node").alias("node")).agg(F.min_by("b.node", F.struct(_odd_bits(), "b.node")).alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _all_across(rest: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that share an entry and may link."""
    return rest.alias("a").join(rest.alias("b"), _apart(percent) & (F.col("a.component") < F.col("b.component"))).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by Jaccard similarity: (doc_id, n_shingles, component_id).

    Documents link when ``100 * common >= percent * distinct`` over their shingles of
    ``width`` words.  One row comes back per row of ``docs``; ``component_id`` is the
    smallest doc_id reachable by links.  Equal texts count as one set whatever their
    number.  Texts without words (null, empty, white space) have no shingles and link
    with nothing.  Rows without doc_id link like others and take the id of their group, null
    if no row there has one.  Extra columns are ignored.

    First every set is compared with a few leaders of each index entry.  Under entries where
    different groups still meet, each set is then compared with the likest of a few others,
    again and again while that joins many groups.  So a large group of near copies comes
    together without comparing all its pairs.  At last, all pairs that still lie in different
    groups and share an entry are compared.
    """
    # texts are found again by their id, or by a hash where they have none
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("key"))
    odd = [f"odd{i}" for i in range(SKETCH)]
    info = stored(docs.mapInArrow(
        _describe(width), "doc_id long, key long, node long, size long, " + "".join(f"{c} long, " for c in odd) + "wide array<long>"), "sets")
    nodes = stored(info.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), *(F.first(c).alias(c) for c in odd)), "nodes")

    index = docs.select("text").mapInArrow(_index(width, percent), "entry long, node long").repartition("entry")
    leaders = index.groupBy("entry").agg(
        _leaders(), F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = stored(index.join(leaders.select("entry", "leaders"), "entry"), "met")

    # each set meets, for every leader rule, the leader it shares most entries with
    shares = met.select("node", F.posexplode("leaders").alias("rule", "leader")).where("node <> leader").groupBy(
        "node", "rule", "leader").count()
    stars = shares.groupBy("node", "rule").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader")).select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    near = stars.join(nodes.alias("a"), F.col("a") == F.col("a.node")).join(
        nodes.alias("b"), F.col("b") == F.col("b.node")).where(_may_link(percent)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    links = stored(_linked(near, docs, info, width, percent), "links")
    groups = connected_components(links, "a", "b")

    # a set needs one link to join a group, so as long as that links many, each meets only the likest of a few
    entries, draw, known, new = met.select("entry", "node"), 0, links.count(), None
    while True:
        grouped = stored(_grouped(nodes, groups), "grouped")
        rest = stored(_open_entries(entries, grouped).join(grouped, "node"), "rest")
        entries, sets = rest.select("entry", "node"), rest.agg(F.count_distinct("node")).first()[0]
        last = new is not None and new * FEW <= sets
        pairs = _all_across(rest, percent) if last else _likest(rest, draw, percent)
        links = stored(links.unionByName(_linked(pairs, docs, info, width, percent)), "links")
        groups = connected_components(links, "a", "b")
        if last:
            break
        new, known, draw = links.count() - known, links.count(), draw + 1

    named = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(least, "component").select("node", "component_id")
    return info.select("doc_id", "node", F.col("size").alias("n_shingles")).join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of four words."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), 4, 85)
