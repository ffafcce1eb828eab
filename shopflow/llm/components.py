"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.stored import stored

#: So few edges are no more than one task's share: a pass over them isn't dealt out again.
SHARE = 200_000


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest of u and all its neighbours as ``m``.

    The minimum is a partial aggregate and the join back may split a hot ``u``,
    so a node with very many neighbours never needs one task.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("k"), F.least("u", "m").alias("m"))
    return edges.join(least, F.col("u") == F.col("k")).select("u", "v", "m")


def _dealt(edges: DataFrame, rows: int) -> DataFrame:
    """``edges`` in one partition if they are few, so that no step of a pass has to shuffle them."""
    return edges.coalesce(1) if rows <= SHARE else edges


def _edges(*ends: tuple[str, str]) -> Column:
    """An edge (u, v) for each of these pairs of columns."""
    return F.inline(F.array(*(F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends)))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, component).

    ``edges`` is undirected; edges with a null end and loops are ignored, repeats
    are harmless, and an empty table gives an empty result.  Each pass links every
    node to the smallest node around it (first its larger neighbours, then the
    smaller ones) until only stars are left, which takes a number of passes
    logarithmic in the number of nodes.  Each pass is written to shared storage.
    """
    now = stored(edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
                 .where("u <> v").distinct(), "edges")
    now, before = _dealt(now, now.count()), None
    while True:
        both = now.select(_edges(("u", "v"), ("v", "u")))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u <> v").distinct()
        small = _least_neighbour(down)
        now = stored(small.select(_edges(("u", "m"), ("v", "m"))).where("u <> v").distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        now, before = _dealt(now, state[0]), state
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
