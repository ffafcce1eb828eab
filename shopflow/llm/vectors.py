"""Exact search for near-duplicate vectors, as a metric range join.

A few vectors serve as pivots, and each vector belongs to the cell of its nearest pivot.
Two unit vectors within the range lie in one cell or on both sides of a border; by the
triangle inequality only vectors close to a border can have a partner beyond it, and these
are copied there.  Cells are then joined independently, large ones in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.stored import stored

#: Vectors for each pivot, and the most pivots for vectors of one length.
CELL, MOST_PIVOTS = 20_000, 512
#: Vectors in one block of a cell's join.
BLOCK = 4000
SLACK = 1e-6


def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True) if len(rows) else rows.reshape(0, 0)


def _cells(pivots: dict[int, np.ndarray], reach: float):
    """Send each vector home and across every border it may have a partner behind.

    ``pivots`` are listed by the length of vectors; no two lengths have a cell in common.
    """
    gaps = {length: np.linalg.norm(p[:, None] - p[None], axis=2) for length, p in pivots.items()}
    first = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                near = _matrix(part.column(2).to_numpy(zero_copy_only=False)) @ pivots[length].T
                home = near.argmax(1)
                # distance to the border between the home cell and every other one
                border = (near[np.arange(len(home)), home][:, None] - near) / np.maximum(gaps[length][home], 1e-12)
                # a pair meets in the higher of its two cells
                row, cell = np.nonzero((border <= reach + SLACK) & (np.arange(near.shape[1]) >= home[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in part.columns), pa.array((first[length] + cell).astype(np.int32)),
                     pa.array(cell == home[row])], [*batch.schema.names, "cell", "home"])
    return run


def _pivots(distinct: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, those with the smallest hashes: a sample that doesn't depend on the order of rows."""
    found = {}
    for length, n, least in distinct.groupBy(F.size("embedding")).agg(F.count("*"), F.min_by("embedding", "node")).collect():
        wanted = min(MOST_PIVOTS, 1 + n // CELL)
        chosen = [least] if wanted == 1 else [r[0] for r in distinct.where(F.size("embedding") == length).orderBy(
            "node").limit(wanted).select("embedding").collect()]
        found[length] = _matrix(pd.Series(chosen, dtype=object))
    return found


def _join_block(threshold: float):
    """Links within one pair of blocks: per linked vector, how many it has there and one vector of its group."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, second = key[2], key[3]
        a, b = rows[rows.block == first], rows[rows.block == second]
        left, right = _matrix(a.embedding), _matrix(b.embedding)
        names, copies, home = (np.concatenate((a[c], b[c])) for c in ("node", "copies", "home"))
        shift = 0 if first == second else len(a)  # where the columns' vectors are in these lists
        columns = slice(shift, shift + len(b))
        links, group = np.zeros(len(names), np.int64), np.arange(len(names))
        for at in range(0, len(a) if len(b) else 0, 512):
            part = slice(at, min(at + 512, len(a)))
            # visitors from other cells meet only those at home here
            hit = ((left[part] @ right.T >= threshold) & (names[part, None] != names[columns])
                   & (home[part, None] | home[columns]))
            links[part] += hit @ copies[columns]
            if shift:
                links[columns] += copies[part] @ hit
            for i in np.flatnonzero(hit.any(1)):
                met = np.unique(np.append(group[columns][hit[i]], group[at + i]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
        some = np.flatnonzero(links)
        return pd.DataFrame({"node": names[some], "links": links[some], "near": names[group[some]]}).astype("int64")
    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of equal label: (vec_id, n_links, component_id, kept).

    ``vectors`` has vec_id, embedding and label.  Two vectors link when they are equally long, their labels
    are equal and not null and their cosine, in double precision, is at least ``threshold``.  ``n_links`` counts the
    others that a vector links with, ``component_id`` is the smallest vec_id reachable by links, and
    ``kept`` marks one vector of each group.  Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing.  Rows repeated with one vec_id count as one vector each.

    Equal vectors are joined once, whatever their number.  Where vectors have no near pivots, as random
    ones of many dimensions, most are copied to most cells and the join compares all pairs of a label.
    """
    spark = vectors.sparkSession
    sound = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").withColumn("sound", sound).select(
        "vec_id", F.when(F.col("sound"), F.struct("label", "embedding")).alias("value"))
    node = F.xxhash64("value.label", "value.embedding")
    named = stored(rows.withColumn("node", F.when(F.col("value").isNotNull(), node)), "vectors")
    distinct = stored(named.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("value").alias("value")).select(
        "node", "copies", "value.embedding", "value.label"), "distinct")

    pivots = _pivots(distinct)
    if pivots:
        reach = math.sqrt(2 - 2 * threshold)
        placed = stored(distinct.select("node", "copies", "embedding", "label").mapInArrow(
            _cells(pivots, reach), "node long, copies long, embedding array<float>, label int, cell int, home boolean"), "cells")
        # blocks keep groups small however many vectors a cell has; each pair of blocks is one group
        sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        blocked = placed.join(sizes, ["label", "cell"]).withColumn("block", F.pmod("node", "blocks").cast("int"))
        every = F.sequence(F.lit(0), F.col("blocks") - 1)
        pairs = F.transform(every, lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
        groups = blocked.withColumn("pair", F.explode(pairs)).select(
            "label", "cell", "pair.first", "pair.second", "node", "copies", "embedding", "home", "block")
        links = stored(groups.groupBy("label", "cell", "first", "second").applyInPandas(
            _join_block(threshold), "node long, links long, near long"), "links")
    else:
        links = spark.createDataFrame([], "node long, links long, near long")

    counted = distinct.select("node", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = connected_components(links, "node", "near")
    members = named.where("node is not null").groupBy("node").agg(F.min("vec_id").alias("vec_id")).join(
        joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = members.join(least, "component").join(counted, "node").select("node", "component_id", "n_links")
    component = F.coalesce("component_id", "vec_id")
    return named.join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings within each label, and the one of each group to keep."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
