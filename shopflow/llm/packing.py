"""Packing documents into training sequences of a fixed length.

How many pieces there are of each length decides how well they fit, not which documents
they come from.  So the plan is made on the histogram of lengths: patterns of up to three
lengths that fill a sequence exactly get repeat counts by non-negative least squares, and
what the patterns leave over goes best-fit into the rest.  The plan's size depends on the
sequence length alone.  Pieces then look up their place by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bpe import encoder
from shopflow.llm.stored import stored
from shopflow.operators.sequences import position_in_key

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, limit: int = 1024, end: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every text followed by ``end``, cut into pieces of at most ``limit``.

    Returns doc_id, piece (from 0), start, length and ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers).  Only longer texts are cut, and only their first piece may be
    shorter than ``limit``.  A null text counts as empty: one piece that holds ``end``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = encoder(tokenizer), np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(known.encode(text.as_py()) + last)
                size = len(ids) // 4
                starts = [0, *range(size % limit or limit, size, limit)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], size]))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, PIECES)


def full_patterns(lengths: np.ndarray, limit: int) -> np.ndarray:
    """All sets of up to three of ``lengths`` that add up to ``limit``, one per row, filled with zeros."""
    there = np.zeros(limit + 1, bool)
    there[lengths] = True
    there[0] = True
    found = []
    for a in range(1, limit + 1):
        if there[a]:
            b = np.arange(0, min(a, limit - a) + 1)
            c = limit - a - b
            ok = (c >= 0) & (c <= b) & there[b] & there[np.clip(c, 0, limit)]
            found.append(np.stack([np.full(ok.sum(), a), b[ok], c[ok]], 1))
    return np.concatenate(found) if found else np.empty((0, 3), int)


def repeat_counts(patterns: np.ndarray, wanted: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative repeats of each pattern whose total use of each length is closest to ``wanted``.

    Least squares by multiplicative steps, which keep every count at zero or above.
    """
    use = lambda x: np.bincount(patterns.ravel(), np.repeat(x, 3), len(wanted)) * (np.arange(len(wanted)) > 0)
    gain = lambda y: y[patterns].sum(1)
    target = gain(wanted)
    x = target / max(1, len(patterns))
    for _ in range(steps):
        x = x * target / np.maximum(gain(use(x)), 1e-12)
    return x


def packing_plan(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that hold every piece of ``histogram``."""
    left = np.zeros(limit + 1)
    for length, count in histogram.items():
        left[length] = count
    plan: dict[tuple[int, ...], int] = defaultdict(int)
    patterns = full_patterns(np.flatnonzero(left), limit)
    if len(patterns):
        repeats = repeat_counts(patterns, left)
        for i in np.argsort(-repeats, kind="stable").tolist():
            pattern = tuple(int(x) for x in patterns[i] if x)
            fits = min(left[x] // pattern.count(x) for x in pattern)
            if times := int(min(np.ceil(repeats[i]), fits)):
                plan[pattern] += times
                for x in pattern:
                    left[x] -= times
    # best fit, longest first; sequences with equal contents are handled together
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in range(limit, 0, -1):
        count = int(left[length])
        while count:
            space = next((s for s in range(length, limit) if room[s]), None)
            if space is None:
                each = min(limit // length, count)
                times = count // each
                room[limit - each * length][(length,) * each] = times
                count -= each * times
            else:
                held, times = room[space].popitem()
                if times > count:
                    room[space][held] = times - count
                    times = count
                more = held + (length,)
                room[space - length][more] = room[space - length].get(more, 0) + times
                count -= times
    for contents in room.values():
        for held, times in contents.items():
            plan[held] += times
    return list(plan.items())


def pack_pieces(pieces: DataFrame, limit: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for every piece in sequences of ``limit`` tokens.

    ``pieces`` has doc_id, piece, length and ids_crc32 and is read several times, so it should be a
    stored table.  Pieces lie gapless from offset 0, and no sequence exceeds ``limit``.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    slots = []  # (length, first rank, first sequence, offset)
    used, sequence = defaultdict(int), 0
    for lengths, times in packing_plan(histogram, limit):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        key = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "position"))
            at = np.searchsorted(key, length << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    # ranks within a length are counted in parts, so that a common length needs no task of its own
    parts = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(min(4096, 1 + sum(histogram.values()) // 5000)))
    ranked = position_in_key(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], parts)
    ranked = ranked.select(*pieces.columns, "position")
    return ranked.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, limit: int = 1024, end: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``limit`` tokens.

    Returns a row per piece: the columns of :func:`token_pieces`, sequence_id and offset.  Repeated
    rows are packed as often as they occur, rows without doc_id too; an empty table gives no rows.
    """
    return pack_pieces(stored(token_pieces(docs, limit, end, tokenizer), "pieces"), limit)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences of 1,024 tokens as the plan finds."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
