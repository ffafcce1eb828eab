"""Event-time windows shared by batch and streaming jobs.

Sliding windows are computed from panes: rows are first aggregated per key
and per ``slide``-sized tumbling pane (a partial aggregate, so a hot key is
reduced on the map side).  Counts and sums of windows are running sums of what
each pane adds when it enters and takes away when it leaves.  For a minimum or
maximum, each pane emits the windows whose first non-empty pane it is, merged
from the panes that follow it within one window length.  Spark's own sliding
``window`` copies every input row once per covering window (720 copies for a
one-hour window sliding by five seconds) and shuffles all copies; here only
the pane partials are shuffled, and each output row is produced once, in place.
``size`` must be a multiple of ``slide``; windows are aligned to the epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGES = ("sum", "min", "max")


def seconds(duration: str) -> int:
    """'1 hour', '5 minutes', '10 seconds', '2 days' -> seconds."""
    n, unit = duration.split()
    unit = unit.rstrip("s")
    mult = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(n) * mult


def tumbling(df: DataFrame, ts: str, size: str, keys: Sequence[str], aggs: Sequence[Column]
             ) -> DataFrame:
    """Aggregate per key and half-open tumbling window ``[start, start + size)``."""
    out = df.groupBy(F.window(ts, size).alias("_w"), *keys).agg(*aggs)
    return out.select(F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *keys,
                      *[c for c in out.columns if c not in ("_w", *keys)])


def pane_partials(df: DataFrame, ts: str, slide_s: int, keys: Sequence[str],
                  measures: Mapping[str, tuple[Column, str]]) -> DataFrame:
    """Partial aggregates per key and pane; ``_p`` is the pane start in epoch seconds."""
    pane = (F.floor(F.unix_micros(ts) / (slide_s * 1_000_000)) * slide_s).cast("bigint")
    return df.groupBy(*keys, pane.alias("_p")).agg(
        *[agg.alias(name) for name, (agg, _) in measures.items()])


def _running_sums(panes: DataFrame, keys: Sequence[str], size_s: int, slide_s: int, names: Sequence[str]
                  ) -> DataFrame:
    """Sums per key and window, with the window start in ``_s``.

    A pane counts in the windows that end from ``_p + slide`` to ``_p + size``.  These ends are
    taken in blocks of a few window lengths, and sums start from zero in each block, so the
    windows of one key, or of no key at all, are spread over many tasks.
    """
    block_s = 4 * size_s
    enters, leaves = F.col("_p") + slide_s, F.col("_p") + size_s + slide_s

    def change(block: Column, end: Column, sign: int) -> Column:
        return F.struct(block.alias("_b"), end.cast("bigint").alias("_e"), F.lit(sign).alias("_panes"),
                        *[(F.col(n) * sign).cast("bigint").alias(n) for n in names])

    blocks = F.sequence(F.floor(enters / block_s), F.floor((leaves - slide_s) / block_s))
    changes = F.flatten(F.transform(blocks, lambda b: F.array(
        change(b, F.greatest(enters, b * block_s), 1), change(b, leaves, -1))))
    moves = panes.select(*keys, F.explode(changes).alias("_c")).select(*keys, "_c.*").where(
        F.col("_e") < (F.col("_b") + 1) * block_s)
    in_order = Window.partitionBy(*keys, "_b").orderBy("_e")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("_e").over(in_order), (F.col("_b") + 1) * block_s)
    sums = moves.select(*keys, "_e", until.alias("_until"), *[F.sum(n).over(so_far).alias(n) for n in ("_panes", *names)])
    # of several changes at one end, only the last one holds them all, and only it is followed by a later end
    return sums.where("_panes > 0 AND _until > _e").select(*keys, *names, F.explode(F.sequence(
        F.col("_e") - size_s, F.col("_until") - slide_s - size_s, F.lit(slide_s).cast("bigint"))).alias("_s"))


def _merged_ahead(panes: DataFrame, keys: Sequence[str], size_s: int, slide_s: int, merges: Mapping[str, str]) -> DataFrame:
    """Smallest or largest values (or sums) per key and window, with the window start in ``_s``."""
    ordered = Window.partitionBy(*keys).orderBy("_p")
    items = F.collect_list(F.struct("_p", *merges)).over(ordered.rangeBetween(0, size_s - slide_s))
    first_start = F.col("_p") - size_s + slide_s
    prev = F.lag("_p").over(ordered)
    lo_start = F.when(prev.isNull(), first_start).otherwise(F.greatest(first_start, prev + slide_s))
    spread = panes.select(*keys, "_p", items.alias("_items"), lo_start.alias("_lo"))
    starts = F.sequence(F.col("_lo"), F.col("_p"), F.lit(slide_s).cast("bigint"))

    def value(s, name, kind):
        inside = F.filter("_items", lambda x: x["_p"] < s + size_s)
        vals = F.transform(inside, lambda x: x[name])
        if kind == "sum":
            return F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, v: a + v)
        return F.array_min(vals) if kind == "min" else F.array_max(vals)

    windows = F.transform(starts, lambda s: F.struct(
        s.alias("_s"), *[value(s, n, k).alias(n) for n, k in merges.items()]))
    return spread.select(*keys, F.explode(windows).alias("_w")).select(*keys, "_w.*")


def windows_from_panes(panes: DataFrame, keys: Sequence[str], size_s: int, slide_s: int,
                       merges: Mapping[str, str], ends: tuple[int | None, int | None] = (None, None)
                       ) -> DataFrame:
    """Sliding windows from pane partials (columns ``_p`` and the merged names).

    Every window with at least one non-empty pane appears once.  ``ends``
    optionally keeps only windows whose end (epoch seconds) lies in
    ``(lo, hi]``, so closed windows can be emitted batch by batch.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    names = list(merges)
    if set(merges.values()) == {"sum"}:
        out = _running_sums(panes, keys, size_s, slide_s, names)
    else:
        out = _merged_ahead(panes, keys, size_s, slide_s, merges)
    lo, hi = ends
    if lo is not None:
        out = out.where(F.col("_s") + size_s > lo)
    if hi is not None:
        out = out.where(F.col("_s") + size_s <= hi)
    return out.select(F.timestamp_seconds("_s").alias("window_start"),
                      F.timestamp_seconds(F.col("_s") + size_s).alias("window_end"), *keys,
                      *names)


def sliding(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str],
            measures: Mapping[str, tuple[Column, str]]) -> DataFrame:
    """Sliding-window aggregates ``[start, start + size)``, start a multiple of ``slide``.

    ``measures`` maps an output name to (pane aggregate, merge), the merge
    being 'sum', 'min' or 'max' of the pane values.
    """
    size_s, slide_s = seconds(size), seconds(slide)
    panes = pane_partials(df, ts, slide_s, keys, measures)
    return windows_from_panes(panes, keys, size_s, slide_s,
                              {n: m for n, (_, m) in measures.items()})


def sliding_count(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str],
                  name: str = "count") -> DataFrame:
    """Rows per key and sliding window."""
    return sliding(df, ts, size, slide, keys, {name: (F.count(F.lit(1)), "sum")})
