"""Size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only when the frame provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  A larger frame is returned
    unhinted, so the join falls back to a shuffle (or to adaptive execution's
    own runtime choice) instead of shipping an unbounded table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
