"""Comma-joined id lists as typed arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_array(col: Column | str) -> Column:
    """Split on commas, trim tokens, drop empty tokens, keep order and repeats.

    Tokens that are not integers are dropped too.  Null input gives null; an
    input with no usable token gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.filter(F.transform(F.split(c, ","), lambda t: F.trim(t)), lambda t: t != "")
    return F.filter(F.transform(tokens, lambda t: t.try_cast("bigint")), lambda v: v.isNotNull())


def id_array_or_null(col: Column | str) -> Column:
    """As :func:`id_array`, but null when the list holds no id at all."""
    arr = id_array(col)
    return F.when(F.size(arr) > 0, arr)
