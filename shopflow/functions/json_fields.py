"""Typed fields from JSON held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_int(col: Column | str, path: str) -> Column:
    """Integer at ``path``: a JSON number or a string holding an integer; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    raw = F.get_json_object(c, path)
    return F.when(raw.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(raw).try_cast("int"))


def seller_label(status: Column) -> Column:
    """'Self' for status 0 (sold by the shop), 'Third Party' otherwise, null included."""
    return F.when(status == 0, F.lit("Self")).otherwise(F.lit("Third Party"))
