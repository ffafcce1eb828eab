"""Nested data: dotted struct access, rows as maps, arrays of structs, labels and periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nested_fields(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select dotted paths into structs (``"infos.age"``) under new names."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def row_as_map(df: DataFrame, cols: Sequence[str], out: str = "fields") -> DataFrame:
    """A name-to-value map of the given columns (values cast to string)."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return df.withColumn(out, F.create_map(*pairs))


def explode_structs(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of an array of structs, fields flattened; absent fields are null.

    Rows whose array is null or empty produce no row.
    """
    return df.select(*keep, F.explode(col).alias("_e")).select(*keep, "_e.*")


def case_labels(value: Column, rules: Sequence[tuple[Column, str]], default: str | None = None
                ) -> Column:
    """``CASE WHEN`` labelling: the first matching rule's label, else the default."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def period_flags(day: Column, as_of: str) -> dict[str, Column]:
    """Calendar flags of a date relative to a reporting date: days ago, today,
    yesterday, last 7, 15 and 30 days, and the first day of its month."""
    ago = F.datediff(F.to_date(F.lit(as_of)), day)
    return {"days_ago": ago.cast("int"), "is_today": ago == 0, "is_yesterday": ago == 1,
            "in_last_7": ago.between(0, 6), "in_last_15": ago.between(0, 14),
            "in_last_30": ago.between(0, 29), "month_start": F.trunc(day, "month")}
