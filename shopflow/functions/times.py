"""Time parsing and conversion.  All results are UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_TIME = "yyyy-MM-dd HH:mm:ss"
ACCESS_LOG_TIME = "dd/MM/yyyy:HH:mm:ss"


def parse_time(col: Column | str, fmt: str = SHOP_TIME) -> Column:
    """Text to timestamp in the session zone (UTC here); null when it does not parse."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit(fmt))


def from_epoch_seconds(col: Column | str) -> Column:
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def from_epoch_millis(col: Column | str) -> Column:
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)
