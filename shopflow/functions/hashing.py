"""Single-hash bitmap positions for bounded-memory distinct counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_BITS = 29


def decimal_string_hash(col: Column, bits: int = BITMAP_BITS, base: int = 61) -> Column:
    """h = (h * base + code(c)) mod 2^bits over the decimal digits of an integer.

    The value is masked at each step, so it never overflows a 64-bit integer.
    """
    digits = F.split(F.abs(col).cast("string"), "")
    modulus = 1 << bits
    return F.aggregate(digits, F.lit(0).cast("bigint"),
                       lambda h, c: (h * base + F.ascii(c)) % modulus)
