"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_quotient(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` for integers, rounded half away from zero to
    ``scale`` places, in exact integer arithmetic (no double, no intermediate
    rounding of the quotient).

    Returns ``decimal(38, scale)``; NULL when the denominator is 0 or NULL.
    """
    factor = 10 ** scale
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    scaled = F.abs(num) * F.lit(2 * factor) + den
    twice = den * F.lit(2)
    # (scaled - scaled mod twice) is a multiple of twice, so this quotient is an exact integer.
    whole = ((scaled - F.pmod(scaled, twice)) / twice).cast("decimal(38,0)")
    signed = F.when(num < 0, -whole).otherwise(whole)
    unit = F.lit(f"{1 / factor:.{scale}f}").cast(f"decimal({scale + 1},{scale})")
    return F.when(den != 0, (signed * unit).cast(f"decimal(38,{scale})"))
