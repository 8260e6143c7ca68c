"""Guarded arithmetic: ratios, rounding and tier splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as double, null when ``b`` is 0 or either side is null."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def round_half_away(c: str | Column, places: int = 0) -> Column:
    """Round half away from zero (SQL rounding), as double."""
    return F.round(col_(c).cast("double"), places).cast("double")


def round_half_even(c: str | Column, places: int = 0) -> Column:
    """Banker's rounding, as double."""
    return F.bround(col_(c).cast("double"), places).cast("double")


def tier_split(qty: str | Column, caps: list[float]) -> list[Column]:
    """Split a quantity into consecutive capped tiers plus the overflow.

    Each tier takes ``least(rest, cap)`` of what the earlier tiers left, and the
    overflow is the remainder, so the pieces always sum to the quantity.
    """
    q = col_(qty).cast("double")
    pieces, rest = [], q
    for cap in caps:
        piece = F.least(rest, F.lit(float(cap)))
        pieces.append(piece)
        rest = rest - piece
    pieces.append(rest)
    return pieces
