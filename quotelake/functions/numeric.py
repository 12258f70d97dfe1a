"""Numeric helpers: text to numbers, rounding, spreads and stored precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.text import strip_ws
from quotelake.schemas import STORED_PCT, STORED_VALUE

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    """True for optionally signed decimal digits and nothing else."""
    return F.coalesce(_col(c).rlike(_INTEGER), F.lit(False))


def is_number_text(c) -> Column:
    """True for a plain decimal number, optionally with an exponent (no NaN or Infinity)."""
    return F.coalesce(_col(c).rlike(_NUMBER), F.lit(False))


def int_or_zero(c, dtype: str = "int") -> tuple[Column, Column]:
    """Read integer text with surrounding white space removed; empty or NULL means 0.

    Returns ``(value, ok)``: ``ok`` is false for text that is neither empty nor an integer
    (or out of range), and ``value`` is then NULL.
    """
    t = strip_ws(_col(c))
    empty = t.isNull() | (t == "")
    parsed = F.when(is_integer_text(t), t.try_cast(dtype))
    value = F.when(empty, F.lit(0).cast(dtype)).otherwise(parsed)
    return value, value.isNotNull()


def round_half_up(c, places: int) -> Column:
    """Round halves away from zero, on the shortest decimal form of a double."""
    return F.round(_col(c), places)


def spread_pct(hi, lo, mean) -> Column:
    """``(hi - lo) / mean x 100``; NULL when the mean is 0."""
    return F.try_divide(_col(hi) - _col(lo), _col(mean)) * F.lit(100.0)


def to_stored_value(c) -> Column:
    """Round a money value to the stored one decimal, halves away from zero."""
    return _col(c).cast(STORED_VALUE)


def to_stored_pct(c) -> Column:
    """Round a percentage to the stored five decimals, halves away from zero."""
    return _col(c).cast(STORED_PCT)


def exact_percent(part, whole) -> Column:
    """``part / whole x 100`` of amounts with two decimals, cut off after ten decimals; NULL for a zero ``whole``.

    Cutting off keeps halves apart from what lies just below them, so the result can be
    rounded once more without error. Division of decimals would round by itself.
    """
    cents = (_col(whole).cast("decimal(24,2)") * 100).cast("decimal(24,0)")
    scaled = (_col(part).cast("decimal(24,2)") * 100).cast("decimal(24,0)") * F.lit(10**12).cast("decimal(13,0)")
    steps = ((scaled - scaled % cents) / cents).cast("decimal(27,0)")
    return F.when(cents != 0, steps * F.lit("0.0000000001").cast("decimal(10,10)"))
