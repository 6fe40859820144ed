"""Numeric parsing and clamping.

Casting text straight to double in Spark accepts forms a data file should not
(``1d``, ``Infinity``, ``NaN``), so text is first checked against a plain
decimal-number shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Cells that mean "no value" rather than "bad value" once stripped and lower-cased.
MISSING_TOKENS = ("", "na", "n/a", "null", "nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text to double; anything that is not a decimal number becomes null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Text to int when it is a whole-valued decimal number (``2019.0`` -> 2019)."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d).try_cast("int")


def clip_range(c: Column | str, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Clamp to ``[lo, hi]`` keeping nulls (``least``/``greatest`` would not)."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
