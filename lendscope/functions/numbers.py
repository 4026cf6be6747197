"""Numeric parsing and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.text import strip_unicode

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Rejects thousands separators, type suffixes
# such as 1d or 1f, and spelled-out NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def parse_decimal(text: Column | str) -> Column:
    """Parse text as a double when it is a plain decimal number, else null."""
    t = strip_unicode(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_number(value: Column) -> Column:
    """A double as bigint when it is whole and fits, else null."""
    return F.when(value == F.floor(value), value.try_cast("bigint"))
