"""Text tidying that stays inside Spark's generated code (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.columns import MISSING_TEXT_TOKENS

# Unicode white space as Python's str.strip() understands it: ASCII space and
# control separators, NEL, no-break space, the U+2000 block, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, OUTER_WHITESPACE, "")


def normalize_category(col: Column | str) -> Column:
    """Strip outer white space, then upper-case. Null stays null."""
    return F.upper(strip_unicode(col))


def is_missing_text(normalized: Column) -> Column:
    """True when an already normalised value is null or one of the missing spellings."""
    return normalized.isNull() | normalized.isin(*MISSING_TEXT_TOKENS)
