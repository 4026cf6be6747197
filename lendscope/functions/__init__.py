"""Column-expression helpers: every function here returns a Spark ``Column``."""

from lendscope.functions.numbers import nan_to_null, parse_decimal, whole_number
from lendscope.functions.rules import band, lookup_points, step_points
from lendscope.functions.text import is_missing_text, normalize_category, strip_unicode

__all__ = [
    "band",
    "is_missing_text",
    "lookup_points",
    "nan_to_null",
    "normalize_category",
    "parse_decimal",
    "step_points",
    "strip_unicode",
    "whole_number",
]
