"""Bands and scorecard rules as native ``CASE WHEN`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.columns import BandSpec, LookupPoints, StepPoints


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(spec: BandSpec, value: Column | str | None = None) -> Column:
    """Right-closed band label; the lowest edge is included; out of range gives null.

    Spark's ``Bucketizer`` is left-closed, so the bands are written as a chain.
    """
    v = _col(value if value is not None else spec.column)
    lo = spec.edges[0]
    expr = F.when(v.isNull() | (v < F.lit(lo)), F.lit(None).cast("string"))
    for upper, label in zip(spec.edges[1:], spec.labels):
        if upper is None:
            expr = expr.otherwise(F.lit(label))
            return expr
        expr = expr.when(v <= F.lit(upper), F.lit(label))
    return expr


def lookup_points(rule: LookupPoints, value: Column | str | None = None) -> Column:
    """Points for an exact label match; anything else scores the default."""
    v = _col(value if value is not None else rule.column)
    expr = None
    for label, points in rule.points:
        cond = v == F.lit(label)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(rule.default)).cast("bigint")


def step_points(rule: StepPoints, value: Column | str | None = None) -> Column:
    """Left-closed steps: the first lower bound the value reaches gives its points."""
    v = _col(value if value is not None else rule.column)
    expr = F.when(v.isNull(), F.lit(rule.missing))
    for bound, points in rule.steps:
        expr = expr.when(v >= F.lit(bound), F.lit(points))
    return expr.otherwise(F.lit(rule.below)).cast("bigint")
