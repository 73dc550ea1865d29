"""Dense vector arithmetic on array<double> columns, kept inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def vector_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors; 0 when either is all zeros."""
    denominator = norm(a) * norm(b)
    return F.when(denominator > 0, dot(a, b) / denominator).otherwise(F.lit(0.0))


def scale(a: Column, divisor: Column) -> Column:
    """Divide every entry by ``divisor``; a zero divisor gives zeros."""
    return F.when(divisor != 0, F.transform(a, lambda v: v / divisor)) \
        .otherwise(F.transform(a, lambda v: F.lit(0.0)))
