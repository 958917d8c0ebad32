"""Vector arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def scale_to_norm(vector: Column | str, target_norm: Column | float) -> Column:
    """Scale ``vector`` to ``target_norm``, preserving its direction. A zero vector stays zero."""

    def scale(squared_norm: Column) -> Column:
        factor = coalesce(try_divide(lit(target_norm), sqrt(squared_norm)), lit(0.0))
        return transform(vector, lambda x: x * factor)

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, scale)
