"""Vector validity and cosine distance as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswalk.functions.columns import let


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_valid_vector(vec: Column) -> Column:
    """True when the vector can take part in matching.

    A valid vector is not NULL, has at least one element, every element is a
    finite number and at least one element is not zero. Never NULL itself.
    """
    return F.coalesce(
        vec.isNotNull()
        & (F.size(vec) > 0)
        & F.forall(vec, _finite)
        & F.exists(vec, lambda x: x != 0),
        F.lit(False),
    )


def invalid_vector_reason(vec: Column) -> Column:
    """First reason a vector is unusable: 'null', 'empty', 'non_finite' or 'zero'; NULL when valid."""
    return (
        F.when(vec.isNull(), F.lit("null"))
        .when(F.size(vec) == 0, F.lit("empty"))
        .when(~F.forall(vec, _finite), F.lit("non_finite"))
        .when(F.forall(vec, lambda x: x == 0), F.lit("zero"))
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    """Euclidean length of a double array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def scaled(a: Column) -> Column:
    """The array divided by its largest absolute value, so that no square overflows or vanishes."""
    most = F.greatest(F.array_max(a), -F.array_min(a))
    return let(most, lambda m: F.transform(a, lambda x: F.try_divide(x, m)))


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - a.b / (|a| |b|), read as 0 when rounding makes it negative.

    Vectors of different length raise an error instead of being padded.
    Used where one side is a single probe; bulk all-pairs work goes through
    the tiled kernel in :mod:`crosswalk.operators.similarity`.
    """
    sides = F.when(
        F.size(a) != F.size(b), F.raise_error(F.lit("vectors differ in length"))
    ).otherwise(F.struct(scaled(a).alias("x"), scaled(b).alias("y")))
    cosine = let(sides, lambda s: F.try_divide(dot(s["x"], s["y"]), norm(s["x"]) * norm(s["y"])))
    return let(F.lit(1.0) - cosine, lambda d: F.when(d < 0, F.lit(0.0)).otherwise(d))


def tie_distance(distance: Column) -> Column:
    """Distance rounded to 9 decimals, the first key of every nearest-record order."""
    return F.round(distance, 9)
