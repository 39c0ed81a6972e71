"""Evaluating a costly expression once per row.

Catalyst substitutes a projected expression into every later expression
that uses it, and filters evaluate those copies without sharing them. For
cheap columns that is free; for a JSON parse referenced thirty times it
multiplies the work by thirty. :func:`pin` computes the given expressions in
a one-row ``inline`` (a generator), so later expressions read plain columns
and the parse runs once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, **named: Column) -> DataFrame:
    """``df`` with the named expressions added as columns that are evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in named.items()]))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` mentions it, also inside other lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
