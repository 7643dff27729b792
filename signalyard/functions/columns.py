"""General helpers for composing column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.when(to_column(text) != "", to_column(text))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide floating-point values, returning infinity or NaN for a zero divisor instead of raising an error."""
    return F.when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def lookup(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)), key
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that downstream filters do not recompute them.

    Spark pushes a filter through a projection by inlining the full expression, including any JSON
    parsing, at every reference. Filters on a generator's output are not pushed down.
    """
    fields = [value.alias(name) for name, value in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))
