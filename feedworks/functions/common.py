"""Small expression helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines an expression into every filter that it pushes below a projection. Emitting
    the value from a generator blocks that predicate pushdown.
    """
    return F.explode(F.array(expr))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, treating two nulls as equal."""
    return ~left.eqNullSafe(right)


def constant_map(mapping: Mapping) -> Column:
    """Convert a small Python mapping to a literal map column."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))
