"""Null-aware column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def all_set(*names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null where the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def names_where(conditions: Mapping[str, Column | str]) -> Column:
    """Return an array of the names whose condition is true. A null condition is treated as false."""
    names = [
        F.when(as_column(condition), name) for name, condition in conditions.items()
    ]
    return F.array_compact(F.array(*names))
