"""Per-key window measures for ``Timeline.scan`` and the as-of joins.

Every measure ignores nulls, so ``F.when(condition, value)`` restricts it to matching rows.
Measures over preceding or following rows exclude the current row.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayfacts.functions.columns import as_column

_PRECEDING_ROWS_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_ALL_ROWS_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


@dataclass(frozen=True)
class Measure:
    """A window function that can be computed per slice and then combined across slices.

    Attributes:
        value: The input expression, evaluated for each row.
        over: SQL template for the window function of ``{value}`` over ``{window}``.
        summary: SQL template for the aggregate that reduces a slice to a single equivalent row.
            Besides ``{value}``, it may use each row's sort ``{position}``, its
            ``{row_number}`` and its result ``{within}`` the slice.
        combine: SQL template that merges the results ``{within}`` a slice and ``{across}`` slices.
            The latter is null for a key that was not sliced.
        copies_seen: The maximum number of copies of a row that can affect the result.
    """

    value: Column
    over: str
    summary: str
    combine: str
    copies_seen: float = math.inf

    def among(self, condition: Column) -> "Measure":
        """Return this measure restricted to rows where ``condition`` is true."""
        return replace(self, value=F.when(condition, self.value))


def sum_before(value: Column | str) -> Measure:
    """Sum the values of the preceding rows, returning 0 if there are none."""
    return Measure(
        as_column(value),
        over="coalesce(sum({value}) " + _PRECEDING_ROWS_FRAME + ", 0)",
        summary="sum({value})",
        combine="{within} + coalesce({across}, 0)",
    )


def count_before(condition: Column | str = "true") -> Measure:
    """Count the preceding rows that match the condition."""
    return sum_before(F.when(as_column(condition), 1))


def max_before(value: Column | str) -> Measure:
    """Return the maximum value over the preceding rows."""
    return Measure(
        as_column(value),
        over="max({value}) " + _PRECEDING_ROWS_FRAME,
        summary="max({value})",
        combine="greatest({within}, {across})",
        copies_seen=1,
    )


def last_before(value: Column | str) -> Measure:
    """Return the last non-null value before the current row."""
    return Measure(
        as_column(value),
        over="lag({value}) IGNORE NULLS OVER ({window})",
        summary="max_by({value}, nvl2({value}, {position}, NULL))",
        combine="coalesce({within}, {across})",
        copies_seen=1,
    )


def first_after(value: Column | str) -> Measure:
    """Return the first non-null value after the current row."""
    return Measure(
        as_column(value),
        over="lead({value}) IGNORE NULLS OVER ({window})",
        summary="min_by({value}, nvl2({value}, {position}, NULL))",
        combine="coalesce({within}, {across})",
    )


def collect_preceding(value: Column | str, count: int) -> Measure:
    """Collect the last ``count`` non-null values before the current row into an array, nearest first."""
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}.")
    value = as_column(value)
    lags_sql = ", ".join(
        f"coalesce(lag({{value}}, {offset}) IGNORE NULLS OVER ({{window}}), array())"
        for offset in range(1, count + 1)
    )
    return Measure(
        F.when(F.isnotnull(value), F.array(value)),
        over=f"slice(concat({lags_sql}), 1, {count})",
        summary="max_by(concat({value}, {within}), nvl2({value}, {row_number}, NULL))",
        combine=f"slice(concat({{within}}, coalesce({{across}}, array())), 1, {count})",
        copies_seen=count,
    )


def sum_per_key(value: Column | str) -> Measure:
    """Sum the values of all rows of the key, returning 0 if they are all null."""
    return Measure(
        as_column(value),
        over="coalesce(sum({value}) " + _ALL_ROWS_FRAME + ", 0)",
        summary="sum({value})",
        combine="coalesce({across}, {within})",
    )


def count_per_key(condition: Column | str = "true") -> Measure:
    """Count the rows of the key that match the condition."""
    return sum_per_key(F.when(as_column(condition), 1))


def max_per_key(value: Column | str) -> Measure:
    """Return the maximum value over all rows of the key."""
    return Measure(
        as_column(value),
        over="max({value}) " + _ALL_ROWS_FRAME,
        summary="max({value})",
        combine="coalesce({across}, {within})",
    )
