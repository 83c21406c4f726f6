"""As-of and interval joins that avoid a per-key Cartesian product.

An inequality join of *points* to the *history* of their key costs O(points * history rows).
These operators instead union both into one timeline and compute running measures, which costs one
sort. History rows must have ``id`` and ``created_at`` columns. Null join keys never match.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.functions.columns import all_set, as_column
from quayfacts.operators.hot_keys import Rows, Sampled
from quayfacts.operators.measures import Measure, last_before
from quayfacts.operators.timeline import Timeline

# Columns of an interleaved timeline: a struct of the point's non-key columns, and the index of
# its instant. Both are null on history rows.
POINT = "_point"
INSTANT = "_instant"

_BEFORE_TIES = -100
_AFTER_TIES = 100


class Instant(NamedTuple):
    """A position in the history, given by a time and a tie-breaker. A null time sorts before all history."""

    time: Column
    tie_rank: int


def just_before(time: Column | str) -> Instant:
    """Return the instant at ``time`` that excludes history rows created at that time."""
    return Instant(as_column(time), _BEFORE_TIES)


def just_after(time: Column | str) -> Instant:
    """Return the instant at ``time`` that includes history rows created at that time."""
    return Instant(as_column(time), _AFTER_TIES)


def is_history() -> Column:
    """Return a predicate on an interleaved timeline that is true for history rows and false for points."""
    return F.isnull(INSTANT)


def interleave(
    points: Rows,
    history: Rows,
    keys: Sequence[str],
    instants: Sequence[Instant],
    tie_rank: Column | str = "0",
    copies: int = 1,
    max_key_rows: float = math.inf,
) -> Timeline:
    """Union history rows and points into one timeline, with one row per point and instant.

    History rows with the same timestamp are ordered by ``tie_rank``, which must be small, then by id.
    Duplicate points and history rows are capped at ``copies``. See ``Timeline.of`` for ``max_key_rows``.
    """
    instant_structs = [
        F.struct(
            time.alias("created_at"),
            F.lit(rank).alias("_tie_rank"),
            F.lit(index).alias(INSTANT),
        )
        for index, (time, rank) in enumerate(instants)
    ]

    def explode_instants(df: DataFrame) -> DataFrame:
        non_key_columns = [name for name in df.columns if name not in keys]
        # The hash breaks ties between points at the same instant, so they can still be split across slices.
        point_hash = F.xxhash64(
            POINT, INSTANT, *(F.isnull(F.col(POINT)[name]) for name in non_key_columns)
        )
        exploded = df.select(
            *keys,
            F.struct(*non_key_columns).alias(POINT),
            F.inline(F.array(*instant_structs)),
        )
        return exploded.withColumn("id", point_hash)

    valid_history = Sampled.of(history).where(all_set(*keys))
    ranked_history = valid_history.transform(
        lambda df: df.withColumn("_tie_rank", as_column(tie_rank))
    )
    combined = ranked_history.plus(points.transform(explode_instants))
    return Timeline.of(
        combined, keys, ("created_at", "_tie_rank", "id"), copies, max_key_rows
    )


def select_points(timeline: Timeline, *extra_columns: str) -> DataFrame:
    """Select the points of an interleaved timeline, with their original columns plus ``extra_columns``."""
    return timeline.rows.where(F.isnotnull(INSTANT)).select(
        *timeline.keys, f"{POINT}.*", *extra_columns
    )


def as_of_join(
    points: Rows,
    history: Rows,
    keys: Sequence[str],
    instant: Instant,
    **measures: Measure,
) -> DataFrame:
    """Return each distinct point with measures over its key's deduplicated history as of ``instant``."""
    return select_points(
        _scan_history(interleave(points, history, keys, [instant]), measures), *measures
    )


def self_as_of_join(
    df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Return each distinct row with measures over the strictly earlier rows of the same key.

    This is an as-of join of a history with itself, but processes half as many rows. Null keys form groups.
    """
    timeline = Timeline.of(df, keys, ("created_at", "id"))
    timeline = timeline.scan(_previous_at=last_before("created_at"), **measures)
    # Among rows with the same timestamp, only the first excludes all the others, so forward-fill its measures.
    first_row_measures = F.when(
        F.expr("NOT _previous_at <=> created_at"), F.struct(*measures)
    )
    filled = timeline.scan(_view=last_before(first_row_measures)).rows
    return filled.withColumn("_view", F.coalesce(first_row_measures, "_view")).select(
        *df.columns, "_view.*"
    )


def interval_join(
    points: DataFrame,
    history: Rows,
    keys: Sequence[str],
    instants: Mapping[str, Instant],
    *,
    tie_rank: Column | str = "0",
    **measures: Measure,
) -> DataFrame:
    """Return each distinct point with one struct of measures per named instant.

    Subtracting the running counts at two instants gives the count for that interval. Duplicate history
    rows count once. See ``interleave`` for ``tie_rank``.
    """
    timeline = interleave(points, history, keys, list(instants.values()), tie_rank)
    scanned = _scan_history(timeline, measures).rows.where(F.isnotnull(INSTANT))
    pivoted = scanned.groupBy(*keys, POINT).agg(
        *pivot_instants(list(instants), list(measures))
    )
    return pivoted.select(*keys, f"{POINT}.*", *instants)


def pivot_instants(instants: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that pivot a point's ``columns`` into one struct per instant."""
    return [
        F.expr(
            f"struct({', '.join(_value_at_instant_sql(index, column) for column in columns)}) AS `{instant}`"
        )
        for index, instant in enumerate(instants)
    ]


def _value_at_instant_sql(index: int, column: str) -> str:
    return f"max(if({INSTANT} = {index}, `{column}`, NULL)) AS `{column}`"


def _scan_history(timeline: Timeline, measures: dict[str, Measure]) -> Timeline:
    return timeline.scan(
        **{name: measure.among(is_history()) for name, measure in measures.items()}
    )
