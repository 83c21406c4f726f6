"""Operators on time spans, defined as closed intervals from ``span_start`` to ``span_end``.

A span must not end before it starts. All operators avoid an all-pairs comparison of a key's spans.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.asof import (
    POINT,
    interleave,
    is_history,
    just_after,
    just_before,
    pivot_instants,
)
from quayfacts.operators.hot_keys import Rows
from quayfacts.operators.measures import (
    count_before,
    first_after,
    last_before,
    max_before,
)
from quayfacts.operators.range_min import range_min
from quayfacts.operators.shuffles import repartition_for_fanout
from quayfacts.operators.timeline import Timeline
from quayfacts.scratch import materialize
from quayfacts.settings import TASK_ROWS

# Overlapping spans are joined in blocks of this many consecutive span starts.
PAIR_BLOCK_SIZE = 128


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    aggregates: Sequence[Column] = (),
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge the spans of each key that overlap or are at most ``max_gap`` apart.

    ``id_columns`` distinguish spans with the same start; duplicate rows count once. Each merged span
    includes ``previous_end``, the end of the preceding one, and ``aggregates`` over its input spans.
    """
    starts_group = F.isnull("previous_end") | (
        F.expr("span_start - previous_end") > F.lit(max_gap)
    )
    timeline = (
        Timeline.of(spans, keys, ("span_start", *id_columns))
        .scan(previous_end=max_before("span_end"))
        .scan(opened=count_before(starts_group))
    )
    return (
        timeline.rows.groupBy(
            *keys, (F.col("opened") + starts_group.cast("int")).alias("_number")
        )
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.max(F.when(starts_group, F.col("previous_end"))).alias("previous_end"),
            *aggregates,
        )
        .drop("_number")
    )


def find_overlapping_pairs(
    spans: DataFrame, keys: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return pairs of spans with the same key whose overlap has a positive duration.

    The structs ``earlier`` and ``later`` hold the two spans, ordered by start and then by ``id_columns``.
    Duplicate rows count once. Spans are numbered in that order, and each is paired with the consecutive
    later spans that start before it ends, so the cost is proportional to the output size.
    """
    endpoints = spans.where("span_start < span_end").select(
        *keys,
        *id_columns,
        F.struct(*(name for name in spans.columns if name not in keys)).alias("span"),
        F.expr("stack(2, span_start, true, span_end, false) AS (instant, is_start)"),
    )
    timeline = Timeline.of(endpoints, keys, ("instant", "is_start", *id_columns))
    numbered = materialize(
        timeline.scan(started=count_before("is_start"))
        .rows.groupBy(*keys, "span")
        .agg(
            F.min("started").alias("number"), F.expr("max(started) - 1 AS last_partner")
        )
    )
    blocks_sql = f"sequence((number + 1) DIV {PAIR_BLOCK_SIZE}, last_partner DIV {PAIR_BLOCK_SIZE})"
    earlier = numbered.where("last_partner > number").selectExpr(
        *keys,
        "span AS earlier",
        "number + 1 AS first_partner",
        "last_partner",
        f"explode({blocks_sql}) AS block",
    )
    later = numbered.selectExpr(
        *keys, "span AS later", "number", f"number DIV {PAIR_BLOCK_SIZE} AS block"
    )
    return (
        repartition_for_fanout(earlier, *keys, "block")
        .join(later, [*keys, "block"])
        .where("number BETWEEN first_partner AND last_partner")
        .select(*keys, "earlier", "later")
    )


def find_longest_gaps(
    spans: DataFrame, history: Rows, keys: Sequence[str]
) -> DataFrame:
    """Find the longest interval within each distinct span that has no history row for its key.

    Adds ``gap_start``, ``gap_end`` and ``row_count``, the number of distinct history rows in the span.
    The span's endpoints also count as gap boundaries. Ties resolve to the earliest gap.
    """
    scanned = _scan_segments(spans, history, keys)
    # A gap's position is the sum of its two segment numbers, which is non-decreasing over time. The gaps
    # inside a span therefore have positions from twice its first row's segment to twice its last row's.
    position = F.when(is_history(), F.expr("previous_segment + segment")).alias(
        "position"
    )
    measure_columns = [
        "seen",
        "previous_at",
        "next_at",
        "previous_segment",
        "next_segment",
    ]
    aggregated = materialize(
        scanned.groupBy(*keys, POINT, position).agg(
            F.min(_gap_sort_key("previous_at", "created_at")).alias("value"),
            *pivot_instants(["opening", "closing"], measure_columns),
        )
    )
    ranges = aggregated.where(F.isnotnull(POINT)).select(
        *keys,
        POINT,
        F.expr("closing.seen - opening.seen AS row_count"),
        F.expr("2 * opening.next_segment AS low"),
        F.expr("2 * closing.previous_segment AS high"),
        F.least(
            _gap_sort_key(
                f"{POINT}.span_start", f"least(opening.next_at, {POINT}.span_end)"
            ),
            _gap_sort_key(
                f"greatest(closing.previous_at, {POINT}.span_start)",
                f"{POINT}.span_end",
            ),
        ).alias("at_the_ends"),
    )
    return (
        range_min(ranges, aggregated.where("position IS NOT NULL"), keys)
        .withColumn("longest", F.least("at_the_ends", "least"))
        .select(
            *keys, f"{POINT}.*", "row_count", "longest.gap_start", "longest.gap_end"
        )
    )


def _scan_segments(spans: DataFrame, history: Rows, keys: Sequence[str]) -> DataFrame:
    """Number the segments between span endpoints and look up each row's previous and next history rows."""
    is_history_row = is_history()
    endpoints = [just_before("span_start"), just_after("span_end")]
    # The widened rows are re-sorted within partitions, so no key may exceed the per-task row limit.
    return (
        interleave(
            spans,
            history,
            keys,
            endpoints,
            max_key_rows=TASK_ROWS.of(spans.sparkSession),
        )
        .scan(
            segment=count_before(~is_history_row),
            seen=count_before(is_history_row),
            previous_at=last_before("created_at").among(is_history_row),
            next_at=first_after("created_at").among(is_history_row),
        )
        .scan(
            previous_segment=last_before("segment").among(is_history_row),
            next_segment=first_after("segment").among(is_history_row),
        )
        .rows
    )


def _gap_sort_key(start: str, end: str) -> Column:
    """Build a struct that sorts gaps by descending length, then by ascending start."""
    return F.expr(
        f"struct({start} - {end} AS minus_length, {start} AS gap_start, {end} AS gap_end)"
    )
