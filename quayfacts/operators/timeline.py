"""Skew-tolerant ordered window functions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.copies import cap_duplicates
from quayfacts.operators.hot_keys import HOT_KEY, SLICE, Rows, Sampled, profile_key_skew
from quayfacts.operators.measures import Measure
from quayfacts.operators.shuffles import repartition_by_row_count, repartition_for_reuse

Scan = Mapping[str, Measure]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``.

    A standard window sends all rows of a key to one task. A timeline does so only for non-skewed keys.
    It splits each hot key into ordered slices, evaluates the window per slice, and adjusts the
    results using one summary row per slice. All scans on a timeline share one shuffle of the rows.

    Example:
        timeline = Timeline.of(sessions, ["transaction_id"], ["created_at", "id"])
        timeline.scan(previous_status=last_before("status")).rows
    """

    _shuffled: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    copies: int
    is_sliced: bool
    _scans: tuple[Scan, ...] = ()

    @classmethod
    def of(
        cls,
        rows: Rows,
        keys: Sequence[str],
        order: Sequence[str],
        copies: int = 1,
        max_key_rows: float = math.inf,
    ) -> "Timeline":
        """Build a timeline from ``rows``, keeping at most ``copies`` of each. Null keys form their own groups.

        Rows with equal ``keys`` and ``order`` must be exact duplicates. This triggers a job to detect hot
        keys in a sample, so pass rows that are expensive to compute as ``Sampled``.
        For scans that use a lot of memory per row, set ``max_key_rows`` to slice smaller keys too.
        """
        sampled = Sampled.of(rows)
        rows = sampled.rows
        row_count, largest_key, hot_keys = profile_key_skew(
            sampled.sample, keys, order, max_key_rows
        )
        if hot_keys is None:
            shuffled = repartition_by_row_count(
                rows, row_count, *keys, largest_key=largest_key
            )
        else:
            # Duplicates cannot be split across slices, so cap heavily duplicated rows before the shuffle.
            sliced = hot_keys.assign_slices(
                cap_duplicates(rows, copies) if hot_keys.has_piles else rows
            )
            shuffled = repartition_for_reuse(sliced, *keys, SLICE, row_count=row_count)
        return cls(shuffled, tuple(keys), tuple(order), copies, hot_keys is not None)

    def scan(self, **measures: Measure) -> "Timeline":
        """Add one column for each measure. A later scan may use the columns of an earlier one."""
        return replace(self, _scans=(*self._scans, measures))

    @property
    def rows(self) -> DataFrame:
        """The rows, including the columns added by scans."""
        # The first pass drops excess duplicates. It can double as the first scan if they cannot affect its measures.
        first_scan, *_ = scans = self._scans or ({},)
        if any(measure.copies_seen > self.copies for measure in first_scan.values()):
            scans = ({}, *scans)
        df = self._sorted(self._shuffled)
        hot_df = self._sorted(self._hot_rows()) if self.is_sliced else None
        for index, scan in enumerate(scans):
            df = self._within_slices(df, scan, drops_copies=index == 0)
            if self.is_sliced:
                hot_df = self._within_slices(hot_df, scan, drops_copies=index == 0)
                if scan:
                    cross_slice_df = self._across_slices(hot_df, scan)
                    df = _combine_across_slices(df, cross_slice_df, scan)
                    hot_df = _combine_across_slices(hot_df, cross_slice_df, scan)
        return df.drop(
            HOT_KEY, SLICE, *(f"_value_{name}" for scan in scans for name in scan)
        )

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, HOT_KEY, SLICE) if self.is_sliced else self.keys

    @property
    def _window(self) -> str:
        return f"PARTITION BY {_format_column_list(self._partition)} ORDER BY {_format_column_list(self.order)}"

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort within partitions up front; the windows would sort only after the measure values widen the rows."""
        return df.sortWithinPartitions(*self._partition, *self.order)

    def _hot_rows(self) -> DataFrame:
        """Return the hot-key rows that every scan summarizes, filtering the full shuffle output only once."""
        hot_df = self._shuffled.where(f"{HOT_KEY} IS NOT NULL")
        return (
            repartition_for_reuse(hot_df, HOT_KEY, SLICE)
            if len(self._scans) > 1
            else hot_df
        )

    def _within_slices(
        self, df: DataFrame, scan: Scan, drops_copies: bool
    ) -> DataFrame:
        values = [
            measure.value.alias(f"_value_{name}") for name, measure in scan.items()
        ]
        window_exprs = _build_window_exprs(scan, self._window)
        if not drops_copies:
            return df.select("*", *values).selectExpr("*", *window_exprs)
        # Duplicates are adjacent after sorting. The constant distinguishes an all-null row from a missing row.
        compared_exprs = ("true", *(f"`{name}`" for name in self.order))
        is_excess = " AND ".join(
            f"lag({expr}, {self.copies}) OVER ({self._window}) <=> {expr}"
            for expr in compared_exprs
        )
        flagged = df.select("*", *values).selectExpr(
            "*", *window_exprs, f"{is_excess} AS _is_surplus"
        )
        return flagged.where("NOT _is_surplus").drop("_is_surplus")

    def _across_slices(self, hot_df: DataFrame, scan: Scan) -> DataFrame:
        numbered = hot_df.selectExpr(
            "*",
            f"struct({_format_column_list(self.order)}) AS _position",
            f"row_number() OVER ({self._window}) AS _row_number",
        )
        summaries = numbered.groupBy(*self._partition).agg(
            *(
                F.expr(f"{_render_template(measure.summary, name)} AS _value_{name}")
                for name, measure in scan.items()
            )
        )
        return repartition_for_reuse(summaries, HOT_KEY).selectExpr(
            HOT_KEY,
            SLICE,
            *_build_window_exprs(
                scan, f"PARTITION BY {HOT_KEY} ORDER BY {SLICE}", "_across_"
            ),
        )


def _combine_across_slices(
    df: DataFrame, cross_slice_df: DataFrame, scan: Scan
) -> DataFrame:
    # Safe to broadcast: there is one row per slice, and at most about MAX_SLICES slices.
    return (
        df.join(F.broadcast(cross_slice_df), [HOT_KEY, SLICE], "left")
        .withColumns(
            {
                name: F.expr(_render_template(measure.combine, name))
                for name, measure in scan.items()
            }
        )
        .drop(*(f"_across_{name}" for name in scan))
    )


def _build_window_exprs(scan: Scan, window: str, prefix: str = "") -> list[str]:
    return [
        f"{_render_template(measure.over, name, window)} AS `{prefix}{name}`"
        for name, measure in scan.items()
    ]


def _render_template(template: str, name: str, window: str = "") -> str:
    return template.format(
        value=f"_value_{name}",
        within=f"`{name}`",
        across=f"_across_{name}",
        position="_position",
        row_number="_row_number",
        window=window,
    )


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
