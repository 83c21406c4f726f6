"""Track which incremental updates to a snapshot table have been merged into a target table."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from quayfacts.files import Location
from quayfacts.operators.joins import null_safe_semi_join, null_safe_anti_join
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.operators.versions import get_latest_versions
from quayfacts.scratch import materialize


class UpdateTracker:
    """Separates pending updates from those already merged.

    Merged updates are logged in ``log_dir``, so the update table may contain either all exports
    to date or only the latest, and each merge processes only new updates.
    """

    def __init__(
        self,
        snapshot_df: DataFrame,
        updates_df: DataFrame,
        keys: Sequence[str],
        log_dir: Location,
    ):
        self._snapshot = snapshot_df
        self._keys = tuple(keys)
        self._log = log_dir
        self._is_first_merge = not log_dir.exists()
        self.new = self.updates = updates_df
        if not self._is_first_merge:
            merged_df = log_dir.spark.read.schema(updates_df.schema).parquet(
                log_dir.path
            )
            self.new = materialize(
                null_safe_anti_join(updates_df, merged_df, (*keys, "_export_timestamp"))
            )
            self.updates = merged_df.unionByName(self.new)

    def has_news(self) -> bool:
        """Return whether this is the first merge or there are pending updates."""
        return self._is_first_merge or not self.new.isEmpty()

    def mark_merged(self) -> None:
        """Log the new updates as merged. Until this completes, a restarted job merges them again."""
        self.new.write.mode("append").parquet(self._log.path)

    def current(
        self, transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current version of every key. Duplicate snapshot rows may remain.

        ``transform_fn`` maps each row to zero or more output rows. Only rows that may have an update
        are joined with the updates; the rest avoid the shuffle.
        """
        unmatched_df = null_safe_anti_join(self._candidates, self.updates, self._keys)
        unchanged_df = self._updated.outside(self._snapshot).unionByName(unmatched_df)
        return transform_fn(unchanged_df).unionByName(transform_fn(self._newest))

    def touched_snapshot(self) -> DataFrame:
        """Return the deduplicated snapshot rows for keys with new updates."""
        return self._touched(self._revised)

    def touched_updates(self) -> DataFrame:
        """Return all updates, merged and pending, for keys with new updates."""
        return self._touched(self.updates)

    def touched_versions(self) -> DataFrame:
        """Return all versions, previous and current, for keys with new updates."""
        return self._touched(self._revised.unionByName(self.updates))

    def touched_current(self) -> DataFrame:
        """Return the current version of each key with new updates."""
        return self._touched(self._newest)

    @cached_property
    def _updated(self) -> KeyFilter:
        return KeyFilter.of(self.updates, self._keys)

    @cached_property
    def _candidates(self) -> DataFrame:
        return materialize(self._updated.inside(self._snapshot))

    @cached_property
    def _revised(self) -> DataFrame:
        return materialize(
            null_safe_semi_join(self._candidates, self.updates, self._keys).distinct()
        )

    @cached_property
    def _newest(self) -> DataFrame:
        return get_latest_versions(self._revised, self.updates, self._keys)

    def _touched(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._is_first_merge
            else null_safe_semi_join(df, self.new, self._keys)
        )
