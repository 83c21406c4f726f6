"""A month-partitioned Parquet table whose merges rewrite only the affected partitions."""

import logging
from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayfacts.files import Location, TemporaryFolder
from quayfacts.functions import month_of
from quayfacts.operators.joins import null_safe_semi_join, null_safe_anti_join
from quayfacts.operators.key_ranges import build_range_predicate
from quayfacts.scratch import materialize
from quayfacts.sinks.parquet import (
    months_in,
    overwrite_months,
    stored_months,
    write_partitioned_by_month,
)

log = logging.getLogger(__name__)


class MonthlyTable:
    """A plain partitioned Parquet table that any reader can open. Supports one writer at a time.

    Spark overwrites a partition by deleting it and moving the new one in, so a merge interrupted
    in between would lose rows. Merges therefore stage the new partitions first and record them in
    the write-ahead log ``_journal``. Opening the table completes any logged but unpublished merge.
    """

    def __init__(
        self,
        table_dir: Location,
        keys: Sequence[str],
        month_col: str,
        timestamp_col: str,
    ):
        """Open a table partitioned by the month of ``timestamp_col``, in ``<month_col>=...`` directories.

        The first of the ``keys`` must be an integer column. Files are sorted by it.
        """
        self.folder = table_dir
        self.keys = tuple(keys)
        self.month = month_col
        self.filed_by = timestamp_col
        self._journal = table_dir / "_journal"
        self._entry_count = self._journal.count("*.json")
        self._entry = self._last_note("json").read_note()
        if (
            self._entry
            and "staging" in self._entry
            and not self._last_note("published").exists()
        ):
            log.info("Finishing a merge into %s that was stopped", table_dir.path)
            self._publish()

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return self._entry is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the last merge came from this micro-batch, which must not be merged twice."""
        return self.exists() and self._entry["batch_id"] == batch_id

    def read(self) -> DataFrame:
        """Read the table without its partition column."""
        return self.read_with_month().drop(self.month)

    def read_with_month(self) -> DataFrame:
        """Read the table with its month column, which allows partition pruning."""
        return self._read(self.folder)

    def read_since(self, timestamps_df: DataFrame) -> DataFrame:
        """Read all partitions from the earliest month in the single-column ``timestamps_df`` onward."""
        first_month = (
            timestamps_df.toDF("time").select(month_of(F.min("time"))).first()[0]
        )
        return (
            self.read_with_month()
            .where(F.col(self.month) >= F.lit(first_month))
            .drop(self.month)
        )

    def rows_with_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return stored rows matching a key in ``keys_df``, skipping partitions or pages that cannot match."""
        if self.filed_by in self.keys:
            pruning_predicate = F.col(self.month).isin(
                list(months_in(keys_df, self.filed_by))
            )
        else:
            pruning_predicate = build_range_predicate(keys_df, self.keys[0])
        return null_safe_semi_join(
            self.read_with_month().where(pruning_predicate).drop(self.month),
            keys_df,
            self.keys,
        )

    def merge(
        self,
        source_df: DataFrame,
        stale: DataFrame | None = None,
        *,
        batch_id: int | None = None,
        in_place: bool = False,
    ) -> None:
        """Delete the stored rows whose keys are in ``stale``, and insert ``source_df``.

        Without ``stale`` this is an upsert: ``source_df`` replaces the stored rows with matching keys.
        ``stale`` is read several times, so it should be cheap to compute. The first merge creates the table.

        Set ``in_place`` only if the stale rows carry the timestamp they are partitioned by in the table.
        It skips the search for them in other partitions.
        """
        source_df = self._with_month(source_df)
        if not self.exists():
            write_partitioned_by_month(source_df, self.folder, self.month, self.keys[0])
            self._record({"schema": source_df.schema.jsonValue(), "batch_id": batch_id})
            return
        source_df = materialize(source_df)
        stale = source_df if stale is None else stale
        replaced_df = stale if in_place else self.rows_with_keys(stale)
        timestamps_df = replaced_df.select(self.filed_by).union(
            source_df.select(self.filed_by)
        )
        months = sorted(map(str, months_in(timestamps_df, self.filed_by)))
        if months:
            target_df = self.read_with_month().where(F.col(self.month).isin(months))
            self._rewrite(
                months,
                null_safe_anti_join(target_df, stale, self.keys).unionByName(source_df),
                batch_id,
            )

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.month, month_of(self.filed_by))

    def _rewrite(self, months: list[str], df: DataFrame, batch_id: int | None) -> None:
        log.info("Rewriting %d months of %s", len(months), self.folder.path)
        relative_path = f"_staging/{uuid4().hex}"
        staging_dir = TemporaryFolder(
            self.folder.spark, f"{self.folder.path}/{relative_path}", keep=True
        )
        write_partitioned_by_month(df, staging_dir, self.month, self.keys[0])
        self._record(
            {
                **self._entry,
                "batch_id": batch_id,
                "staging": relative_path,
                "months": months,
            }
        )
        self._publish()
        staging_dir.remove()

    def _publish(self) -> None:
        staging_dir = self.folder / self._entry["staging"]
        affected_months = set(map(date.fromisoformat, self._entry["months"]))
        months_to_clear = affected_months - stored_months(staging_dir, self.month)
        overwrite_months(
            self._read(staging_dir),
            self.folder,
            self.month,
            months_to_clear,
            gather=False,
        )
        self._last_note("published").write_note({})

    def _record(self, entry: dict) -> None:
        self._entry_count += 1
        self._last_note("json").write_note(entry)
        self._entry = entry

    def _last_note(self, extension: str) -> Location:
        return self._journal / f"{self._entry_count:08d}.{extension}"

    def _read(self, location: Location) -> DataFrame:
        schema = StructType.fromJson(self._entry["schema"])
        return location.spark.read.schema(schema).parquet(location.path)
