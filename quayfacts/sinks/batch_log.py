"""An append-only Parquet log of session rows, written from streaming micro-batches."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from quayfacts.files import Location
from quayfacts.functions import month_of
from quayfacts.operators.joins import null_safe_semi_join, null_safe_anti_join
from quayfacts.sinks.parquet import rebalance_by_month, months_in, stored_months

BATCH_COLUMN = "batch"
MONTH_COLUMN = "session_month"


class BatchLog:
    """A log of rows with an ``id`` and a ``created_at``, partitioned as ``session_month=<month>/batch=<n>``.

    A batch replayed after a restart overwrites its own partitions, so writes are idempotent. Month is the
    top-level partition so that reading selected months avoids listing the batch directories of the others.
    """

    def __init__(self, folder: Location, schema: StructType, sorted_by: str = "id"):
        if folder.count(f"{BATCH_COLUMN}=*"):
            raise ValueError(
                f"{folder.path} is filed by batch, not by month. Name a new output folder."
            )
        self.folder = folder
        self.schema = schema
        self.sorted_by = sorted_by

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows, read back from storage."""
        partitioned = rebalance_by_month(
            df.withColumn(MONTH_COLUMN, month_of("created_at")), MONTH_COLUMN
        ).withColumn(BATCH_COLUMN, F.lit(batch_id))
        writer = partitioned.sortWithinPartitions(
            MONTH_COLUMN, BATCH_COLUMN, self.sorted_by
        ).write.partitionBy(MONTH_COLUMN, BATCH_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path
        )
        batch_folders = (
            self.folder / f"{MONTH_COLUMN}={month}/{BATCH_COLUMN}={batch_id}"
            for month in self.months()
        )
        return self._read(batch_folders).drop(BATCH_COLUMN)

    def months(self) -> set[date]:
        """Return the months that contain rows."""
        return stored_months(self.folder, MONTH_COLUMN)

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the rows of all batches, optionally limited to the given months."""
        return self._read_months(self.months() if months is None else months).drop(
            BATCH_COLUMN
        )

    def unseen(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct sessions that no earlier batch has stored.

        Duplicates of a session share its ``created_at``, so only the months present in the batch are
        scanned. Unlike a watermark, this catches arbitrarily late duplicates, and it avoids the
        unbounded state that ``dropDuplicates`` would keep on the executors.
        """
        if batch_id <= 0:
            return sessions.distinct()
        existing = self._read_months(months_in(sessions, "created_at")).where(
            F.col(BATCH_COLUMN) < batch_id
        )
        # Finding duplicates with a semi join first lets Spark broadcast a small batch and only scan the log.
        return null_safe_anti_join(
            sessions.distinct(), null_safe_semi_join(existing, sessions, ["id"]), ["id"]
        )

    def _read_months(self, months: Iterable[date]) -> DataFrame:
        return self._read(self.folder / f"{MONTH_COLUMN}={month}" for month in months)

    def _read(self, folders: Iterable[Location]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(MONTH_COLUMN, DateType()),
                StructField(BATCH_COLUMN, LongType()),
            ]
        )
        paths = [folder.path for folder in folders if folder.exists()]
        reader = self.folder.spark.read.schema(schema).options(
            **{"basePath": self.folder.path} if paths else {}
        )
        return reader.parquet(*paths).drop(MONTH_COLUMN)
