"""Unpartitioned and month-partitioned Parquet writes."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter

from quayfacts.files import Location
from quayfacts.functions import month_of

# Completion marker, written after the data. Overwriting the directory also removes the marker.
FINISHED_NOTE = "_finished.json"


def write_table(
    df: DataFrame, table_dir: Location, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` with the given Spark save mode and read the table back."""
    df.write.mode(mode).parquet(table_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(table_dir.path)


def write_partitioned_by_month(
    df: DataFrame, table_dir: Location, month_col: str, sort_col: str
) -> None:
    """Overwrite all of ``table_dir`` with ``df``, partitioned by ``month_col``.

    Files are sorted by ``sort_col``, so that filters on that column can skip most Parquet pages.
    """
    _month_writer(
        rebalance_by_month(df, month_col).sortWithinPartitions(month_col, sort_col),
        month_col,
        "static",
    ).parquet(table_dir.path)


def overwrite_months(
    df: DataFrame,
    table_dir: Location,
    month_col: str,
    months_to_clear: Iterable[date] = (),
    gather: bool = True,
) -> None:
    """Overwrite the partitions present in ``df``, truncate ``months_to_clear``, and leave the rest unchanged.

    ``gather=False`` avoids the shuffle when the input is already partitioned by month.
    """
    _month_writer(
        rebalance_by_month(df, month_col) if gather else df, month_col, "dynamic"
    ).parquet(table_dir.path)
    for month in months_to_clear:
        df.drop(month_col).limit(0).write.mode("overwrite").parquet(
            f"{table_dir.path}/{month_col}={month}"
        )


def months_in(df: DataFrame, timestamp_col: str) -> set[date]:
    """Return the distinct months in a timestamp column. Only one row per month is collected to the driver."""
    return {
        month for (month,) in df.select(month_of(timestamp_col)).distinct().collect()
    }


def stored_months(table_dir: Location, month_col: str) -> set[date]:
    """Return the months that have a partition directory in ``table_dir``."""
    return {
        date.fromisoformat(name.partition("=")[2])
        for name in table_dir.names(f"{month_col}=*")
    }


def pin_settings(output_dir: Location, settings: dict) -> None:
    """Record the settings of a persistent output directory, and raise if a later run uses different ones."""
    settings_file = output_dir / "_settings.json"
    pinned_settings = settings_file.read_note()
    if pinned_settings is None:
        settings_file.write_note(settings)
    elif pinned_settings != settings:
        raise ValueError(
            f"{output_dir.path} was built with {pinned_settings} and cannot be continued with {settings}. "
            "Name a new output folder."
        )


def rebalance_by_month(df: DataFrame, month_col: str) -> DataFrame:
    """Rebalance by month to avoid small files. Spark splits a large month across multiple tasks."""
    return df.hint("rebalance", month_col)


def _month_writer(
    df: DataFrame, month_col: str, overwrite_mode: str
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    return writer.partitionBy(month_col)
