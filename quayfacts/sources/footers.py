"""Detect a table's distinct file layouts by reading Parquet footers on the executors."""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_file_per_layout(files_df: DataFrame) -> Iterator[str]:
    """Return one ``path`` for each distinct combination of Parquet schema and partition columns.

    Reads every footer but no data. A file that Arrow cannot open, for example on a filesystem that only
    Hadoop can access, counts as a distinct layout, so that it is still validated.
    """

    def read_layout(path: str) -> str:
        try:
            filesystem, file_path = FileSystem.from_uri(
                quote(path.replace("s3a://", "s3://", 1), safe=":/@")
            )
            with filesystem.open_input_file(file_path) as file:
                schema = pq.read_metadata(file).schema
        except (OSError, pa.ArrowException):
            return path
        columns = [
            (column.path, column.physical_type, str(column.logical_type))
            for column in schema
        ]
        partition_cols = [
            segment.partition("=")[0]
            for segment in file_path.split("/")[:-1]
            if "=" in segment
        ]
        return repr((columns, partition_cols))

    def add_layout_column(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(read_layout, batch["path"].to_pylist()), pa.string()),
            )

    paths_df = files_df.select("path").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    samples_df = (
        paths_df.mapInArrow(add_layout_column, "path string, layout string")
        .groupBy("layout")
        .agg(F.min("path"))
    )
    return (path for _, path in samples_df.toLocalIterator())
