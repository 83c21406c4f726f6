"""Access to a directory of exported tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayfacts.files import Location
from quayfacts.operators.unions import union_all
from quayfacts.settings import TABLE_CONF_PREFIX
from quayfacts.sources.footers import sample_file_per_layout
from quayfacts.sources.schemas import SCHEMAS, SchemaError, validate_schema

# A stream ignores files more than maxFileAge (one week by default) older than its newest file.
# An export that is moved into place keeps its modification time, however old.
_UNLIMITED_FILE_AGE = "365000d"


class Exports:
    """Reader for the tables in ``source_dir``, each a file or directory named ``<table>.parquet`` or ``<table>``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self._folder = Location(spark, source_dir)
        self._tables: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, int] = {}
        self._streamed: dict[str, StructType] = {}
        self._arrived: dict[str, pa.Array] = {}

    def read(self, table: str) -> DataFrame:
        """Read the declared columns of a table, validating that every file has them."""
        if table not in self._tables:
            self._tables[table] = self.read_as(table, SCHEMAS[table])
        return self._tables[table]

    def read_as(self, table: str, schema: StructType) -> DataFrame:
        """Read and validate a table like ``read``, but with a custom schema."""
        location = self.locate(table)
        # Creating the DataFrame pins the file listing, so files that arrive later cannot bypass validation.
        df = self.spark.read.schema(schema).parquet(location.path)
        if location.is_folder():
            self._check_files(table, schema, self._files(table), basePath=location.path)
        else:
            self._check_file(table, schema, location.path)
        return df

    def full_schema(
        self, table: str, *excluded_cols: str, **read_options: str
    ) -> StructType:
        """Return the declared schema plus any extra columns in the table's first file, except ``excluded_cols``."""
        inferred_schema = (
            self.spark.read.options(**read_options)
            .parquet(self.locate(table).path)
            .schema
        )
        skipped_cols = {*SCHEMAS[table].names, *excluded_cols}
        return StructType(
            [
                *SCHEMAS[table],
                *(field for field in inferred_schema if field.name not in skipped_cols),
            ]
        )

    def check(self, *tables: str) -> None:
        """Validate tables concurrently, raising if any is missing or lacks its declared columns."""
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    self.read, [table for table in tables if table not in self._tables]
                )
            )

    def stream(
        self, table: str, files_per_batch: int, schema: StructType | None = None
    ) -> DataFrame:
        """Stream a table's files, oldest first and with no age limit. Its directory may still be empty.

        Files may be in subdirectories such as ``day=...``, but must contain all declared columns themselves.
        """
        self._streamed[table] = schema or SCHEMAS[table]
        self._check_new_files(table)
        reader = self.spark.readStream.schema(self._streamed[table]).options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_UNLIMITED_FILE_AGE,
            recursiveFileLookup=True,
        )
        # The file source requires a plain path to be a directory, but a glob matches files too.
        parent, _, name = self.locate(table).path.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")

    def check_arrivals(self) -> None:
        """Validate new files in the streamed tables. A missing column would otherwise be read as nulls."""
        for table in self._streamed:
            self._check_new_files(table)

    def sizes(self, *tables: str) -> dict[str, int]:
        """Return each table's size in bytes, which stays the same when the table is copied."""
        return {table: self.locate(table).size() for table in tables}

    def fingerprints(self, *tables: str) -> dict[str, int]:
        """Return a fingerprint for each table that changes when a file is added, removed or rewritten.

        The fingerprint is a hash of file paths, sizes and modification times. No file is opened.
        """
        hash_dfs = [
            self._hash_files(table) for table in set(tables) - self._fingerprints.keys()
        ]
        if hash_dfs:
            self._fingerprints.update(union_all(*hash_dfs).collect())
        return {table: self._fingerprints[table] for table in tables}

    def locate(self, table: str) -> Location:
        """Return the location of a table's file or directory."""
        stem = self.spark.conf.get(TABLE_CONF_PREFIX + table, table)
        for name in (f"{stem}.parquet", stem):
            location = self._folder / name
            if location.exists():
                return location
        raise FileNotFoundError(f"Table {stem} is not in {self._folder.path}.")

    def _check_new_files(self, table: str) -> None:
        """Validate files not seen before. Like Spark's file source, this keeps all file paths in memory."""
        all_files = (
            self._files(table, recursiveFileLookup="true").select("path").toArrow()
        )
        new_files = all_files.filter(
            pc.invert(
                pc.is_in(
                    all_files["path"],
                    self._arrived.get(table, pa.array([], pa.string())),
                )
            )
        )
        if new_files.num_rows:
            self._check_files(
                table, self._streamed[table], self.spark.createDataFrame(new_files)
            )
        self._arrived[table] = all_files["path"].combine_chunks()

    def _check_files(
        self, table: str, schema: StructType, files_df: DataFrame, **read_options: str
    ) -> None:
        # Validate a single file directly to avoid a footer scan on the executors.
        first_paths = [row.path for row in files_df.select("path").take(2)]
        for path in (
            sample_file_per_layout(files_df) if len(first_paths) > 1 else first_paths
        ):
            self._check_file(table, schema, path, **read_options)

    def _check_file(
        self, table: str, schema: StructType, path: str, **read_options: str
    ) -> None:
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        try:
            validate_schema(
                table,
                schema,
                self.spark.read.options(**read_options).parquet(escaped_path).schema,
            )
        except SchemaError as exc:
            raise SchemaError(f"{exc} The file is {path}.") from None

    def _hash_files(self, table: str) -> DataFrame:
        digest_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
        return self._files(table).selectExpr(f"'{table}' AS name", digest_expr)

    def _files(self, table: str, **read_options: str) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .options(**read_options)
            .load(self.locate(table).path)
        )
