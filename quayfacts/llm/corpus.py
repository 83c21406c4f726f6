"""Shared helpers for corpus operators: document keys, word tokenization and scratch storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayfacts.scratch import scratch_scope
from quayfacts.sources import Exports

# Composite key that identifies and orders documents. "mark" is a text hash that distinguishes documents with
# duplicate or null ids. It is negative unless "id" is the sentinel for a null doc_id.
KEY = ("id", "mark")
KEY_SCHEMA = "id long, mark long"
_MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read all columns of the Parquet table ``<table>.parquet`` or ``<table>`` in ``source_dir``."""
    return spark.read.parquet(Exports(spark, source_dir).locate(table).path)


def key_columns() -> list[Column]:
    """Return the expressions that compute ``KEY`` for a document table."""
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1)
    signed_hash = F.when(F.isnull("doc_id"), text_hash).otherwise(
        F.bitwise_not(text_hash)
    )
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        signed_hash.alias("mark"),
    ]


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a ``KEY`` struct."""
    return F.when(key["mark"] < 0, key["id"])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def with_derived_columns(
    docs: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns returned by ``derive``, evaluating the expensive ``value`` only once per row."""
    temp_col = _unused_column_name(docs)
    return (
        docs.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Left join ``results`` and add the columns that ``derive`` builds from each matched row (null if unmatched).

    ``results`` must have at most one row per ``KEY``. Its columns are nested in a struct to avoid name collisions.
    """
    joined, (result_col, *key_cols) = _join_on_doc_key(docs, results, "left")
    return joined.withColumns(derive(F.col(result_col))).drop(result_col, *key_cols)


def exclude_docs(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``KEY`` is not in ``excluded_keys``."""
    joined, temp_cols = _join_on_doc_key(docs, excluded_keys.select(*KEY), "left_anti")
    return joined.drop(*temp_cols)


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, unchanged, for each ``KEY`` in ``selected_keys``."""
    joined, (row_num_col, *key_cols) = _join_on_doc_key(
        docs, selected_keys.select(*KEY), "left_semi"
    )
    ranked = joined.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
    )
    return ranked.where(F.col(row_num_col) == 1).drop(row_num_col, *key_cols)


@contextmanager
def shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_scope`` in which Spark also deletes each step's shuffle files once it is materialized.

    Spark would otherwise keep them until the next garbage collection, so disk usage would accumulate across steps.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with scratch_scope():
            yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _join_on_doc_key(
    docs: DataFrame, right: DataFrame, how: str
) -> tuple[DataFrame, list[str]]:
    """Join on ``KEY``, returning the result and the temporary column names for the ``right`` struct and join keys.

    The key is computed before the join, so the text is shuffled only if it is needed downstream.
    """
    temp_col = _unused_column_name(docs)
    keys = {temp_col + field: column for field, column in zip(KEY, key_columns())}
    condition = [F.col(temp_col + field) == F.col(temp_col)[field] for field in KEY]
    return docs.withColumns(keys).join(
        right.select(F.struct("*").alias(temp_col)), condition, how
    ), [temp_col, *keys]


def _unused_column_name(docs: DataFrame) -> str:
    return "_found".ljust(1 + max(map(len, docs.columns)), "_")
