"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quayfacts.definitions import build_query
from quayfacts.sources import SCHEMAS


def query_duckdb(source_dir: str, sql: str) -> pa.Table:
    """Run SQL against the exported tables in ``source_dir`` using an in-memory DuckDB database."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def get_reference_rows(source_dir: str, name: str) -> list[dict]:
    """Run the reference query ``name`` and return its rows."""
    return query_duckdb(source_dir, build_query(name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, without applying time zone conversion to timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_matches_reference(df: DataFrame, source_dir: str, name: str) -> None:
    """Assert that columns, types and rows match the reference query ``name``, ignoring row order."""
    actual = df.toArrow()
    expected = query_duckdb(source_dir, build_query(name))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, got, wanted)
        ), f"{name}: got\n{got}\ninstead of\n{wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{name}: {actual.num_rows} != {expected.num_rows} rows"


def list_data_files(directory: Path) -> set[Path]:
    """Return the relative paths of Parquet files under a directory. Spark generates new names on every write."""
    return {file.relative_to(directory) for file in directory.rglob("part-*.parquet")}


@contextmanager
def corrupt_parquet_data(*folders: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under ``folders`` so that reading any row fails. Footers stay intact."""
    originals = {
        folder / name: (folder / name).read_bytes()
        for folder in folders
        for name in list_data_files(folder)
    }
    assert originals
    for file, content in originals.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        # Deliberately corrupt the data, and delete the checksum file, which would make footer reads fail too.
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - 4 - footer_size)
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    try:
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
