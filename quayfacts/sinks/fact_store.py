"""Fact table storage with completion and freshness tracking."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayfacts.files import Location
from quayfacts.sinks.parquet import FINISHED_NOTE, write_table
from quayfacts.sources import Exports

_RESOLVED_SESSION_TABLES = ("scraping_sessions", "shipment_transactions")

# Source tables for each fact table. Fact tables are listed in build order.
FACT_SOURCES = {
    "session_stats": ("scraping_sessions",),
    "resolved_sessions": _RESOLVED_SESSION_TABLES,
    "event_timeliness": (*_RESOLVED_SESSION_TABLES, "container_events"),
    "events_facts": (*_RESOLVED_SESSION_TABLES, "container_events"),
    "search_engine_facts": (
        *_RESOLVED_SESSION_TABLES,
        "transaction_schedules",
        "shipment_schedules",
    ),
}


class FactStore:
    """Stores each fact table as a Parquet directory, with a marker recording its source files and parameters."""

    def __init__(self, base_dir: Location, exports: Exports):
        self._folder = base_dir
        self._exports = exports

    def is_current(self, table_name: str, **parameters: str | bool) -> bool:
        """Return whether a table was fully built from the current exports and matches the given parameters."""
        metadata = self._note(table_name).read_note()
        provenance = metadata and metadata["built_from"]
        return bool(provenance) and provenance == self._provenance(
            table_name, provenance["parameters"] | parameters
        )

    def read(self, table_name: str) -> DataFrame | None:
        """Read a stored table, even if stale. Return None if it has no completion marker."""
        metadata = self._note(table_name).read_note()
        table_dir = self._folder / table_name
        return metadata and table_dir.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(table_dir.path)

    def write(self, table_name: str, rows: DataFrame, **parameters: str | bool) -> None:
        """Overwrite a table and write its completion marker."""
        provenance = self._provenance(table_name, parameters)
        written_df = write_table(rows, self._folder / table_name)
        self._note(table_name).write_note(
            {"built_from": provenance, "schema": written_df.schema.jsonValue()}
        )

    def _note(self, table_name: str) -> Location:
        return self._folder / table_name / FINISHED_NOTE

    def _provenance(self, table_name: str, parameters: dict) -> dict:
        return {
            "exports": self._exports.fingerprints(*FACT_SOURCES[table_name]),
            "parameters": parameters,
        }
