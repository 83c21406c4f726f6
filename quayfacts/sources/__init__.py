"""Batch and streaming readers for the exported tables, using declared schemas."""

from quayfacts.sources.exports import Exports
from quayfacts.sources.schemas import SCHEMAS, SNAPSHOT_TABLES, SchemaError

__all__ = ["SCHEMAS", "SNAPSHOT_TABLES", "Exports", "SchemaError"]
