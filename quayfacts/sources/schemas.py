"""Schemas that jobs use to read the exported tables.

Undeclared columns are never read, which is how the large event payload column ``data`` is pruned.
"""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_TYPE = LongType()
STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an exported table does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SESSIONS_SCHEMA = _build_schema(
    id=ID_TYPE,
    created_at=TIMESTAMP_TYPE,
    context=STRING_TYPE,
    status=STRING_TYPE,
    terminal_id=ID_TYPE,
    shipping_line_id=ID_TYPE,
    transaction_id=ID_TYPE,
    shipment_id=ID_TYPE,
    _export_timestamp=TIMESTAMP_TYPE,
)
BRIDGE_SCHEMA = _build_schema(shipment_id=ID_TYPE, containertransaction_id=ID_TYPE)
EVENTS_SCHEMA = _build_schema(
    id=ID_TYPE,
    created_at=TIMESTAMP_TYPE,
    transaction_id=ID_TYPE,
    source=STRING_TYPE,
    shipping_line_id=ID_TYPE,
    terminal_id=ID_TYPE,
)
PAYLOAD_COLUMN = "data"
EVENTS_WITH_PAYLOAD_SCHEMA = StructType(
    [*EVENTS_SCHEMA, StructField(PAYLOAD_COLUMN, STRING_TYPE)]
)
TRANSACTION_SCHEDULES_SCHEMA = _build_schema(
    id=ID_TYPE,
    created_at=TIMESTAMP_TYPE,
    target_id=ID_TYPE,
    target_type=STRING_TYPE,
    search_type=STRING_TYPE,
    status=STRING_TYPE,
    transaction_id=ID_TYPE,
    terminated_at=TIMESTAMP_TYPE,
    termination_code=STRING_TYPE,
    context=STRING_TYPE,
    _export_timestamp=TIMESTAMP_TYPE,
    next_refresh_at=TIMESTAMP_TYPE,
    last_refresh_at=TIMESTAMP_TYPE,
)
SHIPMENT_SCHEDULES_SCHEMA = _build_schema(
    id=ID_TYPE,
    created_at=TIMESTAMP_TYPE,
    target_id=ID_TYPE,
    target_type=STRING_TYPE,
    search_type=STRING_TYPE,
    status=STRING_TYPE,
    shipment_id=ID_TYPE,
    terminated_at=TIMESTAMP_TYPE,
    termination_code=STRING_TYPE,
    _export_timestamp=TIMESTAMP_TYPE,
    next_refresh_at=TIMESTAMP_TYPE,
    last_refresh_at=TIMESTAMP_TYPE,
)

SCHEMAS = {
    "scraping_sessions": SESSIONS_SCHEMA,
    "shipment_transactions": BRIDGE_SCHEMA,
    "container_events": EVENTS_SCHEMA,
    "transaction_schedules": TRANSACTION_SCHEDULES_SCHEMA,
    "shipment_schedules": SHIPMENT_SCHEDULES_SCHEMA,
    "session_updates": SESSIONS_SCHEMA,
    "transaction_schedule_updates": TRANSACTION_SCHEDULES_SCHEMA,
    "shipment_schedule_updates": SHIPMENT_SCHEDULES_SCHEMA,
}
SNAPSHOT_TABLES = tuple(table for table in SCHEMAS if not table.endswith("_updates"))

# Mutually exclusive columns. One substitutes for the other, so their types must match.
EXCLUSIVE_COLUMN_PAIRS = (
    ("terminal_id", "shipping_line_id"),
    ("transaction_id", "shipment_id"),
)


def validate_schema(
    table: str, expected_schema: StructType, actual_schema: StructType
) -> None:
    """Raise a ``SchemaError`` listing any missing columns or type mismatches in ``table``."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    for first_col, second_col in EXCLUSIVE_COLUMN_PAIRS:
        has_both_cols = {first_col, second_col} <= actual_types.keys() & set(
            expected_schema.names
        )
        if has_both_cols and actual_types[first_col] != actual_types[second_col]:
            errors.append(
                f"the either/or ids {first_col} and {second_col} differ in type"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}.")
