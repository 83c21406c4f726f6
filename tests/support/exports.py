"""Helpers for writing small exports. All rows are synthetic test data."""

import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quayfacts.sources import SCHEMAS

Rows = list[dict]

START_TIME = datetime(2024, 6, 1)
EXPORT_TIMESTAMP = datetime(2025, 1, 15, 0, 20)
MICROSECOND = timedelta(microseconds=1)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of June 2024."""
    return START_TIME + timedelta(minutes=minutes)


def session(
    id: int, minutes: float, status: str | None = "COMPLETED", **overrides
) -> dict:
    """Build a session row, defaulting to a gate scrape of container 1 at terminal 1."""
    defaults = {
        "context": "GATE",
        "terminal_id": 1,
        "transaction_id": 1,
        "_export_timestamp": EXPORT_TIMESTAMP,
    }
    return {
        "id": id,
        "created_at": at_minute(minutes),
        "status": status,
        **defaults,
        **overrides,
    }


def event(id: int, minutes: float, **overrides) -> dict:
    """Build an event row, defaulting to a gate event for container 1 at terminal 1."""
    defaults = {
        "source": "bulk gate",
        "terminal_id": 1,
        "transaction_id": 1,
        "data": "{}",
    }
    return {"id": id, "created_at": at_minute(minutes), **defaults, **overrides}


def schedule(id: int, minutes: float, **overrides) -> dict:
    """Build an active gate schedule row at terminal 1 for container or shipment 1, depending on the target table."""
    defaults = {
        "target_type": "gate",
        "target_id": 1,
        "status": "active",
        "_export_timestamp": EXPORT_TIMESTAMP,
    }
    return {
        "id": id,
        "created_at": at_minute(minutes),
        "transaction_id": 1,
        "shipment_id": 1,
        **defaults,
        **overrides,
    }


def members(shipment_id: int, *transaction_ids: int) -> Rows:
    """Build the bridge table rows for one shipment."""
    return [
        {"shipment_id": shipment_id, "containertransaction_id": transaction_id}
        for transaction_id in transaction_ids
    ]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with the full export schema, filling missing columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    if table_name == "container_events":
        schema = schema.append(pa.field("data", pa.string()))
    return pa.Table.from_pylist(rows, schema)


def append_export_files(
    export_dir: Path, age: timedelta = timedelta(0), **tables: Rows
) -> str:
    """Append one Parquet file to each given table, backdating its modification time by ``age``."""
    for table_name, rows in tables.items():
        table_dir = export_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # A running stream must not see partially written files, and reads files in modification time order.
        temp_path = table_dir / f".part-{part_number}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), temp_path)
        os.utime(temp_path, (time.time() + part_number - age.total_seconds(),) * 2)
        temp_path.rename(table_dir / f"part-{part_number}.parquet")
    return str(export_dir)


def write_exports(export_dir: Path, **tables: Rows) -> str:
    """Write all export tables, leaving unspecified tables empty."""
    return append_export_files(
        export_dir, **{table_name: tables.get(table_name, []) for table_name in SCHEMAS}
    )


class EdgeCaseGenerator:
    """Generates dirty data with low-cardinality keys and timestamps to produce many ties and boundary cases."""

    # Near the one-year cutoff, a daylight saving transition, a month boundary and the export timestamp.
    ANCHORS = (
        datetime(2024, 1, 14, 22),
        datetime(2024, 3, 10, 0),
        datetime(2024, 9, 30, 22),
        datetime(2025, 1, 14, 21),
    )
    FIRST_ID = 2**62

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, Rows]:
        """Generate rows for all exported tables."""
        sessions = [self._session(self.FIRST_ID + i) for i in range(900)]
        transaction_schedules = [self._schedule(i) for i in range(90)]
        shipment_schedules = [self._schedule(i) for i in range(40)]
        shipments = {1: (1, 2, 2, 2, 3), 2: (1, 1), 3: (3, 4), -7: (9,), 8: (4, 5)}
        bridge = [
            row
            for shipment_id, ids in shipments.items()
            for row in members(shipment_id, *ids)
        ]
        return {
            "scraping_sessions": self._with_copies(sessions)
            + [self._pile(sessions)] * 120,
            "shipment_transactions": bridge,
            "container_events": [self._event(i - 5) for i in range(220)],
            "transaction_schedules": transaction_schedules,
            "shipment_schedules": shipment_schedules,
            "session_updates": self._updates(sessions, self._session),
            "transaction_schedule_updates": self._updates(
                transaction_schedules, self._schedule
            ),
            "shipment_schedule_updates": self._updates(
                shipment_schedules, self._schedule
            ),
        }

    def _pick(self, weights: dict):
        return self.random.choices(list(weights), list(weights.values()))[0]

    def _time(self) -> datetime:
        jitter = self._pick({0: 12, 1: 1, -1: 1, 900_000: 1}) * MICROSECOND
        return (
            self.random.choice(self.ANCHORS)
            + timedelta(minutes=15 * self.random.randrange(17))
            + jitter
        )

    def _time_or_none(self) -> datetime | None:
        return self._time() if self.random.random() < 0.7 else None

    def _container(self) -> int:
        return self._pick({1: 10, 2: 3, 3: 2, 4: 1, 6: 1})

    def _session(self, id: int) -> dict:
        terminal_id = self._pick({1: 12, 2: 4, None: 3})
        failure_weight = 60 if terminal_id == 2 else 3
        status_weights = {
            "COMPLETED": 6,
            "NO_DATA_FOUND": 6,
            "FAILED": failure_weight,
            "ABORTED": 2,
            "IN_PROGRESS": 2,
        }
        return {
            "id": id,
            "created_at": self._time()
            + timedelta(minutes=self._pick({0: 3, 4: 1, 7: 1})),
            "context": self._pick(
                {
                    "GATE": 24,
                    "SSL": 6,
                    "PICKUP": 3,
                    "gate": 2,
                    " GATE": 1,
                    "": 1,
                    None: 1,
                }
            ),
            "status": self._pick(
                {**status_weights, "completed": 0.5, "FAILED ": 0.5, None: 1}
            ),
            "terminal_id": terminal_id,
            "shipping_line_id": self._pick({1: 3, 2: 1, None: 2}),
            "transaction_id": self._container() if self.random.random() < 0.7 else None,
            "shipment_id": self._pick({1: 4, 2: 2, 3: 1, 4: 1, None: 3}),
            "_export_timestamp": EXPORT_TIMESTAMP
            - timedelta(minutes=self._pick({0: 1, 20: 1})),
        }

    def _event(self, id: int) -> dict:
        source_weights = {
            "bulk gate": 6,
            "individual gate": 6,
            "shipping line": 4,
            "pickup": 3,
        }
        return {
            "id": id,
            "created_at": self._time(),
            "transaction_id": (
                self._container() if self.random.random() < 0.95 else None
            ),
            "source": self._pick({**source_weights, "Pickup": 1, "manual": 1, None: 1}),
            "shipping_line_id": self._pick({1: 6, 2: 2, None: 1}),
            "terminal_id": self._pick({1: 8, 2: 3, 3: 1, None: 1}),
            "data": self._pick({'{"note": "größe"}': 1, '{"cut": ': 1, None: 1}),
        }

    def _schedule(self, id: int) -> dict:
        return {
            "id": id,
            "created_at": self._time(),
            "target_id": self._pick({1: 10, 2: 2, 3: 1, None: 1}),
            "target_type": self._pick(
                {"gate": 14, "GATE": 2, "Ssl": 3, "pickup": 2, "gate ": 1, None: 1}
            ),
            "search_type": self._pick({"container": 2, "booking": 1, None: 1}),
            "status": self._pick(
                {"active": 5, "paused": 1, "terminated": 4, "Terminated": 1, None: 2}
            ),
            "transaction_id": self._container(),
            "shipment_id": self._pick({1: 4, 2: 2, 3: 1, 4: 1, 5: 1}),
            "terminated_at": self._time_or_none(),
            "termination_code": self._pick({"PICKED_UP": 1, "EXPIRED": 1, None: 2}),
            "context": self._pick({"auto": 1, None: 3}),
            "_export_timestamp": EXPORT_TIMESTAMP
            - timedelta(minutes=self._pick({0: 1, 20: 1})),
            "next_refresh_at": self._time_or_none(),
            "last_refresh_at": self._time_or_none(),
        }

    def _updates(self, snapshot: Rows, make_row) -> Rows:
        """Generate updates, including stale versions, timestamp ties with the snapshot, no-ops and inserts."""
        updated_rows = self.random.sample(snapshot, len(snapshot) // 5)
        inserted_rows = [
            make_row(snapshot[-1]["id"] + i) for i in range(1, len(snapshot) // 10)
        ]
        versions = [
            (row, day_offset)
            for row in updated_rows + inserted_rows
            for day_offset in self.random.sample(
                range(-2, 4), self.random.randint(1, 3)
            )
        ]
        versions += [(updated_rows[0], day_offset) for day_offset in range(4, 40)]
        updates = []
        for row, day_offset in versions:
            new_values = make_row(row["id"])
            columns = self.random.sample(
                sorted(new_values), self._pick({0: 2, 2: 2, 5: 1})
            )
            exported_at = row["_export_timestamp"] + timedelta(days=day_offset)
            updates.append(
                row
                | {name: new_values[name] for name in columns}
                | {"_export_timestamp": exported_at}
            )
        return self._with_copies(updates)

    def _with_copies(self, rows: Rows) -> Rows:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    @staticmethod
    def _pile(sessions: Rows) -> dict:
        """Return a session with the most frequent lookup key, to be duplicated many times."""
        criteria = {
            "transaction_id": 1,
            "terminal_id": 1,
            "context": "GATE",
            "status": "COMPLETED",
        }
        return next(row for row in sessions if criteria.items() <= row.items())
