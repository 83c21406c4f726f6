"""Domain constants for the tracking service's column values and grouping keys."""

from datetime import date

# Session statuses. Matching is exact: any other spelling is treated as an unknown status.
COMPLETED = "COMPLETED"
NO_DATA_FOUND = "NO_DATA_FOUND"
FAILED = "FAILED"
ABORTED = "ABORTED"
IN_PROGRESS = "IN_PROGRESS"
FINISHED_STATUSES = (COMPLETED, NO_DATA_FOUND)
FAILED_STATUSES = (FAILED, ABORTED)
SESSION_STATUSES = (*FINISHED_STATUSES, *FAILED_STATUSES, IN_PROGRESS)

# A scope identifies what a scrape looks up. Each known event source maps to one scope.
SCOPES = ("SSL", "GATE", "PICKUP")
SHIPPING_LINE_SOURCE = "shipping line"
SOURCE_TO_SCOPE = {
    SHIPPING_LINE_SOURCE: "SSL",
    "individual gate": "GATE",
    "bulk gate": "GATE",
    "pickup": "PICKUP",
}

# The status of a schedule that has ended.
TERMINATED = "terminated"

# Default as-of dates, before and after updates are applied.
# Jobs never read the system clock.
DEFAULT_AS_OF = date(2025, 1, 15)
DEFAULT_UPDATE_AS_OF = date(2025, 1, 29)

# Key columns. IDs come first because Spark sorts fastest on a high-cardinality leading column.
ENTITY_KEYS = ("entity_id", "entity_type")
TARGET_KEYS = ("target_id", "target_type")
# A series is the repeated lookup of one entity at one target in one context.
SERIES_KEYS = (*ENTITY_KEYS, *TARGET_KEYS, "context")
# Join keys for matching events and schedules to sessions: container, target ID and scope.
LOOKUP_KEYS = ("transaction_id", "target_id", "scope")
# Schedule IDs are not unique across the two schedule tables, so the kind is part of the key.
SCHEDULE_KEYS = ("schedule_id", "schedule_kind")
