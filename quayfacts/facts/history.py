"""Change detection for sessions and SCD Type 2 history for schedules across exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.measures import count_before, first_after, last_before
from quayfacts.operators.timeline import Timeline
from quayfacts.operators.versions import get_latest_versions
from quayfacts.vocabulary import SCHEDULE_KEYS

TRACKED_COLUMNS = (
    "status",
    "terminated_at",
    "termination_code",
    "next_refresh_at",
    "last_refresh_at",
)


def content_struct(df: DataFrame) -> Column:
    """Return a struct of all columns except ``_export_timestamp``, which change detection ignores."""
    return F.struct(*(name for name in df.columns if name != "_export_timestamp"))


def with_merge_action(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Mark current sessions as inserted, updated or unchanged against a snapshot with one row per id."""
    content = content_struct(current)
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(content == F.col("before"), "unchanged")
        .otherwise("updated")
    )
    joined = current.join(snapshot.select("id", content.alias("before")), "id", "left")
    return joined.select(*current.columns, action.alias("merge_action"))


def build_initial_versions(snapshot: DataFrame) -> DataFrame:
    """Build the initial history from a single export of unioned schedules: one open version each."""
    return _as_history(snapshot, "1", "CAST(NULL AS TIMESTAMP_NTZ)")


def build_version_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one version row for a schedule's first export and for each export that changes a tracked column.

    This needs all exports rather than the existing versions: an export that changed nothing on arrival
    starts a new version if an older export with different values arrives late.
    """
    export_keys = (*SCHEDULE_KEYS, "_export_timestamp")
    exports = get_latest_versions(snapshot, updates, export_keys).select(
        *export_keys, "created_at", *TRACKED_COLUMNS
    )
    state = F.struct(*TRACKED_COLUMNS)
    is_new_version = ~state.eqNullSafe(F.col("previous_state"))
    timeline = (
        Timeline.of(exports, SCHEDULE_KEYS, ["_export_timestamp"])
        .scan(previous_state=last_before(state))
        .scan(
            earlier_versions=count_before(is_new_version),
            next_version_at=first_after("_export_timestamp").among(is_new_version),
        )
    )
    return _as_history(
        timeline.rows.where(is_new_version), "earlier_versions + 1", "next_version_at"
    )


def _as_history(exports: DataFrame, version_number: str, valid_to: str) -> DataFrame:
    return exports.selectExpr(
        "schedule_kind",
        "schedule_id",
        f"int({version_number}) AS version_number",
        *TRACKED_COLUMNS,
        "_export_timestamp AS valid_from",
        f"{valid_to} AS valid_to",
        "created_at",
    )
