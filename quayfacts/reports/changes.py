"""Reports on how the daily exports change existing sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.history import content_struct
from quayfacts.functions import day_of, seconds_between
from quayfacts.operators.distribution import describe_values
from quayfacts.operators.joins import null_safe_semi_join
from quayfacts.operators.measures import first_after, last_before
from quayfacts.operators.timeline import Timeline
from quayfacts.scratch import materialize

EFFECTS = ("inserted", "corrected", "unchanged", "outdated")


def classify_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each distinct session update by its ``effect`` on the previously exported version.

    An update older than the snapshot row is outdated, regardless of its content.
    """
    existing = materialize(null_safe_semi_join(snapshot, updates, ["id"]).distinct())
    versions = existing.withColumn("is_update", F.lit(False)).unionByName(
        updates.withColumn("is_update", F.lit(True))
    )
    timeline = Timeline.of(versions, ["id"], ("_export_timestamp", "is_update"))
    timeline = timeline.scan(
        before=last_before(content_struct(updates)),
        snapshot_at=first_after("_export_timestamp").among(~F.col("is_update")),
    )
    effect = (
        F.when(F.isnotnull("snapshot_at"), "outdated")
        .when(F.isnull("before"), "inserted")
        .when(content_struct(updates) == F.col("before"), "unchanged")
        .otherwise("corrected")
    )
    return timeline.rows.where("is_update").select(
        *updates.columns, effect.alias("effect")
    )


def summarize_daily_changes(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize update counts by effect and the age of inserted and corrected sessions, per export day.

    The ages show how far back a merge modifies data, and therefore how long monthly metrics may change.
    """
    is_change = F.col("effect").isin("inserted", "corrected")
    classified = classify_updates(snapshot, updates).select(
        day_of("_export_timestamp").alias("export_day"),
        "effect",
        F.when(is_change, seconds_between("created_at", "_export_timestamp")).alias(
            "age_seconds"
        ),
    )
    counts = {
        f"{effect}_count": F.count_if(F.col("effect") == effect) for effect in EFFECTS
    }
    return describe_values(
        classified, ["export_day"], "age_seconds", (50, 99), **counts
    ).select(
        "export_day", *counts, "age_seconds_p50", "age_seconds_p99", "age_seconds_max"
    )
