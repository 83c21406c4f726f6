"""Archival of old sessions that leaves the facts still in use unchanged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.facts.events import is_recent
from quayfacts.facts.retention import find_sessions_to_retain
from quayfacts.operators.joins import null_safe_semi_join, null_safe_anti_join
from quayfacts.operators.unions import union_all
from quayfacts.scratch import resolve_output_location
from quayfacts.sinks import write_table
from quayfacts.snapshot import Snapshot
from quayfacts.vocabulary import DEFAULT_AS_OF


def session_archive(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Archive sessions older than a year, except those that recent facts still depend on.

    Writes the exported rows, including duplicates and all columns, to the ``archived`` and ``retained``
    directories. ``reasons`` records why each old session is retained. The exports are not modified.
    Returns one row per session with its placement.
    """
    snapshot = Snapshot(spark, source_dir)
    sessions = snapshot.read_as(
        "scraping_sessions", snapshot.full_schema("scraping_sessions")
    )
    sessions_to_retain = find_sessions_to_retain(
        snapshot.history, snapshot.events, snapshot.unified, as_of
    )
    output = resolve_output_location(spark, output_dir)
    sessions_to_retain = write_table(sessions_to_retain, output / "reasons")
    recent = sessions.where(is_recent(as_of))
    old = sessions.where(~is_recent(as_of))
    archived = write_table(
        null_safe_anti_join(old, sessions_to_retain, ["id"]), output / "archived"
    )
    retained = write_table(
        recent.unionByName(null_safe_semi_join(old, sessions_to_retain, ["id"])),
        output / "retained",
    )
    by_placement = {"archived": archived, "recent": retained.where(is_recent(as_of))}
    labelled_dfs = (
        df.select("id", "created_at", F.lit(name).alias("placement"))
        for name, df in by_placement.items()
    )
    return (
        union_all(*labelled_dfs)
        .distinct()
        .unionByName(sessions_to_retain)
        .withColumnRenamed("id", "session_id")
    )
