"""Restartable jobs that build, update and audit all fact tables together."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.files import Location
from quayfacts.functions import sums_of
from quayfacts.operators.copies import replicate_rows, diff_row_counts
from quayfacts.operators.unions import union_all
from quayfacts.reports import reconciliation
from quayfacts.scratch import materialize, resolve_output_location, scratch_scope
from quayfacts.settings import FACTS_DIR_CONF_KEY
from quayfacts.sinks import (
    FACT_SOURCES,
    FINISHED_NOTE,
    Editions,
    FactStore,
    write_table,
)
from quayfacts.snapshot import (
    EVENT_FACT_TABLES,
    DeduplicatedSnapshot,
    Snapshot,
    UpdatedSnapshot,
)
from quayfacts.sources import SCHEMAS, SNAPSHOT_TABLES
from quayfacts.vocabulary import DEFAULT_AS_OF, DEFAULT_UPDATE_AS_OF

log = logging.getLogger(__name__)

# Per fact table, the SQL predicate that selects rows with a matching record.
LINKED_ROW_PREDICATES = {
    "session_stats": "successful_scraping_session_count > 0",
    "resolved_sessions": "transaction_id IS NOT NULL",
    "event_timeliness": "origin_session_id IS NOT NULL",
    "events_facts": "origin_session_id IS NOT NULL",
    "search_engine_facts": "total_session_count > 0",
}


def fact_tables_rebuild(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    tables: Sequence[str] = tuple(FACT_SOURCES),
    all_event_columns: bool = False,
) -> DataFrame:
    """Build each fact table in its own directory and return the row counts.

    Tables already completed from the same source files are skipped. Once ``resolved_sessions`` is
    written, downstream tables read it instead of expanding the shipments again. ``all_event_columns``
    also keeps event columns outside the declared schema, except the payload.
    """
    if not tables or not set(tables) <= FACT_SOURCES.keys():
        raise ValueError(
            f"tables must be some of {list(FACT_SOURCES)}, not {list(tables)}."
        )
    output = resolve_output_location(spark, output_dir)
    with scratch_scope():
        facts = _refresh_fact_tables(
            Snapshot(spark, source_dir, output.path),
            output,
            as_of,
            tables,
            all_event_columns,
        )
    return union_all(*(_summarize_fact_table(name, df) for name, df in facts.items()))


def fact_tables_update(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    snapshot_as_of: date = DEFAULT_AS_OF,
    as_of: date = DEFAULT_UPDATE_AS_OF,
) -> DataFrame:
    """Apply the exports that follow the snapshot to all fact tables, and publish the tables together.

    The old and new states are stored as separate versions, with deduplicated sessions and every event
    column except the payload. The new version's ``changes`` directory holds the rows ``added`` to and
    ``removed`` from each table since the snapshot, for consumers that maintain replicas. Returns the old,
    new, added and removed row counts per table.
    """
    exports = Snapshot(spark, source_dir)
    versions = Editions(resolve_output_location(spark, output_dir))
    old_sources = {
        **exports.fingerprints(*SNAPSHOT_TABLES),
        "as_of": str(snapshot_as_of),
    }
    new_sources = {
        **exports.fingerprints(*SCHEMAS),
        "as_of": str(as_of),
        "compared_with": old_sources,
    }
    old_location, new_location = map(versions.built_from, (old_sources, new_sources))
    exports.check(*SCHEMAS)

    with scratch_scope():
        snapshot = DeduplicatedSnapshot(spark, source_dir, old_location.path)
        old_facts = _refresh_fact_tables(
            snapshot, old_location, snapshot_as_of, FACT_SOURCES, True
        )
    if versions.published() is None:
        versions.publish(old_location)
    counts = []
    with scratch_scope():
        updated_snapshot = UpdatedSnapshot(
            spark, source_dir, new_location.path, old_facts, snapshot_as_of
        )
        new_facts = _refresh_fact_tables(
            updated_snapshot, new_location, as_of, FACT_SOURCES, True
        )
        for name in FACT_SOURCES:
            filter_candidates = partial(updated_snapshot.may_differ, name, as_of)
            changes = _materialize_changes(
                old_facts[name],
                new_facts[name],
                filter_candidates,
                new_location / "changes" / name,
            )
            for label, df in {
                "old": old_facts[name],
                "new": new_facts[name],
                **changes,
            }.items():
                counts.append(
                    df.selectExpr(
                        f"'{name}' AS fact_table", f"count(*) AS {label}_row_count"
                    )
                )
    versions.publish(new_location)
    report = union_all(*counts)
    return report.groupBy("fact_table").agg(*sums_of(*report.columns[1:]))


def fact_tables_audit(
    spark: SparkSession,
    source_dir: str,
    facts_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the stored fact tables against the exports before exposing them to consumers.

    ``facts_dir`` is the output of ``fact_tables_rebuild`` and is never modified. A table that is missing,
    incomplete, or built from different files or for a different ``as_of`` is reported as not current. If
    no directory is passed or set in the Spark config, the tables are built in a scratch directory and
    audited there. With ``strict``, any mismatch fails the job instead of only being reported.
    """
    facts_dir = facts_dir or spark.conf.get(FACTS_DIR_CONF_KEY, None)
    location = resolve_output_location(spark, facts_dir)
    if not facts_dir:
        fact_tables_rebuild(spark, source_dir, location.path, as_of)
    exports = Snapshot(spark, source_dir, reuse_facts=False)
    with scratch_scope():
        results = materialize(
            _reconcile_fact_tables(exports, FactStore(location, exports), as_of),
            lasting=True,
        )
    if strict and (mismatches := results.where("NOT agrees").collect()):
        raise ValueError(f"The tables in {location.path} do not add up: {mismatches}")
    return results


def _refresh_fact_tables(
    snapshot: Snapshot,
    output: Location,
    as_of: date,
    tables: Sequence[str],
    all_event_columns: bool,
) -> dict[str, DataFrame]:
    sources = sorted({source for name in tables for source in FACT_SOURCES[name]})
    # Fingerprint the sources before listing their files, so a file arriving in between marks the tables stale.
    snapshot.fingerprints(*sources)
    snapshot.check(*sources)
    if "container_events" in sources:
        snapshot.event_columns(all_event_columns)
    if set(EVENT_FACT_TABLES) <= set(tables):
        snapshot.match_events_once()
        if "search_engine_facts" in tables:
            snapshot.sample_once()
    store = FactStore(output, snapshot)
    table_names = [name for name in FACT_SOURCES if name in tables]
    for name in table_names:
        parameters = _get_as_of_params(name, as_of)
        if "container_events" in FACT_SOURCES[name]:
            parameters["all_event_columns"] = all_event_columns
        if store.is_current(name, **parameters):
            log.info("Keeping %s, which is finished and up to date", name)
        else:
            log.info("Building %s", name)
            store.write(
                name, snapshot.derive(name, as_of, all_event_columns), **parameters
            )
    return {name: store.read(name) for name in table_names}


def _get_as_of_params(name: str, as_of: date) -> dict:
    return {"as_of": as_of.isoformat()} if name == "events_facts" else {}


def _materialize_changes(
    old: DataFrame,
    new: DataFrame,
    filter_candidates: Callable[[DataFrame], DataFrame],
    output: Location,
) -> dict[str, DataFrame]:
    signs = {"added": 1, "removed": -1}
    if not (output / FINISHED_NOTE).exists():
        diff = diff_row_counts(filter_candidates(new), filter_candidates(old))
        with scratch_scope():
            materialized_diff = materialize(diff)
            for change_type, sign in signs.items():
                write_table(
                    replicate_rows(materialized_diff, sign * F.col("surplus")).select(
                        "row.*"
                    ),
                    output / change_type,
                )
        (output / FINISHED_NOTE).write_note({})
    return {
        change_type: output.spark.read.schema(new.schema).parquet(
            (output / change_type).path
        )
        for change_type in signs
    }


def _reconcile_fact_tables(
    exports: Snapshot, store: FactStore, as_of: date
) -> DataFrame:
    exports.sample_once()
    exports.resolve_once()
    exports.match_events_once()
    one_row = exports.spark.range(1, numPartitions=1)
    expected_totals = union_all(
        reconciliation.aggregate_totals(
            one_row,
            **dict.fromkeys(FACT_SOURCES, {"is_current": "1L", "same_content": "1L"}),
        ),
        reconciliation.compute_session_totals(exports.sessions, exports.bridge),
        reconciliation.compute_event_totals(exports.events, exports.resolved, as_of),
        reconciliation.compute_schedule_totals(
            exports.unified, exports.resolved, exports.sessions, exports.bridge
        ),
    )
    is_current_exprs = {
        name: {
            "is_current": f"{store.is_current(name, **_get_as_of_params(name, as_of)):d}L"
        }
        for name in FACT_SOURCES
    }
    actual_totals = [
        reconciliation.compute_stored_totals(name, stored, exports.derive(name, as_of))
        for name in FACT_SOURCES
        if (stored := store.read(name)) is not None
    ]
    return reconciliation.compare_totals(
        expected_totals,
        union_all(
            reconciliation.aggregate_totals(one_row, **is_current_exprs), *actual_totals
        ),
    )


def _summarize_fact_table(name: str, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        f"'{name}' AS fact_table",
        "count(*) AS row_count",
        f"count_if({LINKED_ROW_PREDICATES[name]}) AS linked_row_count",
    )
