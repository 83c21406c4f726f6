"""Snapshots of an export directory, with the derived tables that most jobs share."""

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quayfacts.facts import events, schedule_activity, schedules, sessions
from quayfacts.facts.bridge import expand_shipments, cap_bridge_duplicates
from quayfacts.files import Location
from quayfacts.operators.copies import drop_sparse_duplicates
from quayfacts.operators.hot_keys import Rows, Sampled, sample_rows
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.operators.versions import UpsertResult, upsert_versions
from quayfacts.scratch import materialize
from quayfacts.settings import FACTS_DIR_CONF_KEY
from quayfacts.sinks import FACT_SOURCES, FactStore
from quayfacts.sources import Exports
from quayfacts.sources.schemas import EVENTS_SCHEMA, PAYLOAD_COLUMN
from quayfacts.vocabulary import DEFAULT_AS_OF, SCHEDULE_KEYS

EVENT_FACT_TABLES = ("event_timeliness", "events_facts")


class Snapshot(Exports):
    """Named access to the exported tables. Each is loaded and validated lazily, on first use.

    Unless ``reuse_facts`` is False, a derived table that is stored and up to date is read from
    ``facts_dir``, which defaults to the Spark config value for ``FACTS_DIR_CONF_KEY``.
    """

    sessions_may_repeat = True

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        facts_dir: str | None = None,
        reuse_facts: bool = True,
    ):
        super().__init__(spark, source_dir)
        facts_dir = facts_dir or spark.conf.get(FACTS_DIR_CONF_KEY, None)
        self._store = (
            FactStore(Location(spark, facts_dir), self)
            if facts_dir and reuse_facts
            else None
        )
        self._event_facts: dict[date, dict[str, DataFrame]] | None = None
        self._shares_sample = False

    @property
    def sessions(self) -> DataFrame:
        """The scraping sessions."""
        return self.read("scraping_sessions")

    @property
    def bridge(self) -> DataFrame:
        """The shipment-to-transaction bridge table, as exported."""
        return self.read("shipment_transactions")

    @cached_property
    def members(self) -> DataFrame:
        """The bridge table with duplicates capped, for logic that does not depend on duplicate counts."""
        return cap_bridge_duplicates(self.bridge)

    @property
    def events(self) -> DataFrame:
        """The container events, without their payload."""
        return self.read("container_events")

    def event_columns(self, all_event_columns: bool) -> DataFrame:
        """Return ``events``, optionally with all other exported columns except the payload."""
        return self._events_with_all_columns if all_event_columns else self.events

    @cached_property
    def schedules(self) -> DataFrame:
        """The union of the transaction and shipment schedules."""
        return schedules.union_schedules(
            self.read("transaction_schedules"), self.read("shipment_schedules")
        )

    @cached_property
    def session_updates(self) -> DataFrame:
        """The incremental session exports."""
        return self.read("session_updates")

    @cached_property
    def schedule_updates(self) -> DataFrame:
        """The union of the incremental exports of both schedule tables."""
        return schedules.union_schedules(
            *map(
                self.read, ("transaction_schedule_updates", "shipment_schedule_updates")
            )
        )

    @cached_property
    def resolved(self) -> DataFrame:
        """The sessions at transaction level, for logic that does not depend on duplicate counts."""
        return self._stored_or(
            "resolved_sessions",
            lambda: sessions.resolve_sessions(self.sessions, self.bridge, piles=False),
        )

    @cached_property
    def history(self) -> Rows:
        """``resolved`` as timeline input, prepared so that hot key detection need not expand all sessions again."""
        if self._stored("resolved_sessions") is not None:
            return self._as_history(self.resolved)
        return Sampled(
            self.resolved, sessions.resolve_sample(self.sessions, self.bridge)
        )

    def resolve_once(self) -> None:
        """Materialize ``resolved``, unless it is already stored, for jobs that read it several times."""
        if self._stored("resolved_sessions") is None:
            self.resolved = materialize(self.resolved)
            self.history = self._as_history(self.resolved)

    def sample_once(self) -> None:
        """Sample a stored ``resolved`` for hot keys only once, for jobs that use it in several timelines."""
        self._shares_sample = True

    def match_events_once(self) -> None:
        """Share one sort of the sessions between the two event fact tables, for jobs that derive both."""
        self._event_facts = {}

    @property
    def resolved_with_repeats(self) -> DataFrame:
        """The sessions at transaction level, with one row for every bridge row."""
        return sessions.resolve_sessions(self.sessions, self.bridge)

    @cached_property
    def unified(self) -> DataFrame:
        """The schedules at transaction level, for logic that does not depend on duplicate counts."""
        return schedules.expand_schedules(self.schedules, self.bridge, piles=False)

    @property
    def unified_with_repeats(self) -> DataFrame:
        """The schedules at transaction level, with one row for every bridge row."""
        return schedules.expand_schedules(self.schedules, self.bridge)

    @cached_property
    def timeliness(self) -> DataFrame:
        """The events with their origin and previous run."""
        return self._stored_or(
            "event_timeliness", lambda: self.derive("event_timeliness")
        ).select(*EVENTS_SCHEMA.names, *events.BOUNDARY_COLUMNS)

    @cached_property
    def schedule_facts(self) -> DataFrame:
        """The schedule fact table."""
        return self._stored_or(
            "search_engine_facts", lambda: self.derive("search_engine_facts")
        )

    def derive(
        self, table: str, as_of: date = DEFAULT_AS_OF, all_event_columns: bool = False
    ) -> DataFrame:
        """Compute one of the five fact tables, even if it is already stored."""
        self.check(*FACT_SOURCES[table])
        if table == "session_stats":
            return sessions.summarize_sessions(self.sessions, self.sessions_may_repeat)
        if table == "resolved_sessions":
            return self.resolved_with_repeats
        return self._from_history(table, as_of, all_event_columns)

    def _from_history(
        self,
        table: str,
        as_of: date,
        all_event_columns: bool,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Build an event or schedule fact table for the containers selected by ``filter_fn``."""
        history = self.history.transform(filter_fn)
        if table == "search_engine_facts":
            return schedule_activity.schedule_facts(filter_fn(self.unified), history)
        if self._event_facts is not None:
            if as_of not in self._event_facts:
                fact_dfs = events.build_event_fact_tables(
                    filter_fn(self.events), history, as_of
                )
                self._event_facts[as_of] = dict(zip(EVENT_FACT_TABLES, fact_dfs))
            facts_df = self._event_facts[as_of][table]
        else:
            builders = dict(
                zip(
                    EVENT_FACT_TABLES,
                    (events.timeliness, partial(events.latest_run_facts, as_of=as_of)),
                )
            )
            facts_df = builders[table](filter_fn(self.events), history)
        return events.with_event_columns(
            filter_fn(self.event_columns(all_event_columns)), facts_df
        )

    @cached_property
    def _events_with_all_columns(self) -> DataFrame:
        return self.read_as(
            "container_events", self.full_schema("container_events", PAYLOAD_COLUMN)
        )

    def _as_history(self, stored_df: DataFrame) -> Rows:
        return (
            Sampled(stored_df, materialize(sample_rows(stored_df)))
            if self._shares_sample
            else stored_df
        )

    def _stored(self, table: str) -> DataFrame | None:
        return (
            self._store.read(table)
            if self._store and self._store.is_current(table)
            else None
        )

    def _stored_or(self, table: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        stored_df = self._stored(table)
        return compute_fn() if stored_df is None else stored_df


class DeduplicatedSnapshot(Snapshot):
    """A snapshot with one row per session. Requires a dedicated ``facts_dir``."""

    sessions_may_repeat = False

    @cached_property
    def sessions(self) -> DataFrame:
        """The deduplicated scraping sessions."""
        return drop_sparse_duplicates(self.read("scraping_sessions"), ["id"])


class UpdatedSnapshot(Snapshot):
    """A snapshot with the incremental exports applied. Requires a dedicated ``facts_dir``.

    ``earlier`` holds the fact tables of the ``DeduplicatedSnapshot`` as of ``earlier_as_of``, with the
    event columns that will be requested. Their rows are reused for unaffected containers.
    """

    sessions_may_repeat = False

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        facts_dir: str,
        earlier: dict[str, DataFrame],
        earlier_as_of: date,
    ):
        super().__init__(spark, source_dir, facts_dir)
        self._earlier = earlier
        self._earlier_as_of = earlier_as_of
        self._touched: dict[tuple[str, date], KeyFilter] = {}

    @property
    def sessions(self) -> DataFrame:
        """The current version of each scraping session."""
        return self._sessions.current

    @property
    def schedules(self) -> DataFrame:
        """The current version of each schedule."""
        return self._schedules.current

    def derive(
        self, table: str, as_of: date = DEFAULT_AS_OF, all_event_columns: bool = False
    ) -> DataFrame:
        """Compute one of the five fact tables, re-sorting only the histories of affected containers."""
        if table in ("session_stats", "resolved_sessions"):
            return super().derive(table, as_of, all_event_columns)
        affected_filter = self._touched_in(table, as_of)
        recomputed_df = self._from_history(
            table, as_of, all_event_columns, affected_filter.inside
        )
        return recomputed_df.unionByName(affected_filter.outside(self._earlier[table]))

    def may_differ(self, table: str, as_of: date, df: DataFrame) -> DataFrame:
        """Filter an earlier or updated fact table to the rows that may differ between the two."""
        return (
            df
            if table == "session_stats"
            else self._touched_in(table, as_of).inside(df)
        )

    @cached_property
    def _sessions(self) -> UpsertResult:
        return upsert_versions(
            self.read("scraping_sessions"), self.session_updates, ["id"]
        )

    @cached_property
    def _schedules(self) -> UpsertResult:
        snapshot_df = schedules.union_schedules(
            self.read("transaction_schedules"), self.read("shipment_schedules")
        )
        return upsert_versions(snapshot_df, self.schedule_updates, SCHEDULE_KEYS)

    @cached_property
    def _changed_history(self) -> DataFrame:
        changed_df = materialize(
            self._sessions.changed.select("id", "transaction_id", "shipment_id")
        )
        return materialize(expand_shipments(changed_df, self.bridge, piles=False))

    def _touched_in(self, table: str, as_of: date) -> KeyFilter:
        # The event tables may share a sort, so they must use the same container filter.
        table = "events_facts" if table in EVENT_FACT_TABLES else table
        if (table, as_of) not in self._touched:
            key = "id" if table == "resolved_sessions" else "transaction_id"
            affected_df = self._changed_history.select(key)
            if table == "events_facts":
                recency_changed_df = self.events.where(
                    events.is_recent(as_of) != events.is_recent(self._earlier_as_of)
                )
                affected_df = affected_df.union(recency_changed_df.select(key))
            if table == "search_engine_facts":
                changed_df = materialize(
                    self._schedules.changed.select("transaction_id", "shipment_id")
                )
                affected_df = affected_df.union(
                    expand_shipments(changed_df, self.bridge, piles=False).select(key)
                )
            self._touched[table, as_of] = KeyFilter.of(affected_df, [key])
        return self._touched[table, as_of]
