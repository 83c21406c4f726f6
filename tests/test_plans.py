"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from functools import cached_property

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.catalog import JOBS
from quayfacts.facts import sessions
from quayfacts.facts.bridge import expand_shipments, cap_bridge_duplicates
from quayfacts.facts.schedule_activity import refresh_delays, scheduled_history
from quayfacts.facts.schedules import with_valid_span
from quayfacts.learning.intervals import stage_activity
from quayfacts.operators.asof import interleave, just_before
from quayfacts.operators.joins import join_groups
from quayfacts.operators.measures import last_before, sum_before
from quayfacts.operators.range_min import CHUNK_SIZE, range_min
from quayfacts.operators.spans import _scan_segments
from quayfacts.operators.timeline import Timeline
from quayfacts.reports.entities import (
    build_container_histories,
    compute_shipment_totals,
)
from quayfacts.reports.quality import profile_tables
from quayfacts.reports.schedules import find_unscheduled_sessions
from quayfacts.settings import HOT_KEY_MAX_ROWS, HOT_KEY_MIN_ROWS, TASK_ROWS
from quayfacts.snapshot import Snapshot
from quayfacts.vocabulary import LOOKUP_KEYS
from tests.support.results import assert_matches_reference, collect_tuples


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_non_bridge_shuffles(plan: str) -> int:
    return len(
        re.findall(
            r"Exchange hashpartitioning\((?!shipment_id#\w+, containertransaction_id)",
            plan,
        )
    )


class CountingSnapshot(Snapshot):
    """Snapshot that counts full session scans, assuming no shipment is large enough to get its own filtered scan."""

    def __init__(self, sliced_spark, source_dir: str):
        super().__init__(sliced_spark.newSession(), source_dir)
        for conf_key in (
            HOT_KEY_MIN_ROWS.name,
            HOT_KEY_MAX_ROWS.name,
            "spark.sql.autoBroadcastJoinThreshold",
        ):
            self.spark.conf.set(conf_key, sliced_spark.conf.get(conf_key))

    @cached_property
    def sessions(self) -> DataFrame:
        self._rows_read = rows_read = self.spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        sessions_df = self.read("scraping_sessions")
        return sessions_df.mapInArrow(count_rows, sessions_df.schema)

    def scans(self) -> float:
        return self._rows_read.value / self.read("scraping_sessions").count()


def skew_prone(spark):
    """Create a SparkSession with the default AQE skew join rules and thresholds low enough for small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_timeliness_pushes_down_status_filter_and_joins_only_bridge(spark, odd_exports):
    plan = get_executed_plan(Snapshot(spark, odd_exports).timeliness)
    assert "In(status, [COMPLETED,NO_DATA_FOUND])" in plan
    assert "data#" not in plan
    assert re.findall(r"Join \[(\w+)#", plan) == ["shipment_id"]
    assert count_non_bridge_shuffles(plan) == 1
    assert plan.count("+- Sort ") == 1


def test_schedule_facts_shuffle_sessions_once_without_pairwise_join(spark, odd_exports):
    plan = get_executed_plan(Snapshot(spark, odd_exports).schedule_facts)
    assert set(re.findall(r"Join \[(\w+)#", plan)) == {"shipment_id"}
    assert count_non_bridge_shuffles(plan) == 1
    assert "Expand" not in plan


def test_session_stats_avoid_expand_and_prune_export_timestamp(spark, odd_exports):
    plan = get_executed_plan(
        sessions.summarize_sessions(Snapshot(spark, odd_exports).sessions)
    )
    assert "Expand" not in plan
    assert "_export_timestamp" not in plan


@pytest.mark.parametrize(
    "name", ["event_boundaries", "transaction_timeline", "target_peak_load"]
)
def test_all_hot_key_windows_are_sliced(sliced_spark, odd_exports, name):
    plan = get_executed_plan(JOBS[name](sliced_spark, odd_exports))
    windows = [line for line in plan.splitlines() if "+- Window " in line]
    assert windows
    assert all("_hot_key" in line for line in windows)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, odd_exports):
    plan = get_executed_plan(JOBS["session_audit_sample"](spark, odd_exports))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_aqe_splits_hot_key_in_aggregate_self_join(spark):
    ids_df = skew_prone(spark).range(0, 60_000, 1, 8)
    skewed_df = ids_df.selectExpr("if(id < 50000, 0, id) AS key", "xxhash64(id) AS x")
    joined_df = join_groups(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_aqe_splits_hot_shipment_in_bridge_join(spark):
    session = skew_prone(spark)
    sessions_df = session.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS id",
        "bigint(NULL) AS transaction_id",
        "if(id < 50000, 0, id) AS shipment_id",
    )
    bridge_df = session.range(100).selectExpr(
        "id AS shipment_id", "id AS containertransaction_id"
    )
    expanded_df = expand_shipments(sessions_df, bridge_df)
    assert expanded_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(expanded_df)


def test_high_fanout_shipment_expansion_is_distributed_across_tasks(spark):
    sessions_df = spark.range(0, 20, 1, 1).selectExpr(
        "id", "bigint(NULL) AS transaction_id", "1L AS shipment_id"
    )
    bridge_df = spark.range(5_000).selectExpr(
        "1L AS shipment_id", "id AS containertransaction_id"
    )
    expanded_df = expand_shipments(sessions_df, bridge_df).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = [
        count
        for (count,) in collect_tuples(expanded_df.groupBy("task").count(), "count")
    ]
    assert (
        sum(rows_per_task)
        == expanded_df.select("id", "transaction_id").distinct().count()
        == 100_000
    )
    assert max(rows_per_task) < 25_000


@pytest.mark.parametrize("copies", [3, 5_000])
def test_duplicate_bridge_rows_fan_out_sessions_fully_unless_capped(spark, copies):
    sessions_df = spark.range(3).selectExpr(
        "id", "bigint(NULL) AS transaction_id", "1L AS shipment_id"
    )
    bridge_df = spark.range(copies).selectExpr(
        "1L AS shipment_id", "7L AS containertransaction_id"
    )
    assert expand_shipments(sessions_df, bridge_df).count() == 3 * copies
    assert (
        expand_shipments(sessions_df, cap_bridge_duplicates(bridge_df)).count() == 3 * 2
    )


def test_sliced_timeline_evaluates_input_once_to_sample_and_once_to_scan(sliced_spark):
    rows_computed = sliced_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    skewed_df = sliced_spark.range(0, 300, 1, 2).selectExpr(
        "if(id < 200, -1, id) AS key", "id"
    )
    timeline = Timeline.of(
        skewed_df.mapInArrow(count_rows, skewed_df.schema), ["key"], ["id"]
    )
    scanned_timeline = timeline.scan(total=sum_before("id")).scan(
        previous_total=last_before("total")
    )
    assert timeline.is_sliced
    assert scanned_timeline.rows.toArrow().num_rows == 300
    assert rows_computed.value == 2 * 300


@pytest.mark.parametrize(
    "table", ["event_timeliness", "events_facts", "search_engine_facts"]
)
def test_sliced_fact_table_scans_sessions_three_times_and_expands_once(
    sliced_spark, odd_exports, table
):
    snapshot = CountingSnapshot(sliced_spark, odd_exports)
    facts_df = snapshot.derive(table)
    facts_df.toArrow()
    assert "_slice" in get_executed_plan(facts_df)
    assert snapshot.scans() == 3
    sample_plan = (
        snapshot.history.sample._jdf.queryExecution().optimizedPlan().toString()
    )
    assert sample_plan.index("Join") < sample_plan.index("Sample")


@pytest.mark.parametrize(
    "report, inputs",
    [
        (find_unscheduled_sessions, ("unified", "history")),
        (build_container_histories, ("history", "events", "unified")),
        (stage_activity, ("unified", "history", "events")),
    ],
)
def test_sliced_report_samples_sessions_before_expansion(
    sliced_spark, odd_exports, report, inputs
):
    snapshot = CountingSnapshot(sliced_spark, odd_exports)
    report_df = report(*(getattr(snapshot, name) for name in inputs))
    report_df.toArrow()
    assert "_slice" in get_executed_plan(report_df)
    assert snapshot.scans() == 3


def test_rollup_scans_sessions_only_for_single_expansion(sliced_spark, odd_exports):
    snapshot = CountingSnapshot(sliced_spark, odd_exports)
    snapshot.resolve_once()
    delays_df = refresh_delays(snapshot.unified, snapshot.resolved)
    compute_shipment_totals(
        snapshot.resolved, snapshot.bridge, snapshot.timeliness, delays_df
    ).toArrow()
    assert snapshot.scans() == 2
    rollup_df = JOBS["shipment_rollup"](sliced_spark, odd_exports)
    assert not any("scraping_sessions" in file for file in rollup_df.inputFiles())


@pytest.mark.parametrize("scans", [1, 3])
def test_sliced_timeline_reads_full_shuffle_twice_regardless_of_scan_count(
    sliced_spark, scans
):
    timeline = Timeline.of(
        sliced_spark.range(300).selectExpr("if(id < 200, -1, id) AS key", "id"),
        ["key"],
        ["id"],
    )
    for i in range(scans):
        timeline = timeline.scan(
            **{f"total_{i}": sum_before(f"total_{i - 1}" if i else "id")}
        )
    result_df = timeline.rows
    result_df.toArrow()
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(key#\w+, _slice", final_plan)) == 2
    )


def session_with_task_rows(spark, rows_per_task: int):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.name, str(rows_per_task))
    return session


def get_max_repartition_count(df: DataFrame) -> int:
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(df))),
        default=0,
    )


@pytest.mark.parametrize("waves", [2, 6])
def test_timeline_partition_size_stays_bounded_as_input_grows(spark, waves):
    session = session_with_task_rows(spark, 20_000)
    input_df = session.range(
        waves * 20_000 * spark.sparkContext.defaultParallelism
    ).selectExpr("id DIV 10 AS key", "id")
    scanned_df = (
        Timeline.of(input_df, ["key"], ["id"]).scan(previous=last_before("id")).rows
    )
    assert max(
        collect_tuples(scanned_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (30_000,)


@pytest.mark.parametrize("largest", [-1, -2, -3])
def test_largest_unsliced_key_is_sorted_in_first_task_wave(spark, largest):
    session = session_with_task_rows(spark, 100)
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(HOT_KEY_MIN_ROWS.name, "32")
    skewed_df = session.range(1_000 * cores).selectExpr(
        f"if(id < 800, {largest}, id) AS key", "id"
    )
    timeline = Timeline.of(skewed_df, ["key"], ["id"])
    partition_by_key = dict(
        collect_tuples(
            timeline.rows.select("key", F.spark_partition_id().alias("task"))
        )
    )
    assert not timeline.is_sliced
    assert partition_by_key[largest] < cores


def test_fresh_time_avoids_grouping_by_container_and_day(spark, odd_exports):
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        get_executed_plan(JOBS["fresh_time_share_daily"](spark, odd_exports)),
    )
    daily_keys = [keys for keys in grouping_keys if "day#" in keys]
    assert daily_keys and not any("transaction_id" in keys for keys in daily_keys)


def test_profile_partition_count_scales_with_cell_count(spark):
    session = session_with_task_rows(spark, 10)
    cores = spark.sparkContext.defaultParallelism
    for waves in (2, 4):
        num_rows = 40 * waves * cores
        profile_df = profile_tables(
            {
                "t": session.range(num_rows).selectExpr(
                    "id", "if(id % 2 = 0, 'even', NULL) AS parity"
                )
            }
        )
        assert get_max_repartition_count(profile_df) == waves * cores
        assert collect_tuples(profile_df) == [
            ("t", "id", num_rows, 0, num_rows),
            ("t", "parity", num_rows, num_rows // 2, 1),
        ]


def test_blind_spots_match_reference_when_history_is_sorted_in_small_partitions(
    sliced_spark, odd_exports
):
    session = session_with_task_rows(sliced_spark, 5)
    session.conf.set(
        HOT_KEY_MIN_ROWS.name, sliced_spark.conf.get(HOT_KEY_MIN_ROWS.name)
    )
    snapshot = Snapshot(session, odd_exports)
    spans_df = with_valid_span(snapshot.unified).select(
        *LOOKUP_KEYS, "span_start", "span_end"
    )
    timeline = interleave(
        spans_df,
        scheduled_history(snapshot.history),
        LOOKUP_KEYS,
        [just_before("span_start")],
    )
    assert (
        get_max_repartition_count(timeline.rows)
        > session.sparkContext.defaultParallelism
    )
    assert_matches_reference(
        JOBS["schedule_blind_spots"](session, odd_exports),
        odd_exports,
        "schedule_blind_spots",
    )


def test_gap_scan_slices_key_above_task_size_but_below_per_core_share(spark):
    session = session_with_task_rows(spark, 1_000)
    session.conf.set(HOT_KEY_MIN_ROWS.name, "32")
    history_df = session.range(
        5_000 * spark.sparkContext.defaultParallelism
    ).selectExpr("if(id < 4000, -1, id) AS key", "id AS created_at", "id")
    spans_df = session.range(1).selectExpr(
        "-1L AS key", "0L AS span_start", "4000L AS span_end"
    )
    scanned_df = _scan_segments(spans_df, history_df, ["key"])
    assert max(
        collect_tuples(scanned_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (3_000,)


def test_range_min_partitions_sorts_by_row_count_and_merges_chunks(spark):
    session = session_with_task_rows(
        spark, 400 // spark.sparkContext.defaultParallelism + 1
    )
    step = CHUNK_SIZE // 3
    values_df = session.range(1, 41).selectExpr(
        "id DIV 99 AS key", f"id * {step} AS position", "id * 17 % 41 AS value"
    )
    ranges_df = session.range(1, 30).selectExpr(
        "id DIV 99 AS key", f"id * {step} AS low", f"(id + 11) * {step} AS high"
    )
    result_df = range_min(ranges_df, values_df, ["key"])
    assert get_max_repartition_count(result_df) > spark.sparkContext.defaultParallelism
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(result_df)
    assert dict(collect_tuples(result_df, "low", "least")) == {
        start * step: min(i * 17 % 41 for i in range(start, start + 12))
        for start in range(1, 30)
    }
