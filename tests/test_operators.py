"""Test the generic operators against brute-force results, with and without hot key slicing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayfacts.operators import measures
from quayfacts.operators.asof import self_as_of_join
from quayfacts.operators.chains import find_reachable_nodes
from quayfacts.operators.components import component_roots
from quayfacts.operators.copies import with_dedup_weights
from quayfacts.operators.distribution import describe_values
from quayfacts.operators.hot_keys import HOT_KEY, SLICE, find_hot_keys, sample_rows
from quayfacts.operators.id_sets import distinct_counts, find_duplicate_candidates
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.operators.key_ranges import build_range_predicate
from quayfacts.operators.range_min import range_min
from quayfacts.operators.ranking import top_k_per_key
from quayfacts.operators.spans import PAIR_BLOCK_SIZE, find_overlapping_pairs
from quayfacts.operators.thinning import throttle_history
from quayfacts.operators.timeline import Timeline
from quayfacts.settings import HOT_KEY_MAX_ROWS
from tests.support.results import collect_rows, collect_tuples


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


@pytest.mark.parametrize("cut", [False, True])
def test_window_measures_match_brute_force(spark, sliced_spark, cut):
    rng = random.Random(1)
    # Use sparse values so that many slices are all null and lookups must cross slice boundaries.
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + [f"cold {position % 9}"]),
            position,
            value,
        )
        for position in range(400)
        for value in [rng.randint(-50, 50) if rng.random() < 0.15 else None]
    ]
    duplicated_df = make_df(
        sliced_spark if cut else spark, rows + rows[::7], "key", "place", "value"
    )
    timeline = Timeline.of(duplicated_df, ["key"], ["place"])
    assert timeline.is_sliced == cut
    scanned = timeline.scan(
        rows_before=measures.count_before(),
        running_sum=measures.sum_before("value"),
        running_max=measures.max_before("value"),
        previous=measures.last_before("value"),
        following=measures.first_after("value"),
        recent=measures.collect_preceding("value", 3),
        total=measures.sum_per_key("value"),
        greatest=measures.max_per_key("value"),
    )
    expected = []
    for key, position, value in rows:
        group = [row for row in rows if row[0] == key]
        values = [
            (other_position, v) for _, other_position, v in group if v is not None
        ]
        preceding = [v for other_position, v in values if other_position < position]
        expected.append(
            {
                "key": key,
                "place": position,
                "value": value,
                "rows_before": sum(
                    other_position < position for _, other_position, _ in group
                ),
                "running_sum": sum(preceding),
                "running_max": max(preceding, default=None),
                "previous": preceding[-1] if preceding else None,
                "following": next(
                    (v for other_position, v in values if other_position > position),
                    None,
                ),
                "recent": preceding[::-1][:3],
                "total": sum(v for _, v in values),
                "greatest": max((v for _, v in values), default=None),
            }
        )
    assert sorted(collect_rows(scanned.rows), key=lambda row: row["place"]) == expected


def test_only_hot_key_is_split_into_slices_below_row_limit(spark):
    spark_session = spark.newSession()
    spark_session.conf.set(HOT_KEY_MAX_ROWS.name, "60000")
    skewed_df = spark_session.range(900_000).selectExpr(
        "if(id < 300000, -1, id DIV 10) AS key", "id"
    )
    sliced_df = (
        find_hot_keys(sample_rows(skewed_df), ["key"], ["id"])
        .assign_slices(skewed_df)
        .where(F.isnotnull(HOT_KEY))
    )
    slice_sizes = collect_tuples(
        sliced_df.groupBy("key", SLICE).count(), "key", "count"
    )
    assert {key for key, _ in slice_sizes} == {-1}
    assert sum(size for _, size in slice_sizes) == 300_000
    assert max(size for _, size in slice_sizes) < 60_000


@pytest.mark.parametrize("cut", [False, True])
def test_timeline_caps_duplicates_regardless_of_skew(spark, sliced_spark, cut):
    positions = [None, 4, 4, 4, *[5] * 200, 6]
    df = make_df(
        sliced_spark if cut else spark,
        [(1, position) for position in positions],
        "key",
        "place",
    )
    timeline = Timeline.of(df, ["key"], ["place"], copies=2)
    expected_positions = [None, 4, 4, 5, 5, 6]
    assert timeline.is_sliced == cut
    assert collect_tuples(timeline.rows, "place") == [
        (position,) for position in expected_positions
    ]
    counts_df = timeline.scan(earlier=measures.count_before()).rows
    assert collect_tuples(counts_df, "earlier", "place") == list(
        enumerate(expected_positions)
    )


@pytest.mark.parametrize("cut", [False, True])
def test_self_as_of_join_excludes_equal_timestamps_and_duplicates(
    spark, sliced_spark, cut
):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", "hot", None]), rng.randrange(6), id) for id in range(200)
    ]
    duplicated_df = make_df(
        sliced_spark if cut else spark, rows + rows[::3], "key", "created_at", "id"
    )
    joined_df = self_as_of_join(duplicated_df, ["key"], earlier=measures.count_before())
    assert collect_tuples(joined_df, "id", "earlier") == [
        (id, sum(other_key == key and other_ts < ts for other_key, other_ts, _ in rows))
        for key, ts, id in rows
    ]


def test_dedup_weights_count_each_distinct_row_once(spark):
    df = make_df(spark, [("a", 1), ("a", 2), ("a", 2), *[(None, 3)] * 50], "key", "id")
    totals_df = with_dedup_weights(df, ["key", "id"]).groupBy("key").sum("weight")
    assert collect_tuples(totals_df) == [(None, 1), ("a", 2)]


@pytest.mark.parametrize("most_copies", [2, 5])
def test_bitmaps_count_distinct_ids_and_find_duplicates_across_int64_range(
    spark, most_copies
):
    rng = random.Random(most_copies)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *(rng.getrandbits(62) for _ in range(50)),
    ]
    id_counts = Counter(
        {id: rng.randint(1, most_copies) for id in ids} | {None: most_copies}
    )
    pairs = [(rng.choice(["a", None]), id) for id in id_counts.elements()]
    df = make_df(spark, pairs, "key", "id").repartition(3)
    expected_counts = Counter(key for key, _ in set(pairs))
    assert dict(collect_tuples(distinct_counts(df, "id", "key"))) == expected_counts
    assert (
        dict(
            collect_tuples(
                with_dedup_weights(df, ["key", "id"], id_column="id")
                .groupBy("key")
                .sum("weight")
            )
        )
        == expected_counts
    )
    candidate_ids = {
        id for (id,) in collect_tuples(find_duplicate_candidates(df, "id"))
    }
    duplicate_ids = {id for id, count in id_counts.items() if count > 1}
    assert (
        duplicate_ids
        <= candidate_ids
        <= (duplicate_ids if most_copies == 2 else set(id_counts))
    )


def test_range_min_matches_brute_force(spark):
    rng = random.Random(2)
    values = [
        (key, rng.randint(1, 70), rng.randint(0, 999))
        for key in (1, 2)
        for _ in range(50)
    ]
    ranges = [(1, low, high) for low in range(1, 72, 2) for high in range(72)] + [
        (1, None, 5),
        (3, 1, 9),
    ]
    result = range_min(
        make_df(spark, ranges, "key", "low", "high"),
        make_df(spark, values, "key", "position", "value"),
        ["key"],
    )
    assert {row[:3]: row[3] for row in collect_tuples(result)} == {
        (key, low, high): min(
            (v for k, p, v in values if k == key and low and low <= p <= high),
            default=None,
        )
        for key, low, high in ranges
    }


def test_finds_all_overlapping_pairs_across_multiple_blocks(sliced_spark):
    rng = random.Random(6)
    starts = [rng.randrange(200) for _ in range(3 * PAIR_BLOCK_SIZE)]
    spans = [
        (1, id, start, start + rng.choice((0, 1, 5, 150)))
        for id, start in enumerate(starts)
    ]
    df = make_df(
        sliced_spark, spans + spans[::5], "key", "id", "span_start", "span_end"
    )
    assert collect_tuples(
        find_overlapping_pairs(df, ["key"], ["id"]), "earlier.id", "later.id"
    ) == [
        (first_id, second_id)
        for _, first_id, first_start, first_end in spans
        for _, second_id, second_start, second_end in spans
        if (first_start, first_id) < (second_start, second_id)
        and second_start < min(first_end, second_end)
    ]


def test_percentiles_match_numpy(sliced_spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randint(-99, 999) for _ in range(301)],
        "flat": [7] * 40,
        "one": [3],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    stats_df = describe_values(
        make_df(sliced_spark, rows, "key", "x"), ["key"], "x", (0, 50, 99, 100)
    )
    result = {key: stats for key, *stats in collect_tuples(stats_df)}
    assert result.pop("none") == [0] + [None] * 6
    for key, values in groups.items():
        percentiles = np.percentile(values, (0, 50, 99, 100))
        assert result[key] == pytest.approx(
            [len(values), np.mean(values), *percentiles, max(values)]
        )


def test_top_k_per_key_above_spark_limit_pushdown_threshold(spark):
    df = spark.range(5000).selectExpr("id < 4500 AS key", "id")
    top_rows = collect_tuples(top_k_per_key(df, ["key"], [F.desc("id")], 1200, "place"))
    assert Counter(key for key, _, _ in top_rows) == {True: 1200, False: 500}
    assert all(id + rank == (4500 if key else 5000) for key, id, rank in top_rows)


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(1000, 1200), 200)
    star = [(500, leaf) for leaf in range(100, 150)]
    edges = [*zip(chain, chain[1:]), *star, (1, 2), (2, 3), (3, 1), (9, 9)]
    roots = dict(collect_tuples(component_roots(make_df(spark, edges, "a", "b"))))
    assert roots == {
        **dict.fromkeys(range(1001, 1200), 1000),
        **dict.fromkeys([*range(101, 150), 500], 100),
        **dict.fromkeys([2, 3], 1),
    }


def test_traversal_returns_exactly_the_nodes_reachable_from_start_nodes(spark):
    edges = [("long", node, node + 3) for node in range(100)] + [
        ("short", 1, 2),
        ("short", 0, 2),
    ]
    start_nodes_df = make_df(
        spark, [("long", 1), ("short", 1), ("alone", 5)], "key", "node"
    )
    reachable_df = find_reachable_nodes(
        start_nodes_df, make_df(spark, edges, "key", "node", "next"), ["key"]
    )
    long_chain = [("long", node) for node in range(1, 103, 3)]
    assert collect_tuples(reachable_df) == [
        ("alone", 5),
        *long_chain,
        ("short", 1),
        ("short", 2),
    ]


@pytest.mark.parametrize(
    "values", [[], [None], [7], [-(2**63), None, 5, 6, 2**62 + 1, 2**63 - 1]]
)
def test_range_predicate_matches_all_input_values_and_excludes_distant_ones(
    spark, values
):
    def make_id_df(ids):
        return spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))

    filtered_df = make_id_df([*values, 10**9, -(10**18)]).where(
        build_range_predicate(make_id_df(values), "id")
    )
    assert Counter(id for (id,) in collect_tuples(filtered_df)) == Counter(values)


@pytest.mark.parametrize("cut", [False, True])
def test_throttle_history_matches_sequential_scan_and_removes_duplicates(
    spark, sliced_spark, cut
):
    rng, cooldown_hours = random.Random(3), (1, 3)
    minutes_by_key = {
        "dense": [10 * rng.randrange(-900, 900) for _ in range(1_200)],
        "sparse": [rng.randrange(90_000) for _ in range(40)],
        "just past a block": [*range(2_840, 2_890), 9_000],
        "short": [0, 0, 59, 60, 180],
    }
    rows = [
        (key, minute, id)
        for key, minutes in minutes_by_key.items()
        for id, minute in enumerate(minutes)
    ]
    expected, next_allowed_at = [], {}
    for key, minute, id in sorted(rows):
        keep_flags = [
            minute >= next_allowed_at.get((key, hours), minute)
            for hours in cooldown_hours
        ]
        next_allowed_at |= {
            (key, hours): minute + 60 * hours
            for hours, is_kept in zip(cooldown_hours, keep_flags)
            if is_kept
        }
        expected += [(key, id, *keep_flags)] * any(keep_flags)
    history_df = make_df(
        sliced_spark if cut else spark, rows * 2, "key", "minute", "id"
    ).selectExpr(
        "key",
        "id",
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, int(minute)) AS created_at",
    )
    assert collect_tuples(
        throttle_history(history_df, ["key"], cooldown_hours),
        "key",
        "id",
        "kept_1",
        "kept_3",
    ) == sorted(expected)


def test_key_filter_splits_rows_into_matched_and_unmatched(spark):
    df = spark.range(2_000).selectExpr("nullif(id DIV 2, 0) AS key")
    key_filter = KeyFilter.of(df.where("key IS NULL OR key < 100"), ["key"])
    assert collect_tuples(key_filter.inside(df)) == collect_tuples(
        df.where("key IS NULL OR key < 100")
    )
    assert collect_tuples(key_filter.outside(df)) == collect_tuples(
        df.where("key >= 100")
    )
    empty_filter = KeyFilter.of(df.limit(0), ["key"])
    assert (empty_filter.inside(df).count(), empty_filter.outside(df).count()) == (
        0,
        2_000,
    )
