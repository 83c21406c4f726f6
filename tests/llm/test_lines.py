"""Tests for line deduplication against a brute-force, all-pairs edit distance comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quayfacts.llm import jobs, lines
from quayfacts.llm.corpus import key_columns
from quayfacts.llm.edit_distance import within_edit_distance
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    count_candidate_pairs,
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_tuples


def is_within_edit_distance(left, right, max_edits):
    """Check the edit distance bound by recursively trying each edit operation at the first mismatch."""
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(rows, max_edits, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        exact_duplicates = []
        near_duplicates = []
        for line_number, raw_line in enumerate((text or "").split("\n")):
            line = raw_line.strip(" \t\r\f\v")
            if line and line in seen:
                exact_duplicates.append(line_number)
            elif any(
                min(len(line), len(other)) >= min_chars
                and is_within_edit_distance(line, other, max_edits)
                for other in seen
            ):
                near_duplicates.append(line_number)
            else:
                retained_lines.append(raw_line)
            seen.add(line)
        yield doc_id, text and "\n".join(
            retained_lines
        ), exact_duplicates, near_duplicates


@pytest.mark.parametrize("limit", range(5))
def test_banded_edit_distance_matches_reference(limit):
    rng = random.Random(limit)
    for _ in range(2000):
        original = rng.choices(range(3), k=rng.randint(0, 30))
        edited = apply_random_edits(rng, original, rng.randint(0, limit + 3), range(3))
        assert within_edit_distance(
            np.array(original), np.array(edited), limit
        ) == is_within_edit_distance(original, edited, limit)


@pytest.mark.parametrize("edits", range(5))
def test_longer_near_duplicate_probes_an_indexed_segment_of_shorter_line(edits):
    rng = random.Random(edits)
    originals = [
        rng.choices("abcdefghijklmnopé漢", k=rng.randint(2 * edits + 1, 70))
        for _ in range(3000)
    ]
    pairs = [
        sorted(
            ["".join(line), "".join(apply_random_edits(rng, line, edits, "xyz"))],
            key=len,
        )
        for line in originals
    ]
    shorter_keys, longer_keys = (
        lines.index_keys(pa.array(side), edits, edits + 1).to_pylist()
        for side in zip(*pairs)
    )
    assert all(
        set(index_keys[: edits + 1]) & set(probe_keys)
        for index_keys, probe_keys in zip(shorter_keys, longer_keys)
    )


@pytest.mark.parametrize("edits", range(5))
def test_longer_near_duplicate_misses_at_most_one_short_segment_per_edit(edits):
    rng = random.Random(edits)
    lengths = [rng.randint(2 * edits + 1, rng.choice([70, 700])) for _ in range(3000)]
    originals = [rng.choices("abcdefghijklmnopé漢", k=length) for length in lengths]
    pairs = [
        sorted(
            ["".join(line), "".join(apply_random_edits(rng, line, edits, "xyz"))],
            key=len,
        )
        for line in originals
    ]
    shorter_keys, longer_keys = (
        lines.short_segment_keys(pa.array(side), edits, edits + 1).to_pylist()
        for side in zip(*pairs)
    )
    for index_side, probe_side in zip(shorter_keys, longer_keys):
        segments = set(index_side["segments"])
        assert len(segments - set(probe_side["probes"])) <= edits < len(segments)


def test_templated_lines_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        f"This page was put together for you by {random_text(rng, 5)}"
        for _ in range(400)
    ]
    texts += [
        "".join(apply_random_edits(rng, text, rng.randint(1, 3), "xyz"))
        for text in texts[:60]
    ]
    rows = list(enumerate(texts))
    result = lines.remove_repeated_lines(
        make_documents_df(spark, [*rows, *rows[-30:]]), block_lines=16
    ).distinct()
    assert collect_tuples(
        result, "doc_id", "text", "exact_repeats", "near_repeats"
    ) == list(brute_force(rows, 2, 32))


def test_rekeying_by_rare_segments_limits_candidate_pairs_for_templated_lines(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, f"This page was put together for you by {random_text(rng, 5)}")
        for doc_id in range(1000)
    ]
    texts = make_documents_df(spark, rows).select(*key_columns(), "text")
    hot_key_lines = texts.selectExpr("id", "mark", "0 AS line_number", "1 AS weight")
    assert count_candidate_pairs(
        lines._rekey_by_rare_segments(hot_key_lines, texts, max_edits=2, min_chars=32),
        "key",
    ) < 10 * len(rows)


@pytest.mark.parametrize(
    "edits, min_chars, block_lines", [(2, 32, 512), (2, 32, 4), (3, 8, 16)]
)
def test_line_deduplication_matches_brute_force_on_edge_cases(
    sliced_spark, edits, min_chars, block_lines
):
    rng = random.Random(block_lines)
    templates = [
        random_text(rng, 400)[:length]
        for length in (3, 9, 31, 32, 33, 47, 48, 49, 64, 130, 1500)
    ]

    def make_line():
        return rng.choice(["", " "]) + "".join(
            apply_random_edits(rng, rng.choice(templates), rng.randint(0, 4), "aé😀")
        )

    long_text = random_text(rng, 40_000)
    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(120)
    ]
    texts += [
        "-" * 60,
        "-" * 62,
        "-" * 65,
        "same\r\n\nsame\n\n",
        long_text,
        f"!{long_text}?",
    ]
    rows = [
        *enumerate(texts, -3),
        *make_edge_case_documents(1000),
        *make_edge_case_documents(2000),
    ]
    result = lines.remove_repeated_lines(
        with_conflicting_columns(make_documents_df(sliced_spark, rows)),
        edits,
        min_chars,
        block_lines,
    )
    actual = collect_tuples(result, "doc_id", "text", "exact_repeats", "near_repeats")
    assert actual == list(brute_force(rows, edits, min_chars))


def test_drops_blank_documents_and_orders_null_ids_last(spark):
    rows = [
        (None, "one\nthree"),
        (1, "one\ntwo"),
        (1, "one\ntwo"),
        (2, "two\n \none"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated = lines.deduplicate_doc_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        (None, "three"),
        (1, "one\ntwo"),
        (1, "one\ntwo"),
    ]


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    expected = brute_force(read_sample_documents(sample_dir), 2, 32)
    actual = sorted(
        tuple(row.values())
        for row in collect_rows(jobs.repeated_lines(spark, sample_dir))
    )
    assert actual == [
        (doc_id, text, len(exact_duplicates), len(near_duplicates))
        for doc_id, text, exact_duplicates, near_duplicates in expected
    ]
