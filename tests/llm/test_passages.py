"""Tests for repeated passage removal against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayfacts.llm import jobs
from quayfacts.llm.arrays import lengths_to_offsets
from quayfacts.llm.passages import remove_repeated_passages
from quayfacts.llm.suffixes import repeated_starts
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_tuples


def brute_force(rows, window):
    """Yield each document's ID, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_results(df):
    rows = collect_rows(df)
    return Counter(
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0", max_size=60).map(lambda text: (text * 2).encode()), min_size=1
    ),
    st.integers(1, 40),
)
def check_refinement(texts, depth):
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    starts = [
        offset + i
        for offset, text in zip(offsets, texts)
        for i in range(len(text) - depth + 1)
    ]
    prefix_counts = Counter(data[i : i + depth] for i in starts)
    actual = repeated_starts(np.frombuffer(data, np.uint8), offsets, depth)
    assert actual.tolist() == [
        i for i in starts if prefix_counts[data[i : i + depth]] > 1
    ]


def test_refinement_finds_suffixes_with_common_prefix():
    check_refinement()


@pytest.mark.parametrize(
    "window, bucket_bytes", [(200, 1 << 20), (200, 600), (24, 100), (1, 1 << 20)]
)
def test_spans_match_brute_force_on_edge_cases(sliced_spark, window, bucket_bytes):
    rng = random.Random(window)
    passage = random_text(rng, 70)
    base_text = random_text(rng, 400)
    texts = [
        f"{random_text(rng, n)} {passage[n:]} {random_text(rng, 30)}"
        for n in range(0, 200, 8)
    ]
    texts += ["".join(apply_random_edits(rng, base_text, n, "xyé")) for n in range(8)]
    texts += [
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "d" * 250,
        "d" * 900,
        "ab " * 700,
        random_text(rng, 60_000) + passage,
    ]
    texts += ["q" + "0123456789" * 10, "0123456789" * 10 + "z"]
    duplicate_text = random_text(rng, 80)
    rows = [
        *enumerate(texts),
        *make_edge_case_documents(100),
        (7, duplicate_text),
        (7, duplicate_text),
        (None, passage),
        (None, random_text(rng, 90)),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(sliced_spark, rows)),
        window,
        bucket_bytes,
    )
    assert collect_results(result_df) == Counter(brute_force(rows, window))


def test_removes_repeats_only_if_they_span_a_full_window(spark):
    shared_text = random_text(random.Random(1), 100, "abcdefgh")
    long_enough = shared_text[:200]
    too_short = shared_text[250:449]
    rows = [
        (1, f"<{long_enough}>"),
        (2, f"[{long_enough}]"),
        (3, f"<{too_short}>"),
        (4, f"[{too_short}]"),
    ]
    actual = collect_tuples(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "kept"
    )
    assert actual == [
        (1, b"<>"),
        (2, b"[]"),
        (3, rows[2][1].encode()),
        (4, rows[3][1].encode()),
    ]


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    rows = read_sample_documents(data_dir / "sf0.001")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_tuples(
        jobs.repeated_passages(spark, data_dir / "sf0.001")
    ) == sorted(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force(rows, 200)
    )
