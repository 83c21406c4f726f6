"""Tests for SimHash fingerprints against a reference implementation, and for search against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from quayfacts.llm import jobs, simhash
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.results import collect_tuples

SPARK_SEED = 42


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


def reference_fingerprint(text):
    votes = np.zeros(64, np.int64)
    for word, count in Counter(
        regex.findall(r"[\p{L}\p{N}\p{M}]+", text.lower()) or [text]
    ).items():
        length = min(max(len(word), 1), 15)
        term = xxhash.xxh64_intdigest(word.encode(), SPARK_SEED) & ~15 | length
        term_hash = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), SPARK_SEED)
        signs = np.where(
            np.uint64(term_hash) >> np.arange(64, dtype=np.uint64) & 1, 1, -1
        )
        votes += signs * length * min(count.bit_length(), 8)
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def brute_force_groups(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    components = reference_connected_components(fingerprints, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, fingerprint, components[doc_id], degrees[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        *enumerate(
            random_text(rng, count, "abé") for count in (1, 2, 30, 900, 200_000)
        ),
        *make_edge_case_documents(10),
    ]
    rows += [
        (None, "no id"),
        (None, "none either"),
        (1, "Twice, TWICE"),
        (1, "Twice, TWICE"),
    ]
    actual = collect_tuples(
        simhash.fingerprints(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert Counter(actual) == Counter(
        (doc_id, reference_fingerprint(text or "")) for doc_id, text in set(rows)
    )


@pytest.mark.parametrize(
    "radius, blocks, block_rows", [(3, 6, 2048), (3, 4, 8), (5, 7, 16), (0, 1, 8)]
)
def test_search_finds_all_pairs_within_hamming_radius(
    sliced_spark, radius, blocks, block_rows
):
    rng = random.Random(blocks)
    centres = [0, 2**63, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(400)
    )
    fingerprints = {
        doc_id: to_signed_int64(rng.choice(centres) ^ mask)
        for doc_id, mask in enumerate(flip_masks)
    }
    table = pa.table(
        {"doc_id": [*fingerprints, 400], "fingerprint": [*fingerprints.values(), None]}
    )
    groups_df = simhash.find_near_groups(
        sliced_spark.createDataFrame(table), radius, blocks, block_rows
    )
    assert collect_tuples(groups_df) == [
        *brute_force_groups(fingerprints, radius),
        (400, None, None, None),
    ]


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_sample_documents(source_dir)
    }
    assert collect_tuples(
        jobs.similar_fingerprints(spark, source_dir)
    ) == brute_force_groups(fingerprints, 3)
