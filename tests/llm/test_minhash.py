"""Tests for MinHash near-duplicate grouping against a brute-force, all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from quayfacts.llm import jobs, minhash
from quayfacts.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    count_candidate_pairs,
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    reference_connected_components,
    with_conflicting_columns,
    random_words,
)
from tests.support.results import collect_tuples


def brute_force(rows, width, threshold_percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def meets_jaccard_threshold(left, right):
        intersection_size = len(left & right)
        return intersection_size and 100 * intersection_size >= threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    component_ids = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


@pytest.mark.parametrize("width, block_bytes", [(2, 640_000), (2, 3000), (5, 12_000)])
def test_groups_match_brute_force_near_threshold(sliced_spark, width, block_bytes):
    rng = random.Random(block_bytes)
    vocabulary, base_words, chain_words = (
        random_words(rng, 500),
        random_words(rng, 40 * width),
        random_words(rng, 30 * width),
    )
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 7), vocabulary))
        for _ in range(250)
    ]
    texts += [
        " ".join(chain_words := apply_random_edits(rng, chain_words, 3, vocabulary))
        for _ in range(40)
    ]
    long_text = random_text(rng, 50_000)
    texts += [
        long_text,
        f"{long_text} more",
        "One",
        "oNE",
        "one\vTWO",
        " one two ",
        "É",
        "é",
        "",
        None,
        *[texts[0]] * 60,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), *make_edge_case_documents(1000)]
    docs = with_conflicting_columns(make_documents_df(sliced_spark, rows))
    groups = minhash.near_duplicate_groups(docs, width, block_bytes=block_bytes)
    assert collect_tuples(groups) == brute_force(rows, width)


@pytest.mark.parametrize("fewest_own, most_own", [(14, 18), (6, 30)])
def test_templated_documents_match_brute_force(spark, fewest_own, most_own):
    rng = random.Random(fewest_own)
    template = random_text(rng, 100)
    texts = [
        f"{template} {random_text(rng, rng.randint(fewest_own, most_own))}"
        for _ in range(600)
    ]
    rows = list(enumerate([*texts, *(f"{text} more" for text in texts[-20:])]))
    assert collect_tuples(
        minhash.near_duplicate_groups(make_documents_df(spark, rows), block_bytes=3000)
    ) == brute_force(rows, 5)


def test_jaccard_bound_prunes_most_templated_pairs_without_false_negatives(spark):
    rng = random.Random(0)
    template = random_text(rng, 104)
    # With 100 shared shingles, two documents are near-duplicates if they have at most 25 unshared ones in total.
    suffix_lengths = [5, 12, *(rng.randint(13, 30) for _ in range(500))]
    texts = make_documents_df(
        spark,
        enumerate(
            f"{template} {node} {random_text(rng, n - 1)}"
            for node, n in enumerate(suffix_lengths)
        ),
    )
    texts = texts.withColumnRenamed("doc_id", "node")
    shingle_counts = minhash._with_shingle_counts(
        texts.selectExpr("0 AS pool", "node", "node AS component"), texts, 5
    )
    members = materialize(
        minhash._prune_by_jaccard_bound(
            shingle_counts.selectExpr("*", "node AS component", "node > 0 AS probes"),
            80,
        )
    )
    assert count_candidate_pairs(members, "pool") < 2 * len(suffix_lengths)
    probe_side, index_side = (
        members.where(side).selectExpr("pool", f"node AS {side}")
        for side in ("probes", "indexed")
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in collect_tuples(
            probe_side.join(index_side, "pool"), "probes", "indexed"
        )
    }
    assert candidate_pairs >= {
        (a, b)
        for a, b in combinations(range(len(suffix_lengths)), 2)
        if suffix_lengths[a] + suffix_lengths[b] <= 25
    }


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e"), (3, "p q r s t"), (4, "p q r s")]
    groups = minhash.near_duplicate_groups(
        make_documents_df(spark, rows), shingle_words=2
    )
    assert collect_tuples(groups, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (None, "a b"),
        (None, "e f"),
        (None, "e f"),
        (6, None),
        (7, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.schema == docs.schema
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        (None, "e f"),
        (5, "a b"),
        (5, "c d"),
        (6, None),
        (7, None),
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(0, 2**63, 3000)
    left_signature, right_signature = minhash.min_max_signatures(
        [shingles[:2400], shingles[600:]], permutations=4000
    )
    assert (left_signature == right_signature).reshape(2, -1).mean(
        axis=1
    ) == pytest.approx([0.6, 0.6], abs=0.03)


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert collect_tuples(jobs.near_duplicates(spark, sample_dir)) == brute_force(
        read_sample_documents(sample_dir), 2
    )
