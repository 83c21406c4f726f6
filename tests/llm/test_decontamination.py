"""Tests for benchmark overlap detection against a brute-force check of every alignment."""

import random
from collections import Counter, defaultdict

import pytest
import regex

from quayfacts.llm import jobs
from quayfacts.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    read_sample_table,
    with_conflicting_columns,
    random_words,
)
from tests.support.results import collect_rows, collect_tuples


def split(text):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def brute_force(rows, items):
    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        words = split(text)
        for item_pos, word in enumerate(words if len(words) >= 7 else ()):
            inverted_index[word].append((item_id, min(len(words), 11), item_pos))
    for doc_id, text in rows:
        matches_by_alignment = defaultdict(list)
        for doc_pos, word in enumerate(split(text)):
            for item_id, min_matches, item_pos in inverted_index[word]:
                matches_by_alignment[item_id, min_matches, doc_pos - item_pos].append(
                    doc_pos
                )
        overlaps = []
        for (item_id, min_matches, _), positions in matches_by_alignment.items():
            if windows := [
                (a, b)
                for a, b in zip(positions, positions[min_matches - 1 :])
                if b - a < 13
            ]:
                overlaps.append((windows[0][0], windows[-1][1], item_id))
        yield doc_id, bool(overlaps), tuple(sorted(overlaps))


def collect_results(result):
    return Counter(
        (
            row["doc_id"],
            row["contaminated"],
            tuple(tuple(overlap.values()) for overlap in row["overlaps"]),
        )
        for row in collect_rows(result)
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10_000])
def test_overlaps_match_brute_force_on_edge_cases(sliced_spark, max_broadcast_seeds):
    rng = random.Random(max_broadcast_seeds)
    passages = [
        random_words(rng, length) for length in (3, 7, 10, 11, 12, 13, 14, 30, 200)
    ]

    def make_leaked_text():
        passage = rng.choice(passages)[rng.choice([0, 0, 1, 3]) :]
        perturbed = ["other" if rng.random() < 0.13 else word for word in passage]
        prefix, suffix = (random_text(rng, rng.choice([0, 9])) for _ in range(2))
        return f"{prefix} {', '.join(perturbed).upper()}\n{suffix}"

    full_passage = " ".join(passages[7])
    rows = [
        *enumerate(make_leaked_text() for _ in range(400)),
        *make_edge_case_documents(1000),
    ]
    rows += [
        (None, full_passage),
        (5, full_passage),
        (5, full_passage),
        (2000, f"{full_passage} {random_text(rng, 60_000)} {full_passage}"),
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (7, full_passage),
        (20, None),
        (21, ""),
    ]
    docs = with_conflicting_columns(make_documents_df(sliced_spark, rows))
    benchmark = with_conflicting_columns(make_benchmark_df(sliced_spark, items))
    expected = Counter(brute_force(rows, items))
    assert 100 < sum(contaminated for _, contaminated, _ in expected) < 300
    assert (
        collect_results(
            find_overlaps(docs, benchmark, max_broadcast_seeds=max_broadcast_seeds)
        )
        == expected
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    rows = [
        (1, "a b c X e f g h X j k l m"),
        (2, "a b c X e f X h i X k l m"),
        (3, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, "a b c d e f g h i j k l m")])
    )
    assert clean_docs.schema == docs.schema
    assert collect_tuples(clean_docs, "doc_id") == [(2,), (3,)]


def test_empty_benchmark_keeps_all_documents(spark):
    rows = make_edge_case_documents(0)
    assert (
        collect_tuples(
            drop_contaminated(
                make_documents_df(spark, rows), make_benchmark_df(spark, [])
            )
        )
        == rows
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("######",))


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_table(sample_dir, "benchmark")
    ]
    assert collect_results(jobs.benchmark_overlaps(spark, sample_dir)) == Counter(
        brute_force(read_sample_documents(sample_dir), items)
    )
