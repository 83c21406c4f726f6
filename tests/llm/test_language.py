"""Tests for language identification on held-out documents and edge cases."""

import random
import zlib
from unittest.mock import ANY

import pytest

from quayfacts.llm import jobs, language
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_tuples

# Synthetic languages with disjoint alphabets. There are too many to fit in a single-byte bitmask.
ALPHABETS = dict(
    zip(
        "ABCDEFGHIJ",
        ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "éßñ", "αβγ", "漢字語"],
    )
)


def make_training_df(spark):
    rng = random.Random(0)
    labels = [*ALPHABETS, *ALPHABETS]
    texts = [random_text(rng, 1500, ALPHABETS[lang]) for lang in labels] + [
        None,
        random_text(rng, 900, "xyz"),
    ]
    return with_conflicting_columns(
        make_documents_df(spark, enumerate(texts), lang=[*labels, "A", None])
    )


def test_predicts_language_or_undetermined(spark):
    rng = random.Random(1)
    filters = language.train(make_training_df(spark))
    rows = list(
        enumerate(random_text(rng, 8, alphabet) for alphabet in ALPHABETS.values())
    )
    rows += [
        (20, "ABC, CAB!"),
        (20, "ABC, CAB!"),
        (None, "fed"),
        (21, random_text(rng, 200_000, "ghi")),
        (22, "xyz zyx"),
    ]
    rows += make_edge_case_documents(30)[:5]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    predictions = collect_tuples(filters.identify(docs), "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        "B",
        *ALPHABETS,
        "A",
        "A",
        "C",
        ANY,
        *["und"] * 5,
    ]
    assert [score for _, _, score in predictions] == pytest.approx(
        [1] * 14 + [0] * 6, abs=0.05
    )
    identified_docs = filters.keep_identified(docs)
    assert identified_docs.schema == docs.schema
    assert collect_tuples(identified_docs, "doc_id") == [
        (doc_id,) for doc_id, _, _ in predictions[:14]
    ]


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 1200, "abcdefghijklm"), random_text(rng, 300, "no")]
    filters = language.train(
        make_documents_df(spark, enumerate(texts), lang=["crowded", "sparse"]),
        cell_bits=13,
    )
    assert filters.false_positive_rates[0] > 0.5
    mostly_unknown_text = (
        f"{random_text(rng, 1000, 'no')} {random_text(rng, 3000, 'pqrstuvwxyz')}"
    )
    ((lang, score),) = collect_tuples(
        filters.identify(make_documents_df(spark, [(1, mostly_unknown_text)])),
        "lang_pred",
        "score",
    )
    assert (lang, score) == ("sparse", pytest.approx(0.25, abs=0.03))


@pytest.mark.parametrize(
    "count", [100, 2000], ids=["200,000 n-grams", "4 million n-grams"]
)
def test_identifies_large_alphabet_documents_as_corpus_grows(spark, count):
    # A synthetic language of 3,000 Chinese characters, in which nearly every n-gram is rare.
    rng = random.Random(3)
    alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    texts = [random_text(rng, 180, alphabet) for _ in range(count)] + [
        random_text(rng, 180, "abc"),
        random_text(rng, 180, "αβγδε"),
    ]
    docs = make_documents_df(
        spark, enumerate(texts), lang=[*["large"] * count, "small", None]
    )
    filters = language.train(docs)
    assert collect_tuples(filters.keep_identified(docs), "doc_id") == [
        (doc_id,) for doc_id in range(count + 1)
    ]
    assert filters.false_positive_rates.max() < 0.04


def test_large_filter_is_filled_uniformly(spark):
    docs = make_documents_df(
        spark, [(1, random_text(random.Random(4), 5000))], lang=["A"]
    )
    filters = language.train(docs, cell_bits=26)
    bucket_loads = filters.cells.reshape(16, -1).sum(axis=1)
    assert bucket_loads.min() > 0.9 * bucket_loads.max()
    assert collect_tuples(filters.identify(docs), "lang_pred", "score") == [
        ("A", pytest.approx(1))
    ]


def test_predicts_undetermined_without_labeled_data(spark):
    docs = make_documents_df(spark, [(1, "some words")], lang=[None])
    assert collect_tuples(
        language.train(docs).identify(docs), "lang_pred", "score"
    ) == [("und", 0.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_job_accuracy_on_held_out_documents(spark, data_dir, scale):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table(data_dir / scale, "documents")
    }
    rows = collect_rows(jobs.document_languages(spark, data_dir / scale))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)
