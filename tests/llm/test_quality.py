"""Tests for the quality classifier on held-out data and edge cases."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quayfacts.llm import jobs, quality
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_tuples


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def test_optimizer_follows_ftrl_update_rule():
    optimizer = quality.Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=1.0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 0.2]), label=1.0)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.1], [0.25, 0, 0.01]]))
    assert optimizer.weights(state) == pytest.approx([0.3 / 4, 0, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), label=0.0)
    gradient = 1 / (1 + math.exp(-0.075))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) / 0.5 * 0.075
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["one two!!", "two two", None, "", "two"]
    features, values, offsets = quality.hashed_ngrams(pa.array(texts), 1 << 18)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = quality.hashed_ngrams(pa.array([text], pa.string()), 1 << 18)
        assert (features[start:end].tolist(), values[start:end].tolist()) == (
            expected[0].tolist(),
            expected[1].tolist(),
        )


def test_distributed_training_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            f"{random_text(rng, 5)} {'red wine' if i % 2 else 'wine red'} {random_text(rng, 5)}",
        )
        for i in range(5000)
    ]
    labels_df = make_labels_df(
        spark,
        [
            *((i, i % 2) for i in range(4500)),
            (None, 1),
            (4600, None),
            (1, 1),
            (10**6, 0),
        ],
    )
    rows += [
        *make_edge_case_documents(9000),
        (None, "no id"),
        rows[0],
        (9100, random_text(rng, 200_000)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    model = quality.train(docs_df, labels_df)
    assert np.allclose(
        model.weights,
        quality.train(make_documents_df(spark, rows[::-1], 7), labels_df).weights,
    )
    scores = collect_tuples(model.score(docs_df), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert all((scores_by_id[i] > 0.5) == i % 2 for i in range(4500, 5000))
    assert scores_by_id[9000] == scores_by_id[9001] == scores_by_id[9002]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents(0))
    assert set(
        collect_tuples(
            quality.train(docs_df, make_labels_df(spark, [])).score(docs_df), "score"
        )
    ) == {(0.5,)}


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.9), ("sf0.1", 0.97)])
def test_job_meets_minimum_recall_per_class_on_held_out_data(
    spark, data_dir, scale, least
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(data_dir / scale, "labels")
    }
    rows = collect_rows(jobs.quality_scores(spark, data_dir / scale))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= least * len(predictions) > 0
