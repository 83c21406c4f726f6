"""Tests for the pipeline on synthetic cases, and for every job and stage on edge-case and empty tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quayfacts.catalog import discover_jobs
from quayfacts.cli import build_parser
from quayfacts.llm import jobs
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    random_text,
    random_words,
)
from tests.support.results import collect_tuples

JOBS = discover_jobs(jobs)


def write_tables(directory, rows, benchmark=(), extra_columns=()):
    """Write documents, labels and benchmark tables for a synthetic, partly labeled, single-language corpus."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    langs = [
        "xx" if index % 5 < 4 and len(text or "") >= 100 else None
        for index, (_, text) in enumerate(rows)
    ]
    docs = {
        "doc_id": ids,
        "text": texts,
        "lang": pa.array(langs, pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    tables = {
        "documents": docs | dict.fromkeys(extra_columns, texts),
        "labels": {
            "doc_id": ids,
            "quality": pa.array(
                [(0, 1, None)[i % 3] for i in range(len(rows))], pa.int32()
            ),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark)), pa.int64()),
            "text": pa.array(benchmark, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def write_edge_case_tables(directory):
    text = random_text(random.Random(0), 200)
    rows = [
        *make_edge_case_documents(-3),
        (None, text),
        (None, None),
        (20, text),
        (20, text),
        (20, text[50:]),
    ]
    rows += [(2**63 - 1, text * 300)]
    return write_tables(
        directory, rows, [None, text[:100]], [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = {
        doc_id: f"{random_text(rng, 150)}\n{random_text(rng, 40)}"
        for doc_id in range(20)
    }
    footer = random_text(rng, 12)
    benchmark_text = random_text(rng, 25)
    original_words = random_words(rng, 300)
    injected_docs = {
        20: "12345 !!!",
        21: "zzyzx www",
        22: clean_docs[0],
        23: f"{random_text(rng, 80)}\n{footer}",
        24: f"{random_text(rng, 80)}\n{footer[:-1]}!",
        25: " ".join(original_words),
        26: " ".join([*original_words[:100], "abcdefgh", *original_words[100:]]),
        27: f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}",
    }
    source_dir = write_tables(
        tmp_path, list((clean_docs | injected_docs).items()), [benchmark_text]
    )
    packed_df = corpus_pipeline.run(spark, source_dir, str(tmp_path / "stages"))
    expected_ids = set(clean_docs | injected_docs)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22}, {26}, {27}]
    ):
        expected_ids -= removed_ids
        rows_by_id = {
            row["doc_id"]: row
            for row in pq.read_table(tmp_path / "stages" / name).to_pylist()
        }
        assert rows_by_id.keys() == expected_ids
    assert all(
        rows_by_id[doc_id]["text"] == (clean_docs | injected_docs)[doc_id]
        for doc_id in expected_ids - {24}
    )
    body_text = injected_docs[24].split("\n")[0]
    assert rows_by_id[24] == {
        "doc_id": 24,
        "text": body_text,
        "lang": None,
        "source": None,
        "n_chars": len(body_text),
    }
    assert {doc_id for (doc_id,) in collect_tuples(packed_df, "doc_id")} == expected_ids


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name):
    source_dir = write_edge_case_tables(tmp_path)
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, source_dir)
    assert result_df.toArrow().num_rows
    assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).count() == 0


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_same_schema_for_edge_case_and_empty_input(spark, tmp_path, name):
    for subdir in ("odd", "empty"):
        (tmp_path / subdir).mkdir()
    edge_case_df = JOBS[name](spark, write_edge_case_tables(tmp_path / "odd"))
    empty_df = JOBS[name](spark, write_tables(tmp_path / "empty", []))
    assert {doc_id for doc_id, *_ in edge_case_df.collect()} == {
        None,
        *range(-3, 5),
        20,
        2**63 - 1,
    }
    assert (empty_df.dtypes, empty_df.collect()) == (edge_case_df.dtypes, [])


def test_every_job_has_a_command():
    for name in JOBS:
        assert (
            build_parser(JOBS).parse_args([name, "--source-dir", "corpus"]).job == name
        )
