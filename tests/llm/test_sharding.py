"""Tests that shards are balanced, have contiguous slot numbers and cut few edges."""

import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from quayfacts.llm import jobs
from quayfacts.llm.sharding import assign_shards
from tests.llm.corpora import (
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_tuples


def validate_and_measure_shards(rows, num_shards):
    """Assert that slots are contiguous and return each shard's size relative to the mean."""
    rows_by_shard = [
        [row for row in rows if row["shard"] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    loads = [
        sum(row["size"] or 0 for row in shard_rows) for shard_rows in rows_by_shard
    ]
    return [load * num_shards / sum(loads) for load in loads]


def make_int64_df(spark, rows, *column_names):
    columns = zip(*rows) if rows else [[]] * len(column_names)
    return spark.createDataFrame(
        pa.table([pa.array(column, pa.int64()) for column in columns], column_names)
    )


def test_colocates_communities_within_shard_capacity(spark):
    rng = random.Random(0)
    sizes = [(node, rng.randint(5, 15)) for node in range(800)]
    edges = [
        (node, rng.randrange(20) * 40 + node % 40)
        for node in range(800)
        for _ in range(5)
    ]
    sharded_df = assign_shards(
        make_int64_df(spark, sizes, "doc_id", "size"),
        make_int64_df(spark, edges, "a", "b"),
        4,
        0.05,
        9,
    )
    rows = collect_rows(sharded_df)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert max(validate_and_measure_shards(rows, 4)) <= 1.05
    # Random assignment would cut three quarters of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


def test_splits_group_exceeding_shard_capacity(sliced_spark, tmp_path):
    rng = random.Random(1)
    texts = [random_text(rng, 20)] * 1500 + [random_text(rng, 20) for _ in range(3000)]
    docs = [
        *enumerate(texts),
        *make_edge_case_documents(5000),
        (None, "no id"),
        (None, "no id"),
        (1, texts[1]),
        (2, "other"),
    ]
    pq.write_table(
        pa.table(list(map(list, zip(*docs))), ["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    rows = collect_rows(jobs.balanced_shards(sliced_spark, tmp_path))
    assert len(rows) == len(docs)
    assert all(0.99 <= load <= 1.01 for load in validate_and_measure_shards(rows, 16))


def test_invalid_edges_and_sizes_do_not_affect_other_rows(spark):
    sizes = [(1, 1), (2, 1), (2, None), (None, 1), (None, 1), (3, 2), (4, 2)]
    edges = [(1, 2), (2, 1), (1, 1), (1, None), (3, 99), (98, 99)]
    docs_df = with_conflicting_columns(make_int64_df(spark, sizes, "doc_id", "size"))
    rows = collect_rows(
        assign_shards(docs_df, make_int64_df(spark, edges, "a", "b"), 2, slack=0.5)
    )
    assert validate_and_measure_shards(rows, 2) == [1, 1]
    assert len({row["shard"] for row in rows if row["doc_id"] in (1, 2)}) == 1
    assert {row["node"] for row in rows} == {"theirs"}


def test_job_colocates_duplicate_texts_in_balanced_shards(
    spark, sliced_spark, data_dir
):
    source_dir = data_dir / "sf0.01"
    texts = dict(read_sample_documents(source_dir))
    result_df = jobs.balanced_shards(spark, source_dir)
    rows = collect_rows(result_df)
    shards_by_text = defaultdict(set)
    for row in rows:
        text = texts.pop(row["doc_id"]).encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
        )
        shards_by_text[text].add(row["shard"])
    assert not texts
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(0.99 <= load <= 1.01 for load in validate_and_measure_shards(rows, 16))
    assert collect_tuples(
        jobs.balanced_shards(sliced_spark, source_dir)
    ) == collect_tuples(result_df)
