"""Tests that packing preserves token IDs exactly and places pieces like a naive first-fit algorithm."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quayfacts.llm import jobs, packing
from quayfacts.llm.encoding import (
    WordEncoder,
    read_tokenizer_definition,
    tokenizer_path,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_tuples

TOKENIZER_PATH = tokenizer_path(jobs.BYTE_TOKENIZER)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_pieces(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = np.array([*ids, 0], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        preceding = sequences[piece["sequence_id"]]
        assert (
            piece["offset"]
            == sum(other["length"] for other in preceding)
            <= capacity - piece["length"]
        )
        preceding.append(piece)
    return sequences


def test_tournament_tree_matches_linear_first_fit():
    rng = random.Random(0)
    tree = packing.TournamentTree(100)
    bin_usage = [0] * 1000
    for size in rng.choices(range(1, 101), k=1000):
        first_fit = next(
            index for index, used in enumerate(bin_usage) if used + size <= 100
        )
        assert tree.place(size) == (first_fit, bin_usage[first_fit])
        bin_usage[first_fit] += size


def test_word_encoder_matches_full_text_tokenization():
    rng = random.Random(0)
    encoder = WordEncoder(read_tokenizer_definition(TOKENIZER_PATH))
    parts = [*"    \n\n\t\r\0aZé漢😀1.'< \u0085  　́", "'s", "the", "<|endoftext|>"]
    for _ in range(3):
        texts = [
            None,
            *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(tokenizer_path("word_bpe_49k.json"))


def test_packs_every_token_exactly_once_on_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        *enumerate(random_text(rng, rng.randint(0, 30)) for _ in range(300)),
        *make_edge_case_documents(1000),
    ]
    rows += [
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (2000, random_text(rng, 30_000)),
    ]
    rows += [(2001, " a" * 63), (2002, " a" * 64)]
    pieces_df = packing.token_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)), TOKENIZER_PATH, 64, 0
    )
    packed_df = packing.pack(pieces_df, 64, groups=3)
    assert Counter(
        collect_tuples(packed_df, "doc_id", "start", "doc_tokens", "ids")
    ) == Counter(reference_pieces(rows, 64))
    sequences = validate_and_group_sequences(collect_rows(packed_df), 64)
    for row in collect_rows(packing.assemble(packed_df, 64, pad_id=7)):
        pieces = sequences.pop(row["sequence_id"])
        assert row["ids"] == b"".join(
            piece["ids"] for piece in pieces
        ) + b"\7\0\0\0" * (64 - sum(row["lengths"]))
        assert row["doc_ids"] == [piece["doc_id"] for piece in pieces]
    assert not sequences


def test_oversized_piece_raises_error(spark):
    pieces_df = spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length")
    with pytest.raises(PythonException, match="cannot be packed"):
        packing.pack(pieces_df, 8, groups=1).collect()


def test_job_packs_sample_data_with_little_padding(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    result_df = jobs.packed_sequences(spark, source_dir)
    expected = sorted(
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(read_sample_documents(source_dir), 1024)
    )
    assert (
        collect_tuples(result_df, "doc_id", "start", "doc_tokens", "ids_crc32")
        == expected
    )
    pieces = collect_rows(result_df)
    assert sum(piece["length"] for piece in pieces) > 0.99 * 1024 * len(
        validate_and_group_sequences(pieces, 1024)
    )
