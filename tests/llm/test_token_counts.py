"""Tests for token counts against a reference Viterbi segmentation of each full text."""

import random
from collections import Counter

import pytest
import sentencepiece

from quayfacts.llm import jobs
from quayfacts.llm.encoding import tokenizer_path
from quayfacts.llm.token_counts import UnigramModel, load_sentencepiece_scores
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support.results import collect_tuples


def reference_token_counts(rows, scores):
    costs = {
        bytes([byte]): round(-1000 * (min(scores.values()) - 10)) for byte in range(256)
    }
    costs.update(
        (piece.encode(), round(-1000 * score)) for piece, score in scores.items()
    )
    prefixes = {piece[:end] for piece in costs for end in range(1, len(piece) + 1)}
    for doc_id, text in rows:
        data = f" {text}".encode() if text else b""
        best = [(0, 0)] + [(float("inf"), 0)] * len(data)
        for start, (cost, num_tokens) in enumerate(best):
            for end in range(start + 1, len(data) + 1):
                if (piece := data[start:end]) not in prefixes:
                    break
                if piece in costs:
                    best[end] = min(best[end], (cost + costs[piece], num_tokens + 1))
        yield doc_id, best[-1][1]


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    pieces = (
        rng.choice(["", " "]) + "".join(rng.choices("abé", k=rng.randint(1, 4)))
        for _ in range(90)
    )
    # Integer scores produce many ties between segmentations.
    scores = {piece: -float(rng.randint(1, 6)) for piece in [*pieces, "  ", "   "]}
    rows = [
        *enumerate(
            random_text(rng, count, "aabbé \nx") for count in [*range(60), 40_000]
        ),
        *make_edge_case_documents(100),
    ]
    rows += [(None, "ab"), (1, "abé"), (1, "abé")]
    counts_df = UnigramModel.of(scores).count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert Counter(collect_tuples(counts_df, "doc_id", "n_tokens")) == Counter(
        reference_token_counts(rows, scores)
    )


def test_prefers_most_likely_segmentation_over_shortest(spark):
    model = UnigramModel.of(
        {" abc": -9.0, " a": -1.0, "b": -1.0, "c": -1.0, " ab": -2.0}
    )
    counts_df = model.count_tokens(
        make_documents_df(spark, [(1, "abc"), (2, "abc ab\nb"), (3, None)])
    )
    assert collect_tuples(counts_df, "doc_id", "n_pretokens", "n_tokens") == [
        (1, 1, 2),
        (2, 4, 5),
        (3, 0, 0),
    ]


def test_long_run_does_not_split_multibyte_characters(spark):
    counts_df = UnigramModel.of({" ": -1.0, "漢": -1.0}).count_tokens(
        make_documents_df(spark, [(1, "漢" * 100_000)])
    )
    assert collect_tuples(counts_df, "n_tokens") == [(100_001,)]


def test_long_run_is_single_pretoken_without_forced_token_boundaries(spark):
    rng = random.Random(1)
    pieces = ("".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(90))
    scores = {piece: -float(rng.randint(1, 6)) for piece in [*pieces, "   ", "cd"]}
    texts = [
        "".join(rng.choices("aabbéx", k=length)) for length in (5, 900, 3000, 150_000)
    ]
    texts += [("cd" * 2000)[:length] for length in (1022, 1023, 1024, 1025, 4000)] + [
        " " * 5000,
        texts[2],
    ]
    rows = [*enumerate(texts), (len(texts), f"ab {texts[2]} ba\n{texts[1] * 2}")]
    counts_df = UnigramModel.of(scores).count_tokens(make_documents_df(spark, rows))
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == list(
        reference_token_counts(rows, scores)
    )
    assert collect_tuples(counts_df, "doc_id", "n_pretokens") == list(
        enumerate([1] * len(texts) + [5])
    )


def test_job_matches_reference_and_approximates_sentencepiece(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    model_file = tokenizer_path(jobs.PIECE_TOKENIZER)
    rows = read_sample_documents(source_dir)
    counts = collect_tuples(jobs.token_counts(spark, source_dir), "doc_id", "n_tokens")
    assert counts == sorted(
        reference_token_counts(rows, load_sentencepiece_scores(model_file))
    )
    token_ids = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        [text for _, text in rows]
    )
    assert sum(count for _, count in counts) == pytest.approx(
        sum(map(len, token_ids)), rel=0.05
    )
