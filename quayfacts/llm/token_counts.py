"""Token counting with a unigram model, using a trie to share dynamic programming across prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a
trie of a batch's distinct pre-tokens, computes one forward score per node, and stores the token count
at each terminal. A document's count is a sum of lookups, so no shuffle is needed. Very long
pre-tokens share little work and are scored individually with the same algorithm.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from quayfacts.llm.batches import (
    flatten_bytes,
    dictionary_encode_parts,
    cache_per_worker,
    make_text_udf,
)
from quayfacts.llm.corpus import with_derived_columns

# Each trie level costs one pass regardless of its node count, so longer pre-tokens bypass the trie.
_TRIE_DEPTH = 1024

# Costs are packed integers: thousandths of a nat in the high bits and the token count in the low bits.
# This keeps sums exact. The minimum-cost path is the most likely one, with ties broken by fewest tokens.
_TOKEN_BITS = 16
_NO_PIECE = 1 << 60
_FALLBACK_PENALTY = 10.0

_TRIE_BYTES = 8 << 20
_SPACE, _NEWLINE = b" \n"


@dataclass(frozen=True)
class UnigramModel:
    """Vocabulary automaton. ``edges[i]``, encoded as ``state * 256 + byte``, is the transition to state ``i + 1``."""

    edges: pd.Index
    costs: np.ndarray

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> "UnigramModel":
        """Build a model from piece log-probabilities, with a low-probability fallback for each missing byte."""
        fallback = min(log_probabilities.values(), default=0.0) - _FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)}
        pieces.update(
            (piece.encode(), score) for piece, score in log_probabilities.items()
        )
        transitions: dict[int, int] = {}
        terminal_costs = {}
        for piece, score in pieces.items():
            state = 0
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminal_costs[state] = round(-1000 * score) << _TOKEN_BITS | 1
        costs = np.full(len(transitions) + 1, _NO_PIECE)
        costs[list(terminal_costs)] = list(terminal_costs.values())
        return cls(pd.Index(list(transitions)), costs)

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Add ``n_pretokens`` and ``n_tokens`` to ``docs``, using each text's most likely segmentation.

        As in SentencePiece, a space is prepended to the text. A pre-token is either a newline, or any
        leading spaces plus the text up to the next space or newline. Null and empty texts count as 0.
        """
        get_model = cache_per_worker(docs.sparkSession, lambda: self)
        names = ("n_pretokens", "n_tokens")

        def count_batch(texts: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(texts)
            boundaries = _pretoken_boundaries(data, offsets)
            pretokens, indices = dictionary_encode_parts(data, boundaries)
            token_offsets = lengths_to_offsets(
                get_model().terminal_counts(pretokens)[indices]
            )
            doc_starts = np.searchsorted(boundaries, offsets)
            return pa.StructArray.from_arrays(
                [np.diff(doc_starts), np.diff(token_offsets[doc_starts])], names
            )

        count_udf = make_text_udf(
            docs.sparkSession,
            count_batch,
            "n_pretokens long, n_tokens long",
            _TRIE_BYTES,
        )
        padded_text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
        return with_derived_columns(
            docs,
            count_udf(padded_text),
            lambda counts: {name: counts[name] for name in names},
        )

    def terminal_counts(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token. Pre-tokens must be non-empty but have no length limit."""
        is_long = pc.binary_length(pretokens).to_numpy() > _TRIE_DEPTH
        token_counts = np.zeros(len(pretokens), np.int64)
        token_counts[~is_long] = self._trie_counts(pretokens.filter(~is_long))
        if is_long.any():
            token_counts[is_long] = self._plain_counts(pretokens.filter(is_long))
        return token_counts

    def _plain_counts(self, pretokens: pa.Array) -> list[int]:
        """Count tokens in long pre-tokens byte by byte, tracking only the active partial matches.

        The counts may overflow ``_TOKEN_BITS``, so costs are widened using Python's arbitrary-precision integers.
        """
        transitions = {edge: state for state, edge in enumerate(self.edges.tolist(), 1)}
        costs = [
            None if cost == _NO_PIECE else cost >> _TOKEN_BITS << 64 | 1
            for cost in self.costs.tolist()
        ]
        token_counts = []
        for pretoken in pretokens.cast(pa.large_binary()).to_pylist():
            matches, forward = [], 0
            for byte in pretoken:
                matches.append((0, forward))
                previous_matches = matches
                matches = []
                forward = None
                for state, score in previous_matches:
                    if state := transitions.get(state * 256 + byte):
                        matches.append((state, score))
                        if (cost := costs[state]) is not None and (
                            forward is None or score + cost < forward
                        ):
                            forward = score + cost
            token_counts.append(forward % (1 << 64))
        return token_counts

    def _trie_counts(self, pretokens: pa.Array) -> np.ndarray:
        """Count tokens in short pre-tokens, scoring each common prefix once.

        After sorting, each trie node at a given depth is a run of adjacent pre-tokens, so the trie is
        built and scored level by level. Each node tracks its partial piece *matches*, each stored as an
        automaton state and the forward score at the start of the piece.
        """
        order = pc.sort_indices(pretokens).to_numpy()
        data, offsets = flatten_bytes(pretokens.take(order))
        token_counts = np.zeros(len(order), np.int64)
        active = np.arange(len(order))
        node = np.zeros(len(order), np.int64)
        match_offsets = np.array([0, 1])
        states = np.array([0])
        scores = np.array([0])
        for depth in count():
            if not len(active):
                return token_counts
            byte = data[offsets[active] + depth]
            is_new_node = run_start_mask(node, byte)
            parent = node[is_new_node]
            label = byte[is_new_node]
            node = np.cumsum(is_new_node) - 1

            match_counts = np.diff(match_offsets)[parent]
            match = concat_ranges(match_offsets[parent], match_counts)
            child = parent_indices(match_counts)
            states = self.edges.get_indexer(states[match] * 256 + label[child]) + 1
            valid = states > 0
            states = states[valid]
            scores = scores[match[valid]]
            starts = np.flatnonzero(run_start_mask(child[valid]))
            forward = np.minimum.reduceat(scores + self.costs[states], starts)

            states = np.insert(states, starts, 0)
            scores = np.insert(scores, starts, forward)
            match_offsets = np.append(starts + np.arange(len(starts)), len(states))
            is_terminal = offsets[active + 1] - offsets[active] == depth + 1
            token_counts[order[active[is_terminal]]] = forward[node[is_terminal]] % (
                1 << _TOKEN_BITS
            )
            active = active[~is_terminal]
            node = node[~is_terminal]


def load_sentencepiece_scores(model_file: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log-probabilities.

    BPE models store integer ranks instead. These are converted to probabilities using Zipf's law,
    so the resulting token counts only approximate the model's own.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", " "
        ): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def _pretoken_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = data == _SPACE
    is_newline = data == _NEWLINE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
