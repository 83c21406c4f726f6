"""Document quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Each task trains on its own partition of the examples, and the optimizer states are averaged after
each epoch. A score is a single sparse dot product, so scoring a corpus requires no shuffle.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.llm.arrays import (
    LOWER_CASE,
    SpanHashes,
    mix64,
    nonzero_runs,
    lengths_to_offsets,
    parent_indices,
)
from quayfacts.llm.batches import flatten_bytes, make_text_udf
from quayfacts.llm.corpus import text_or_empty, shuffle_cleanup_scope
from quayfacts.scratch import materialize

_SPACE, _LOWER, _UPPER, _DIGIT, _SYMBOL = range(5)
_BYTE_CLASS = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASS[: ord(" ") + 1] = _SPACE
_BYTE_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASS[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = _LOWER

# Averaging slows convergence, so use only one task per this many examples.
_EXAMPLES_PER_WORKER = 2_000
_TEXTS_PER_STEP = 32


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute regularized weights from ``state``, whose rows are the sums of adjusted and of squared gradients."""
        grad_sums, sq_grad_sums = state
        thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one example."""
        grad_sums, sq_grad_sums = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_sq_grad_sums = sq_grad_sums + gradient**2
        state[0, features] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha * weights
        )
        state[1, features] = new_sq_grad_sums


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature. The first weight is the intercept."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column to ``docs`` with the predicted probability that the label is 1.

        The score depends only on the text. Null texts and texts without tokens get the intercept-only score.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            features, values, offsets = hashed_ngrams(
                texts, len(broadcast_weights.value)
            )
            return pa.array(
                _sigmoid(
                    np.add.reduceat(
                        broadcast_weights.value[features] * values, offsets[:-1]
                    )
                )
            )

        return docs.withColumn(
            "score", make_text_udf(docs.sparkSession, score_batch, "double")("text")
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 1 << 18,
    epochs: int = 4,
    max_workers: int = 16,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit a model to ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    At most ``max_examples`` labeled documents are used, sampled and ordered by a hash of their ids,
    so the model does not depend on how the inputs are partitioned. Null ids and labels are ignored.
    Duplicate ids are merged into one example with their mean label. With no examples, every text scores 0.5.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    labeled_texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    state = np.zeros((2, dimensions))
    with shuffle_cleanup_scope(docs.sparkSession):
        examples = materialize(
            labeled_texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
        )
        num_workers = min(
            max_workers, math.ceil(examples.count() / _EXAMPLES_PER_WORKER)
        )
        for _ in range(epochs if num_workers else 0):
            state = _train_epoch(examples, num_workers, state, optimizer)
    return QualityModel(optimizer.weights(state))


def hashed_ngrams(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize texts in CSR format, returning feature indices, values and row offsets.

    Features are token unigrams, token bigrams and token shape bigrams. Each value is the square root
    of the feature's relative frequency, so all texts have the same L2 norm. Feature 0 (the intercept) is always 1.
    """
    tokens, shapes, text_idx = _tokenize(texts)
    bigram_starts = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    bigrams = [
        mix64(mix64(symbols[bigram_starts]) + symbols[bigram_starts + 1])
        for symbols in (tokens, shapes)
    ]
    features = 1 + (np.concatenate([tokens, *bigrams]) % (dimensions - 1)).astype(
        np.int64
    )
    ngram_rows = np.concatenate(
        [text_idx, text_idx[bigram_starts], text_idx[bigram_starts]]
    )
    intercept_indices = np.arange(len(texts)) * dimensions
    flat_indices, counts = np.unique(
        np.concatenate([intercept_indices, ngram_rows * dimensions + features]),
        return_counts=True,
    )
    row_idx, features = np.divmod(flat_indices, dimensions)
    totals = np.where(
        features == 0, 1, np.bincount(ngram_rows, minlength=len(texts))[row_idx]
    )
    return features, np.sqrt(counts / totals), lengths_to_offsets(np.bincount(row_idx))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, shape and text index of every token. A token is a word or a run of symbols.

    The hash is ASCII case-insensitive. The shape generalizes to unseen words: it encodes the classes of
    the first and last bytes, and whether the token repeats either of the previous two.
    """
    data, offsets = flatten_bytes(texts)
    byte_class = _BYTE_CLASS.take(data)
    starts, ends = nonzero_runs(
        (byte_class != _SPACE).astype(np.uint8) + (byte_class == _SYMBOL), offsets
    )
    tokens = SpanHashes(LOWER_CASE.take(data)).of(starts, ends)
    text_idx = parent_indices(np.diff(np.searchsorted(starts, offsets)))
    is_repeat = np.zeros(len(tokens), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (tokens[lag:] == tokens[:-lag]) & (
            text_idx[lag:] == text_idx[:-lag]
        )
    return (
        tokens,
        (byte_class[starts] << 4 | byte_class[ends - 1] << 1 | is_repeat).astype(
            np.uint64
        ),
        text_idx,
    )


def _train_epoch(
    examples: DataFrame, num_workers: int, state: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(partition: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        for batch in partition.sort_by("draw").to_batches(_TEXTS_PER_STEP):
            features, values, offsets = hashed_ngrams(
                batch["text"], local_state.shape[1]
            )
            for label, (a, b) in zip(batch["label"].to_pylist(), pairwise(offsets)):
                optimizer.learn(local_state, features[a:b], values[a:b], label)
        return pa.table({"state": [local_state.astype(np.float32).tobytes()]})

    examples_by_worker = examples.withColumn(
        "worker", F.pmod("draw", F.lit(num_workers))
    ).groupBy("worker")
    states = [
        np.frombuffer(row.state, np.float32)
        for row in examples_by_worker.applyInArrow(
            train_partition, "state binary"
        ).collect()
    ]
    broadcast_state.destroy()
    return np.mean(states, axis=0, dtype=np.float64).reshape(state.shape)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
