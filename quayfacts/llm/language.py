"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are interleaved
with one bit per language in every cell, so the bitwise AND of an n-gram's cells is a bitmask of the
languages that contain it. The predicted language is the one with the highest hit rate after correcting
for its filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayfacts.llm.arrays import SpanHashes, lengths_to_offsets, concat_ranges
from quayfacts.llm.batches import (
    flatten_code_points,
    map_slices,
    cache_per_worker,
    make_text_udf,
)
from quayfacts.llm.corpus import with_derived_columns, shuffle_cleanup_scope
from quayfacts.scratch import materialize

UNDETERMINED = "und"

# Longer n-grams are more discriminative; shorter ones cover texts of only a word or two.
ORDERS = (3, 5)

# When counting n-grams, the low bits of each hash store the language id.
_LANGUAGE_BITS = 10
MAX_LANGUAGES = 1 << _LANGUAGE_BITS

# Double hashing: probe ``i`` reads cell ``first + i * step``, both taken from the high bits of the hash.
_NUM_PROBES = 3
_FIRST_SHIFT, _STEP_SHIFT = 40, 16
_MAX_CELL_BITS = 64 - _STEP_SHIFT

# This many cells per n-gram gives a false positive rate of about 3%.
_CELLS_PER_NGRAM = 8
_MIN_CELL_BITS = 22

_SPACE = ord(" ")
_COUNTING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``i`` is stored in bit ``i % 8`` of row ``i // 8`` of ``cells``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns to ``docs``, based only on each row's text.

        The score is the estimated fraction of the text's n-grams that belong to the predicted language.
        Ties are broken alphabetically. Texts that are null or have no letters get ``und`` with score 0,
        as do all texts if the model has no languages.
        """
        prediction = self._verdict(docs.sparkSession)
        return with_derived_columns(
            docs,
            prediction,
            lambda result: {name: result[name] for name in ("lang_pred", "score")},
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.2) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score`` for a known language, adding no columns."""
        prediction = self._verdict(docs.sparkSession)
        return docs.where(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return hit rates per text and language, corrected for false positives, and n-gram counts per text."""
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts), np.int64)
        for hashes, counts in _hash_ngrams(texts):
            totals += counts
            starts = lengths_to_offsets(counts)[:-1][counts > 0]
            masks = self._languages_containing(hashes)
            for lang_id in range(len(self.languages)):
                is_hit = masks[lang_id // 8] >> lang_id % 8 & 1
                hits[counts > 0, lang_id] += np.add.reduceat(
                    is_hit, starts, dtype=np.int32
                )
        fp_rates = self.false_positive_rates
        return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        ), totals

    def _languages_containing(self, hashes: np.ndarray) -> np.ndarray:
        cell_mask = self.cells.shape[1] - 1
        first = hashes >> _first_shift(cell_mask.bit_length())
        step = hashes >> _STEP_SHIFT | 1
        probed_cells = [
            self.cells.take((first + probe * step) & cell_mask, axis=1)
            for probe in range(_NUM_PROBES)
        ]
        return np.bitwise_and.reduce(probed_cells)

    def _verdict(self, spark: SparkSession) -> Column:
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        get_filters = cache_per_worker(spark, lambda: self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            hit_rates, totals = get_filters().shares(texts)
            labels = pa.array([UNDETERMINED, *get_filters().languages])
            label_indices = np.where(totals > 0, 1 + hit_rates.argmax(axis=1), 0)
            scores = pa.array(hit_rates.max(axis=1).clip(0, 1))
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), scores], ["lang_pred", "score"]
            )

        return make_text_udf(spark, predict_batch, "lang_pred string, score double")(
            "text"
        )


def train(
    docs: DataFrame, *, min_ratio: float = 0.25, cell_bits: int | None = None
) -> LanguageFilters:
    """Build the filters from the n-grams of all rows with a non-null ``lang``. Rows are not deduplicated.

    In a large corpus, quotations leak n-grams into every language. A language's filter therefore includes
    an n-gram only if its relative frequency is at least ``min_ratio`` times that in any other language.
    There is no minimum count, since text in a large alphabet consists mostly of rare n-grams. Instead, the
    filters have ``2 ** cell_bits`` cells, sized by default for the language with the most distinct n-grams.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    if cell_bits is not None and cell_bits > _MAX_CELL_BITS:
        raise ValueError(f"cell_bits can be at most {_MAX_CELL_BITS}.")
    labelled_docs = docs.select("lang", "text").dropna()
    lang_rows = (
        labelled_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    languages = tuple(sorted(row.lang for row in lang_rows))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    with shuffle_cleanup_scope(docs.sparkSession):
        counts = materialize(_ngram_counts(labelled_docs, languages))
        if cell_bits is None:
            cell_bits = _choose_cell_bits(counts)
        filter_words = _build_filter_words(
            _select_characteristic_ngrams(counts, min_ratio), cell_bits
        ).toArrow()
    lang_ids, word_indices, bits = (
        column.to_numpy() for column in filter_words.columns
    )
    cells = np.zeros((-(-len(languages) // 8), 1 << cell_bits), np.uint8)
    fp_rates = np.zeros(len(languages))
    for lang_id in range(len(languages)):
        packed = np.zeros(cells.shape[1] // 64, "<i8")
        packed[word_indices[lang_ids == lang_id]] = bits[lang_ids == lang_id]
        is_set = np.unpackbits(packed.view(np.uint8), bitorder="little")
        cells[lang_id // 8] |= is_set << lang_id % 8
        fp_rates[lang_id] = is_set.mean() ** _NUM_PROBES
    return LanguageFilters(languages, cells, fp_rates)


def _ngram_counts(labelled_docs: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        keys = [
            hashes & -MAX_LANGUAGES | np.repeat(lang_ids, counts)
            for hashes, counts in _hash_ngrams(batch["text"])
        ]
        return pa.record_batch(
            pc.value_counts(pa.chunked_array(keys)).flatten(), names=["key", "count"]
        )

    key = F.col("key")
    return (
        map_slices(
            labelled_docs,
            "text",
            count_ngrams,
            "key long, count long",
            _COUNTING_SLICE_BYTES,
        )
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .select(
            key.bitwiseAND(-MAX_LANGUAGES), key.bitwiseAND(MAX_LANGUAGES - 1), "count"
        )
        .toDF("gram", "language", "count")
    )


def _choose_cell_bits(counts: DataFrame) -> int:
    max_ngrams = max(
        (row["count"] for row in counts.groupBy("language").count().collect()),
        default=1,
    )
    return max(_MIN_CELL_BITS, (max_ngrams * _CELLS_PER_NGRAM - 1).bit_length())


def _first_shift(cell_bits: int) -> int:
    """Return a right shift that leaves enough hash bits to address every cell."""
    return min(_FIRST_SHIFT, 64 - cell_bits)


def _select_characteristic_ngrams(counts: DataFrame, min_ratio: float) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("share", F.col("count") / F.col("total"))
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .where(F.col("share") >= min_ratio * F.col("top_share"))
    )


def _build_filter_words(ngrams: DataFrame, cell_bits: int) -> DataFrame:
    """Build each language's Bloom filter as 64-bit words, omitting all-zero words."""
    cell_expr = f"((gram >> {_first_shift(cell_bits)}) + probe * ((gram >> {_STEP_SHIFT}) | 1)) & {(1 << cell_bits) - 1}"
    return (
        ngrams.selectExpr(
            "language", "gram", f"explode(sequence(0, {_NUM_PROBES - 1})) AS probe"
        )
        .selectExpr("language", f"{cell_expr} AS cell")
        .groupBy("language", F.expr("cell >> 6 AS word"))
        .agg(F.expr("bit_or(1L << int(cell & 63)) AS bits"))
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated n-gram hashes and per-text n-gram counts for each order in ``ORDERS``."""
    letters, offsets = _normalize_letters(texts)
    span_hashes = SpanHashes(letters)
    lengths = np.diff(offsets)
    for order in ORDERS:
        counts = np.maximum(lengths - order + 1, 0)
        is_valid_start = np.ones(len(letters), bool)
        is_valid_start[concat_ranges(offsets[:-1] + counts, lengths - counts)] = False
        ngram_hashes = span_hashes.sliding(order).view(np.int64)
        yield ngram_hashes[is_valid_start[: len(ngram_hashes)]], counts


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad both ends with a space, and collapse each run of non-letters to one space."""
    code_points, offsets = flatten_code_points(texts)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    char_map[distinct_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, distinct_points)
    ]
    padded = np.insert(char_map[code_points], np.repeat(offsets, 2)[1:-1], _SPACE)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_letter = padded != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return padded[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
