"""Exact substring deduplication: remove repeated passages using a distributed suffix array.

A *window* is a suffix truncated to the minimum repeat length. Its *bucket* is its minimizer, the q-gram
with the smallest hash. Identical windows share a bucket, as do most adjacent ones, so a text's suffixes
are shuffled as *pieces*: runs of a few dozen consecutive windows with the same bucket.

Pieces are first shuffled without their content. A non-periodic piece that is alone in its bucket has no
repeats, and a piece with an exact duplicate is repeated in full. For the remaining buckets, content is
fetched once per distinct piece and sorted by bucket-pointer refinement. Buckets too large for a single
task are first repartitioned by longer q-grams.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.llm.arrays import SpanHashes, split_spans, run_start_mask
from quayfacts.llm.batches import flatten_bytes, map_groups, map_slices, with_columns
from quayfacts.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_doc_results,
    key_columns,
    text_or_empty,
    shuffle_cleanup_scope,
)
from quayfacts.llm.suffixes import repeated_starts
from quayfacts.operators.joins import join_groups
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize

# A segment is a whole document or a slice of one starting at a byte offset. Each piece belongs to a segment.
_SEGMENT_KEY = (*KEY, "offset")
_PIECES_SCHEMA = f"{KEY_SCHEMA}, offset long, copies long, start long, end long, bucket long, digest long, periodic boolean"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Return every row of ``docs`` with its repeated ``spans`` and the remaining bytes as ``kept``.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that also occurs
    at any other position in any row, including overlapping positions. All occurrences are removed, even
    those in duplicate rows. Spans are the maximal runs of such bytes, as sorted ``[start, end)`` ranges.
    They may split a multi-byte character, so ``kept`` is binary. Texts shorter than ``min_bytes`` are
    unchanged, and null is treated as empty.

    ``bucket_bytes`` limits how much data a task sorts at once. It has no effect on the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    content = text_or_empty().cast("binary")
    segment_defaults = {
        "offset": F.lit(0).cast("long"),
        "copies": F.lit(1).cast("long"),
    }
    segments = docs.select(*key_columns(), content.alias("content")).withColumns(
        segment_defaults
    )
    with shuffle_cleanup_scope(docs.sparkSession):
        covered_ranges = _find_covered_ranges(
            segments, min_bytes, (1 + min_bytes // 3, min_bytes), bucket_bytes
        )
        doc_spans = materialize(_merge_ranges(covered_ranges), lasting=True)

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        spans = F.coalesce(doc_result["spans"], F.array())
        return {
            "spans": spans,
            "kept": F.arrow_udf(_remove_spans, "binary")(
                content, spans["start"], spans["end"]
            ),
        }

    return join_doc_results(docs, doc_spans, build_output_columns)


def _find_covered_ranges(
    segments: DataFrame, window: int, gram_sizes: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover all repeated windows in the segments."""
    gram, *longer_gram_sizes = gram_sizes
    pieces = materialize(
        map_slices(
            segments,
            "content",
            partial(_split_into_pieces, window=window, gram=gram),
            _PIECES_SCHEMA,
        )
    )
    total_copies = F.sum("copies").alias("copies")
    shared_buckets = (
        pieces.groupBy("bucket")
        .agg(F.expr("sum(copies + int(periodic)) > 1 AS shared"))
        .where("shared")
    )
    candidates = materialize(
        join_groups(pieces, shared_buckets, ["bucket"], "left_semi")
    )
    location_aggs = [
        F.first(column).alias(column) for column in (*_SEGMENT_KEY, "start", "end")
    ]
    distinct_pieces = materialize(
        candidates.groupBy("bucket", "digest").agg(total_copies, *location_aggs)
    )
    duplicate_pieces = join_groups(
        candidates,
        distinct_pieces.where("copies > 1"),
        ["bucket", "digest"],
        "left_semi",
    )
    unresolved = materialize(
        _with_contents(_filter_unresolved_buckets(distinct_pieces), segments)
    )
    is_oversized = F.col("load") > bucket_bytes if longer_gram_sizes else F.lit(False)
    sortable = unresolved.where(~is_oversized).drop("load", "copies")
    find_repeats = partial(_repeated_ranges, window=window)
    range_dfs = [
        duplicate_pieces.selectExpr(
            *KEY, "offset + start AS start", "offset + end AS end"
        ),
        map_groups(
            sortable,
            ["bucket"],
            [],
            "content",
            find_repeats,
            f"{KEY_SCHEMA}, start long, end long",
        ),
    ]
    oversized = unresolved.where(is_oversized).select(*segments.columns)
    if not oversized.isEmpty():
        range_dfs.append(
            _find_covered_ranges(
                oversized.repartition(*_SEGMENT_KEY),
                window,
                longer_gram_sizes,
                bucket_bytes,
            )
        )
    return union_all(*range_dfs)


def _split_into_pieces(
    segments: pa.RecordBatch, window: int, gram: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(segments["content"])
    buckets = _sliding_minimum(SpanHashes(data).sliding(gram), window - gram + 1)
    past_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(buckets)] = run_start_mask(buckets)
    is_boundary[offsets] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    # Cap the piece length, since periodic text stays in the same bucket indefinitely.
    _, starts, stops = split_spans(boundaries[:-1], boundaries[1:], 2 * window)
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < past_last_window[segment_idx]
    segment_idx, starts, ends = (
        segment_idx[in_bounds],
        starts[in_bounds],
        stops[in_bounds] + window - 1,
    )
    text = data.tobytes()
    pieces = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    return with_columns(
        segments.select([*_SEGMENT_KEY, "copies"]).take(segment_idx),
        start=starts - offsets[segment_idx],
        end=ends - offsets[segment_idx],
        bucket=buckets[starts].view(np.int64),
        digest=np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64).view(
            np.int64
        ),
        # If a piece has two identical windows, the substring where all its windows overlap occurs again later.
        periodic=np.array(
            [
                piece[-window:window] in piece[len(piece) - window + 1 :]
                for piece in pieces
            ],
            bool,
        ),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _filter_unresolved_buckets(distinct_pieces: DataFrame) -> DataFrame:
    """Return the pieces of buckets with at least one non-duplicated piece, adding the bucket's byte size as ``load``."""
    bucket_stats = distinct_pieces.groupBy("bucket").agg(
        F.expr("min(copies) AS fewest"), F.expr("sum(end - start) AS load")
    )
    return join_groups(distinct_pieces, bucket_stats.where("fewest = 1"), ["bucket"])


def _with_contents(pieces: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract each piece's content from its parent segment and return the pieces as new segments."""
    piece = F.struct("bucket", "load", "copies", "start", "end")
    pieces_by_segment = pieces.groupBy(*_SEGMENT_KEY).agg(
        F.collect_list(piece).alias("piece")
    )
    piece_contents = F.arrow_udf(_extract_spans, "array<binary>")(
        "content", "piece.start", "piece.end"
    )
    return (
        segments.join(pieces_by_segment, list(_SEGMENT_KEY))
        .select(*_SEGMENT_KEY, "piece", piece_contents.alias("content"))
        .select(*_SEGMENT_KEY, F.inline(F.arrays_zip("piece", "content")))
        .selectExpr(
            *KEY,
            "offset + piece.start AS offset",
            "piece.bucket",
            "piece.load",
            "piece.copies",
            "content",
        )
    )


def _repeated_ranges(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(pieces["content"])
    starts = repeated_starts(data, offsets, window)
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = run_start_mask(piece_idx, starts - np.arange(len(starts)))
    starts += (pieces["offset"].to_numpy() - offsets[:-1])[piece_idx]
    keys = pieces.select(KEY).take(piece_idx[is_run_start])
    return with_columns(
        keys, start=starts[is_run_start], end=starts[np.roll(is_run_start, -1)] + window
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into maximal spans.

    Starts and ends are sorted independently; there is a gap wherever an end precedes the next start.
    """
    bounds = [
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "end")
    ]
    return (
        ranges.groupBy(*KEY)
        .agg(*bounds)
        .selectExpr(
            *KEY,
            "filter(starts, (start, i) -> coalesce(get(ends, i - 1) < start, true)) AS start",
            "filter(ends, (stop, i) -> coalesce(stop < get(starts, i + 1), true)) AS end",
        )
        .select(*KEY, F.arrays_zip("start", "end").alias("spans"))
    )


def _extract_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(contents.to_pylist(), starts.to_pylist(), ends.to_pylist())
    return pa.array(
        [[text[a:b] for a, b in zip(*bounds)] for text, *bounds in rows],
        pa.list_(pa.binary()),
    )


def _remove_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(contents.to_pylist(), starts.to_pylist(), ends.to_pylist())
    gaps = (
        (text[a:b] for a, b in zip([0, *ends], [*starts, None]))
        for text, starts, ends in rows
    )
    return pa.array([b"".join(parts) for parts in gaps], pa.binary())
