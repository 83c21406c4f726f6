"""Remove exact and near-duplicate lines using a partition-based edit distance join.

Based on Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). Each line is split
into ``max_edits + 1`` segments, so any line within the edit threshold contains at least one of them
unchanged and near its original position. Lines are indexed by length and segment, and probe the index
with their substrings at those few positions. Only candidates that share a key are fetched and verified.

Identical lines are deduplicated first. Templated lines can share a segment without being similar, which
creates hot keys. Lines under a hot key are split again into short segments and reindexed by the rarest
ones. The remaining candidates are verified in tiles of bounded size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.llm.arrays import SpanHashes, mix64, parent_indices, concat_ranges
from quayfacts.llm.batches import (
    flatten_code_points,
    group_start_mask,
    to_list_array,
    map_groups,
    make_text_udf,
)
from quayfacts.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_doc_results,
    key_columns,
    bind_once,
    text_or_empty,
    shuffle_cleanup_scope,
)
from quayfacts.llm.edit_distance import within_edit_distance
from quayfacts.llm.tiles import split_hot_groups, assign_tiles
from quayfacts.operators.joins import join_groups, null_safe_semi_join
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize

# Length bucket width. Lines in a bucket share an index and segmentation, avoiding most cross-length probes.
LENGTHS_PER_INDEX = 16

# Target size of a short segment in characters. Long lines use larger segments to limit the segment count.
_SHORT_SEGMENT, _MAX_SHORT_SEGMENTS = 4, 64

# Sort key that defines a total order over the lines of a corpus.
_LINE_KEY = (*KEY, "line_number")
_WHITESPACE = " \t\r\f\v"
_HISTOGRAM_BINS = 32


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 32, block_lines: int = 512
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the removed line numbers to every row of ``docs``.

    Lines are split on line feeds, numbered from 0 and trimmed for comparison. A line is listed in
    ``exact_repeats`` if an identical line occurs earlier in the corpus, including in the same document.
    Otherwise, it is listed in ``near_repeats`` if an earlier line is within ``max_edits`` code point edits
    and both have at least ``min_chars`` characters. First occurrences and blank lines are always kept.

    Null text stays null, and duplicate rows get identical results. ``block_lines`` limits how many lines
    a task compares at once and does not affect the result.
    """

    def build_result_columns(doc_result: Column) -> dict[str, Column]:
        line_numbers = {
            name: F.coalesce(doc_result[name], F.array())
            for name in ("exact_repeats", "near_repeats")
        }
        return {"text": _remaining_text(doc_result), **line_numbers}

    return join_doc_results(
        docs,
        _find_duplicate_lines(docs, max_edits, min_chars, block_lines),
        build_result_columns,
    )


def deduplicate_doc_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 32, block_lines: int = 512
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows whose resulting text is blank or null."""
    duplicates = _find_duplicate_lines(docs, max_edits, min_chars, block_lines)
    deduplicated = join_doc_results(
        docs, duplicates, lambda doc_result: {"text": _remaining_text(doc_result)}
    )
    return deduplicated.where(F.btrim("text", F.lit(f"\n{_WHITESPACE}")) != "")


def index_keys(lines: pa.Array, max_edits: int, min_chars: int) -> pa.Array:
    """Return each line's segment keys, followed by its additional probe keys.

    The longer of two similar lines is the probe side. Some segment ``i`` is unchanged, with at most ``i``
    edits before it and the rest after it, which bounds its shift. If it is the last segment, no edits
    follow it, so that segment is anchored to the end of the line.
    """
    code_points, offsets = flatten_code_points(lines)
    hashes = SpanHashes(code_points)
    line_starts = offsets[:-1, None]
    lengths = np.diff(offsets)[:, None]
    unshifted = [(segment, 0) for segment in range(max_edits + 1)]
    shifted = [
        (i, shift)
        for i in range(max_edits)
        for shift in range(-min(i, max_edits - i), i + 1)
        if shift
    ]
    segment, shift = np.array(unshifted + shifted).T

    def compute_keys(bucket: np.ndarray) -> np.ndarray:
        size = np.maximum(bucket * LENGTHS_PER_INDEX, min_chars) // (max_edits + 1)
        starts = np.where(segment == max_edits, lengths - size, segment * size + shift)
        segment_hashes = hashes.of(
            line_starts + starts.clip(0, lengths),
            line_starts + (starts + size).clip(0, lengths),
        )
        return segment_hashes + mix64(bucket * (max_edits + 1) + segment)

    bucket = lengths // LENGTHS_PER_INDEX
    min_bucket = np.maximum(lengths - max_edits, min_chars) // LENGTHS_PER_INDEX
    key_mask = np.hstack([lengths >= min_chars, min_bucket < bucket]).repeat(
        len(segment), axis=1
    )
    keys = np.hstack([compute_keys(bucket), compute_keys(min_bucket)])
    return to_list_array(keys[key_mask].view(np.int64), key_mask.sum(axis=1))


def short_segment_keys(lines: pa.Array, max_edits: int, min_chars: int) -> pa.Array:
    """Return the short-segment keys (``segments``) and probe keys (``probes``) of each line.

    Lines must have at least ``min_chars`` characters. Among any ``max_edits + 1`` segments, at least one is
    unchanged, so a similar line of equal or greater length will probe it. A left shift requires a
    deletion, which the probing line must offset with an insertion.
    """
    code_points, offsets = flatten_code_points(lines)
    hashes = SpanHashes(code_points)
    lengths = np.diff(offsets)
    line_bucket = lengths // LENGTHS_PER_INDEX
    num_buckets = (
        1
        + line_bucket
        - np.maximum(lengths - max_edits, min_chars) // LENGTHS_PER_INDEX
    )

    def compute_keys(
        line_idx: np.ndarray, bucket: np.ndarray, shifts: np.ndarray
    ) -> pa.Array:
        min_length = np.maximum(bucket * LENGTHS_PER_INDEX, min_chars)
        size = np.minimum(
            np.maximum(min_length // _MAX_SHORT_SEGMENTS, _SHORT_SEGMENT),
            min_length // (max_edits + 1),
        )
        counts = lengths[line_idx] // size
        segment = concat_ranges(0, counts).repeat(len(shifts))
        line_idx, bucket, size = (
            values.repeat(counts * len(shifts)) for values in (line_idx, bucket, size)
        )
        starts = offsets[line_idx] + (
            segment * size + np.tile(shifts, counts.sum())
        ).clip(0, lengths[line_idx] - size)
        keys = hashes.of(starts, starts + size) + mix64(~(bucket << 32 | segment))
        return to_list_array(
            keys.view(np.int64), np.bincount(line_idx, minlength=len(lines))
        )

    segments = compute_keys(np.arange(len(lines)), line_bucket, np.array([0]))
    shifts = np.arange(-(max_edits // 2), max_edits + 1)
    probes = compute_keys(
        parent_indices(num_buckets),
        concat_ranges(line_bucket - num_buckets + 1, num_buckets),
        shifts,
    )
    return pa.StructArray.from_arrays([segments, probes], ["segments", "probes"])


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int, block_lines: int
) -> DataFrame:
    """Return the line numbers to remove for each ``KEY`` that has duplicate lines."""
    if not 0 <= max_edits <= min(LENGTHS_PER_INDEX, min_chars - 1):
        raise ValueError(
            f"max_edits must be below min_chars, and from 0 to {LENGTHS_PER_INDEX}."
        )
    spark = docs.sparkSession
    texts = docs.select(*key_columns(), "text")
    keys_udf = make_text_udf(
        spark,
        partial(index_keys, max_edits=max_edits, min_chars=min_chars),
        "array<long>",
    )
    with shuffle_cleanup_scope(spark):
        lines = materialize(
            texts.select(
                *KEY, F.posexplode(_split_lines()).alias("line_number", "line")
            )
            .withColumn("line", _trim_line(F.col("line")))
            .where("line != ''")
            .select(
                F.struct(*_LINE_KEY),
                F.unhex(F.md5("line")),
                F.octet_length("line"),
                keys_udf("line"),
            )
            .toDF("place", "digest", "bytes", "keys")
        )
        metadata_aggs = [F.first(column).alias(column) for column in ("bytes", "keys")]
        distinct_lines = materialize(
            lines.groupBy("digest").agg(
                F.min("place").alias("first"),
                F.count("*").alias("copies"),
                *metadata_aggs,
            )
        )
        duplicate_digests = distinct_lines.where("copies > 1").select("digest", "first")
        exact_duplicates = (
            lines.join(duplicate_digests, "digest")
            .where("place != first")
            .select("place.*")
        )
        members, hot_members = split_hot_groups(
            materialize(_find_key_collisions(distinct_lines, max_edits)),
            "key",
            block_lines,
        )
        if hot_members is not None:
            members = members.unionByName(
                materialize(
                    _rekey_by_rare_segments(hot_members, texts, max_edits, min_chars)
                )
            )
        tiles = _with_lines(assign_tiles(members, "key", block_lines), texts)
        verify = partial(_find_lines_with_earlier_match, max_edits=max_edits)
        near_duplicates = map_groups(
            tiles,
            ["key", "tile"],
            _LINE_KEY,
            "line",
            verify,
            f"{KEY_SCHEMA}, line_number int",
        )
        duplicates_by_kind = {
            "exact_repeats": exact_duplicates,
            "near_repeats": near_duplicates,
        }
        duplicates = union_all(
            *(
                df.withColumnRenamed("line_number", kind)
                for kind, df in duplicates_by_kind.items()
            )
        )
        line_number_aggs = [
            F.sort_array(F.collect_set(kind)).alias(kind) for kind in duplicates_by_kind
        ]
        return materialize(
            duplicates.groupBy(*KEY).agg(*line_number_aggs), lasting=True
        )


def _find_key_collisions(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the index entries and probes whose key occurs more than once, weighted by line size."""
    entries = distinct_lines.select(
        "first.*", "bytes", F.posexplode("keys").alias("position", "key")
    )
    shared_keys = entries.groupBy("key").count().where("count > 1")
    return join_groups(entries, shared_keys, ["key"], "left_semi").selectExpr(
        *_LINE_KEY,
        "key",
        "true AS probes",
        f"position <= {max_edits} AS indexed",
        "ceil(bytes / 1024) AS weight",
    )


def _rekey_by_rare_segments(
    hot_members: DataFrame, texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Rebuild index entries and probes for lines with hot keys, using the short segments rarest among them."""
    kernel = partial(short_segment_keys, max_edits=max_edits, min_chars=min_chars)
    keys_udf = make_text_udf(
        texts.sparkSession, kernel, "segments array<long>, probes array<long>"
    )
    member_cols = (*_LINE_KEY, "weight")
    lines = _with_lines(hot_members.select(*member_cols).distinct(), texts).distinct()
    keyed_lines = materialize(
        lines.select(*member_cols, keys_udf("line").alias("keys"))
    )
    segments, probes = (
        keyed_lines.selectExpr(*member_cols, f"explode(keys.{kind}) AS key")
        for kind in ("segments", "probes")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy(*_LINE_KEY).orderBy("count", "key")
    )
    entries = materialize(
        join_groups(segments, segments.groupBy("key").count(), ["key"])
        .withColumn("rarity", rarity_rank)
        .where(F.col("rarity") <= max_edits + 1)
        .selectExpr(*member_cols, "key", "true AS indexed")
    )
    return (
        union_all(
            entries,
            null_safe_semi_join(probes, entries, ["key"]).withColumn(
                "indexed", F.lit(False)
            ),
        )
        .groupBy(*member_cols, "key")
        .agg(F.lit(True).alias("probes"), F.max("indexed").alias("indexed"))
    )


def _with_lines(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member's ``line`` text, splitting each document only once."""
    non_key_cols = [column for column in members.columns if column not in KEY]
    members_by_doc = members.groupBy(*KEY).agg(
        F.collect_list(F.struct(*non_key_cols)).alias("wanted")
    )
    return (
        texts.join(members_by_doc, list(KEY))
        .select(*KEY, "wanted", _split_lines().alias("lines"))
        .select(*KEY, "lines", F.inline("wanted"))
        .select(
            *members.columns, _trim_line(F.get("lines", "line_number")).alias("line")
        )
    )


def _find_lines_with_earlier_match(
    members: pa.RecordBatch, max_edits: int
) -> pa.RecordBatch:
    """Return the ``_LINE_KEY`` of each line that matches at least one earlier line in its tile.

    An edit changes at most two character counts, so a histogram filter prunes most pairs before verification.
    """
    code_points, offsets = flatten_code_points(members["line"])
    lines = np.split(code_points, offsets[1:-1])
    row_indices = np.arange(len(members))
    bins = (
        parent_indices(np.diff(offsets)) * _HISTOGRAM_BINS
        + code_points % _HISTOGRAM_BINS
    )
    histograms = (
        np.bincount(bins, minlength=len(row_indices) * _HISTOGRAM_BINS)
        .reshape(len(row_indices), -1)
        .astype(np.int32)
    )
    is_probe, is_indexed = (
        members[flag].to_numpy(zero_copy_only=False) for flag in ("probes", "indexed")
    )
    tile_start = np.maximum.accumulate(
        row_indices * group_start_mask(members, ["key", "tile"])
    )
    line_start = np.maximum.accumulate(
        row_indices * group_start_mask(members, ["key", "tile", *_LINE_KEY])
    )
    is_duplicate = np.zeros(len(row_indices), bool)
    for i in np.flatnonzero(tile_start < line_start):
        earlier = slice(tile_start[i], line_start[i])
        is_candidate = (
            is_probe[earlier] & is_indexed[i] | is_indexed[earlier] & is_probe[i]
        )
        passes_filter = (
            np.abs(histograms[earlier] - histograms[i]).sum(axis=1) <= 2 * max_edits
        )
        is_duplicate[i] = any(
            within_edit_distance(lines[i], lines[j], max_edits)
            for j in row_indices[earlier][is_candidate & passes_filter]
        )
    return members.select(_LINE_KEY).filter(is_duplicate)


def _remaining_text(doc_result: Column) -> Column:
    """Return the text with the duplicate lines listed in ``doc_result`` removed."""

    def drop_duplicate_lines(lines: Column) -> Column:
        duplicate_indices = F.concat(
            doc_result["exact_repeats"], doc_result["near_repeats"]
        )
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicate_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    return F.when(doc_result.isNull(), F.col("text")).otherwise(
        bind_once(_split_lines(), drop_duplicate_lines)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))
