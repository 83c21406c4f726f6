"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are hashed into groups of a few thousand, which are packed independently. Spark sorts each
group's pieces by descending length, and a task assigns them in a single streaming pass. Its only state
is a tournament tree of the remaining capacity of each sequence.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayfacts.llm.arrays import split_spans
from quayfacts.llm.batches import (
    limit_arrow_batch_size,
    cache_per_worker,
    to_binary_array,
    with_columns,
)
from quayfacts.llm.corpus import text_or_empty
from quayfacts.llm.encoding import WordEncoder, read_tokenizer_definition

_ID_BYTES = 4

# A sequence id stores the group in the high bits and the index within that group in the low bits.
_SEQUENCE_BITS = 32


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in. Return the bin index and the item's offset in that bin."""
        if self._room[1] < size:
            self._double()
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves = len(bins)
        self._room = [0] * len(bins) + bins
        for node in range(len(bins) - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into pieces every ``capacity`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    and its ``ids`` as little-endian 32-bit integers. Null or empty text yields only ``eos_id``, and invalid
    UTF-8 bytes are replaced. Every row produces pieces, even if its id is null or duplicated.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(WordEncoder, read_tokenizer_definition(tokenizer_file)),
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            doc_idx, starts, ends = split_spans(offsets[:-1], offsets[1:], capacity)
            yield with_columns(
                batch.select(["doc_id"]).take(doc_idx),
                start=starts - offsets[doc_idx],
                length=ends - starts,
                doc_tokens=np.diff(offsets)[doc_idx],
                ids=to_binary_array(
                    ids.astype("<u4", copy=False),
                    _ID_BYTES * np.append(starts, len(ids)),
                ),
            )
            # Arrow's pool would otherwise retain enough unused memory to double the worker's footprint.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def choose_num_groups(docs: DataFrame, docs_per_group: int = 4096) -> int:
    """Return the number of packing groups. Larger groups reduce padding; smaller ones parallelize better."""
    return max(1, math.ceil(docs.count() / docs_per_group))


def pack(pieces: DataFrame, capacity: int, groups: int, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` of 1 to ``capacity``; any other length raises
    an error. Ties in length are broken by ``doc_id`` and ``start``. Groups are assigned by a hash seeded
    with ``seed``, and do not depend on how the input is partitioned.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, bins = None, None
        for batch in batches:
            placements = np.zeros((2, len(batch)), np.int64)
            for row, (group, length) in enumerate(
                zip(batch["group"].to_pylist(), batch["length"].to_pylist())
            ):
                if not 0 < (length or 0) <= capacity:
                    raise ValueError(
                        f"A piece of length {length} cannot be packed into {capacity} tokens."
                    )
                if group != current_group:
                    current_group = group
                    bins = TournamentTree(capacity)
                bin_idx, offset = bins.place(length)
                placements[:, row] = group << _SEQUENCE_BITS | bin_idx, offset
            yield with_columns(
                batch.select(["piece"]), sequence_id=placements[0], offset=placements[1]
            )

    pieces = pieces.drop("sequence_id", "offset")
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.struct("start", "length"))
    )
    group = F.pmod(doc_hash, F.lit(groups)).alias("group")
    sorted_pieces = (
        pieces.select(F.struct("*").alias("piece"), group, "length")
        .repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "piece.doc_id", "piece.start")
    )
    output_fields = [
        sorted_pieces.schema["piece"],
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    limit_arrow_batch_size(pieces.sparkSession)
    return sorted_pieces.mapInArrow(pack_partition, StructType(output_fields)).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build one row per sequence, with ``ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "piece.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        _ID_BYTES * capacity,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("piece"))
        .select("sequence_id", "piece.doc_id", "piece.length", padded_ids)
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )
