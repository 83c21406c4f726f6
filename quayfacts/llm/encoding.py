"""Encode documents with a byte-level BPE tokenizer, tokenizing each distinct word only once."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayfacts.llm.arrays import lengths_to_offsets
from quayfacts.llm.batches import flatten_bytes, dictionary_encode_parts

# UTF-8 leading bytes of letters and other characters that cannot be whitespace. The byte-level
# pre-tokenizer always splits before a space followed by one of these bytes.
_IS_WORD_START_BYTE = np.array(
    [bytes([byte]).isalpha() or byte >= 0xC3 for byte in range(256)]
)
_IS_WORD_START_BYTE[0xE1:0xE4] = False

_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 200


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Resolve ``filename`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def read_tokenizer_definition(tokenizer_file: str) -> str:
    """Return the JSON text of a ``tokenizers`` file after validating that it supports word-by-word encoding."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or any(
        map(config.get, ("normalizer", "truncation", "padding"))
    )
    spans_words = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if not splits_words or alters_text or spans_words:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer.")
    return definition


class WordEncoder:
    """Tokenizer wrapper that produces identical token ids using a size-bounded word cache."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._memory: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. The texts must be valid UTF-8."""
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_IS_WORD_START_BYTE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_indices = dictionary_encode_parts(data, boundaries)
        encoded = self._ids_of(words).take(word_indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. The cache is a list of batches to avoid copying as it grows."""
        cached_ids, hit_indices = [], []
        for batch in self._memory:
            word_indices = pc.index_in(batch["word"], words)
            cached_ids.append(batch["ids"].filter(word_indices.is_valid()))
            hit_indices.append(word_indices.drop_null().to_numpy())
        is_miss = np.ones(len(words), bool)
        for indices in hit_indices:
            is_miss[indices] = False
        new_batch = pa.record_batch(
            {
                "word": words.filter(is_miss),
                "ids": self._tokenize(words.filter(is_miss)),
            }
        )
        # No eviction: frequent words appear early, so words first seen after the cache fills matter least.
        if sum(batch.nbytes for batch in self._memory) < _CACHE_BYTES:
            self._memory.append(new_batch)
        order = np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_arrays([*cached_ids, new_batch["ids"]]).take(order)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in concatenated chunks, then recover word boundaries from token byte lengths."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        can_concat = (data[starts] == ord(" ")) & _IS_WORD_START_BYTE[
            data[np.minimum(starts + 1, offsets[1:] - 1)]
        ]
        can_concat[::_WORDS_PER_CALL] = False
        raw_bytes = data.tobytes()
        chunks = (
            raw_bytes[start:end].decode()
            for start, end in pairwise([*starts[~can_concat].tolist(), len(raw_bytes)])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), np.uint32
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
