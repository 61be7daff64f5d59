"""Batch byte-level BPE tokenization, with a cache so each distinct word is encoded only once.

A byte-level BPE tokenizer never merges across a boundary where whitespace follows non-whitespace.
Splitting there yields chunks, typically a space and a word, whose concatenated token ids exactly
match those of the full text. Chunks repeat so often in a corpus that caching them avoids most of
the tokenizer's work.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from motortally.llm.batches import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Cache capacity in chunks (about 60 bytes each). When it is exceeded, the newer half is evicted.
MAX_REMEMBERED = 1 << 20

_BYTES_PER_CALL = 1 << 12
_CUT_BEFORE = bytes(byte in b" \n" for byte in range(256))


def load_tokenizer(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON definition, by default from ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors do not need a copy of the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_standard_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or prefix space is supported"
        )
    return definition


class ChunkEncoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
        self.known = pa.array([], pa.binary())
        self.ids = np.empty(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, offsets = to_flat_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cache_indices = self._slots(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self.offsets[cache_indices]
        lengths = self.offsets[cache_indices + 1] - starts
        first_chunk_indices = np.searchsorted(chunk_offsets, offsets)
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[first_chunk_indices],
        )

    def _forget(self) -> None:
        """Evict the newest cache entries, since frequent chunks tend to be seen first."""
        num_retained = MAX_REMEMBERED // 2
        self.known, self.offsets = (
            self.known[:num_retained],
            self.offsets[: num_retained + 1],
        )
        self.ids = self.ids[: self.offsets[-1]]

    def _slots(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if len(self.known) > MAX_REMEMBERED:
            self._forget()
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[pc.index_in(self.known, chunks).fill_null(-1).to_numpy()] = (
            np.arange(len(self.known))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        if len(misses):
            new_chunks = chunks.take(misses)
            ids, end_offsets = self._tokenize(new_chunks)
            self.known = pa.concat_arrays([self.known, new_chunks])
            self.offsets = np.concatenate([self.offsets, len(self.ids) + end_offsets])
            self.ids = np.concatenate([self.ids, ids])
        return cache_indices

    def _tokenize(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks' token ids and each chunk's end offset into them.

        Adjacent chunks that BPE cannot merge are batched into a single tokenizer call.
        """
        data, offsets = to_flat_bytes(chunks)
        is_batch_start = ~_is_safe_boundary(data, offsets[:-1])
        is_batch_start[
            [batch.start for batch in slice_by_size(np.diff(offsets), _BYTES_PER_CALL)]
        ] = True
        batch_texts = to_binary_array(
            data, np.append(offsets[:-1][is_batch_start], len(data))
        ).cast(pa.string())
        encode = self.tokenizer.encode_batch_fast
        ids = np.concatenate(
            [
                np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
                for text in batch_texts.to_pylist()
            ]
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), offsets[1:]
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> ChunkEncoder:
    """Return the encoder for this worker process, so its chunk cache is reused across tasks."""
    return ChunkEncoder(definition)


def _find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk offsets: every text boundary, plus safe split points before whitespace."""
    is_boundary = np.append(
        np.frombuffer(data.tobytes().translate(_CUT_BEFORE), np.bool_), True
    )
    whitespace_positions = np.flatnonzero(is_boundary[:-1])
    is_boundary[whitespace_positions] = _is_safe_boundary(data, whitespace_positions)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_safe_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position is a space or line feed after a known non-whitespace character.

    In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
    """
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    follows_multibyte_non_space = (
        (prev1 >= 0x80) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    follows_non_space = ((prev1 > 0x20) & (prev1 < 0x80)) | follows_multibyte_non_space
    return follows_non_space & np.frombuffer(_CUT_BEFORE, np.bool_)[data[positions]]
