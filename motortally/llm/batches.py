"""NumPy views of the Arrow batches that tasks receive.

Sequences of different lengths are held as one flat array plus ``offsets``, where sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text handled at a time. Working memory is some twenty times this, or the longest single text.
SLICE_BYTES = 4 << 20
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))


class TokenizedTexts(NamedTuple):
    """The words of some texts, each word's first byte, and each text's offsets into the words."""

    values: pa.Array
    starts: np.ndarray
    offsets: np.ndarray


class TimeMajorLayout(NamedTuple):
    """Sequences laid out so that one array operation advances all of them by an element.

    ``order`` lists the sequences from longest to shortest. ``flat[positions]`` has first all their
    first elements, then all second ones, and so on; ``steps`` has one slice of it per step. The
    sequences still running at a step are always a prefix of ``order``.
    """

    order: np.ndarray
    positions: np.ndarray
    steps: list[slice]


def to_flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each sequence of a flat array, as an Arrow array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The sequence that each element of a flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices whose sizes sum to less than ``limit`` plus their last item's."""
    firsts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(first, end) for first, end in zip(firsts, [*firsts[1:], len(sizes)])]


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A batch of texts in parts of about ``limit`` bytes. No text is cut."""
    for part in slice_by_size(np.diff(to_flat_bytes(texts)[1]), limit):
        yield texts[part]


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_TABLE
) -> TokenizedTexts:
    """The maximal runs of the bytes for which the table ``word_bytes`` holds 1."""
    data, offsets = to_flat_bytes(texts)
    inside = np.frombuffer(data.tobytes().translate(word_bytes), np.bool_)
    joined = np.zeros(len(data) + 1, np.bool_)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    values = to_binary_array(data[inside], lengths_to_offsets(ends - starts))
    return TokenizedTexts(values, starts, np.searchsorted(starts, offsets))


def build_time_major_layout(starts: np.ndarray, lengths: np.ndarray) -> TimeMajorLayout:
    order = np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    edges = lengths_to_offsets(running)
    step = get_parent_indices(edges)
    positions = starts[order][np.arange(edges[-1]) - edges[step]] + step
    return TimeMajorLayout(
        order, positions, list(map(slice, edges[:-1].tolist(), edges[1:].tolist()))
    )
