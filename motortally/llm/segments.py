"""Split texts into overlapping segments such that identical windows get the same key.

A window is ``min_length`` consecutive bytes of one text. Its anchor is its minimizer (Roberts et
al. 2004): the half-length substring with the smallest hash, taking the leftmost on a tie. The
anchor depends only on the window's bytes and is typically shared by about a dozen adjacent windows.
A segment is a run of windows with the same anchor, so it is at most 1.5 times the window length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from motortally.llm.batches import concat_ranges, find_run_starts

# Positions hashed per chunk, small enough for the working arrays to fit in the CPU cache.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


class Segments(NamedTuple):
    """Per-segment arrays of row index, start offset, window count, anchor hash and content hash."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    content: np.ndarray

    def where(self, selector: np.ndarray | slice) -> Segments:
        return Segments(*(column[selector] for column in self))


class Segmenter:
    """Splits the texts concatenated in ``data`` into segments."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_length: int):
        self.offsets = offsets
        self.min_length = min_length
        self.slack = min_length // 2
        self.hashes = _hash_substrings(data, min_length - self.slack)

    def segments(self) -> Segments:
        change_points, anchors = self._anchor_changes()
        last_window_starts = self.offsets[1:] - self.min_length
        boundaries = np.sort(
            np.concatenate(
                [change_points, self.offsets, np.maximum(last_window_starts + 1, 0)]
            )
        )
        start = boundaries[:-1]
        window_counts = np.diff(boundaries)
        row = np.searchsorted(self.offsets[:-1], start, side="right") - 1
        is_valid = (window_counts > 0) & (start <= last_window_starts[row])
        row = row[is_valid]
        start = start[is_valid]
        window_counts = window_counts[is_valid]
        key = _mix_hashes(
            self.hashes[
                anchors[np.searchsorted(change_points, start, side="right") - 1]
            ]
        )
        return Segments(
            row, start, window_counts, key, self._content(start, window_counts)
        )

    def single_windows(self, segments: Segments) -> Segments:
        """Split ``segments`` into single-window segments, each keyed by its content hash."""
        start = concat_ranges(segments.start, segments.windows)
        content_hash = self._content(start, 1)
        row = np.repeat(segments.row, segments.windows)
        return Segments(row, start, np.ones_like(start), content_hash, content_hash)

    def _content(
        self, start: np.ndarray, window_counts: np.ndarray | int
    ) -> np.ndarray:
        """Hash each segment's prefix and suffix, which together with its anchor cover all of it."""
        return _mix_hashes(
            self.hashes[start] * _GOLDEN
            + self.hashes[start + window_counts - 1 + self.slack]
        )

    def _anchor_changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor changes, and each new anchor's offset."""
        change_points = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        positions = np.arange(_STRIDE + self.slack, dtype=np.uint64)
        for chunk_start in range(0, len(self.hashes) - self.slack, _STRIDE):
            hashes = self.hashes[chunk_start : chunk_start + _STRIDE + self.slack]
            minimizers = hashes & ~_POSITION_MASK | positions[: len(hashes)]
            for shift in _get_doubling_shifts(self.slack + 1):
                minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            run_starts = find_run_starts(minimizers)
            change_points.append(chunk_start + run_starts)
            anchors.append(
                chunk_start + (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
            )
        change_points = np.concatenate(change_points)
        anchors = np.concatenate(anchors)
        run_starts = find_run_starts(anchors)
        return change_points[run_starts], anchors[run_starts]


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the ``width``-byte substring starting at each position."""
    hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for chunk_start in range(0, len(hashes), _STRIDE):
        chunk = data[chunk_start : chunk_start + _STRIDE + width - 1].astype(np.uint64)
        for level, shift in enumerate(_get_doubling_shifts(width)):
            chunk = (
                chunk[:-shift] * np.uint64(pow(int(_GOLDEN), 3**level, 2**64))
                + chunk[shift:]
            )
        hashes[chunk_start : chunk_start + _STRIDE] = chunk * _MIXER
    return hashes


def _get_doubling_shifts(width: int) -> list[int]:
    """Return the shifts for computing a sliding aggregate over ``width`` elements by doubling."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIXER
    return values ^ values >> np.uint64(29)
