"""Find repeated substrings in a corpus using a distributed suffix array.

Documents are partitioned into blocks of a few megabytes and split into segments (see ``segments``).
Suffixes that share a ``min_length``-byte prefix fall in segments with the same key, so each key
bucket holds complete suffix array intervals. Blocks and buckets exchange compressed messages twice:

1. Count keys. Each block sends a five-byte signature per segment and learns which keys occur more
   than once. Most are unique, and their text is pruned. A key shared by many distinct segments, as
   at the edge of a licence notice, is skewed; its segments are split into separately keyed windows.
2. Search. Each block deduplicates its remaining segments and sends them. The bucket finds the
   maximal repeats (see ``suffix_array``) and returns all their occurrences in each segment.

The corpus is shuffled once, and a bucket never receives more than one copy of a segment per block.
Hashes are used only for routing and matching compares the actual bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motortally.llm.batches import (
    to_flat_bytes,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_starts,
)
from motortally.llm.corpus import row_key, get_shuffle_partitions
from motortally.llm.parcels import PARCELS, ShuffleRouter
from motortally.llm.segments import Segmenter, Segments
from motortally.llm.suffix_array import PADDING_BYTE, find_maximal_repeats
from motortally.session import materialize

# Task memory is about 30 times the block size or the longest document, whichever is larger.
BLOCK_BYTES = 4 << 20

_MIN_BLOCK_BYTES = 1 << 16
_SUFFIXES_PER_SORT = 1 << 15
_SEGMENTS_PER_COPY = 1 << 17
_UNIQUE, _SHARED, _CROWDED = range(3)
# A signature's tag is 7 bits of the segment hash plus a "duplicated in this block" flag. A key is
# skewed (_CROWDED) once all 128 hash values are seen, which takes about 700 distinct segments.
_SIGNATURE_DTYPE = np.dtype([("key", "<u4"), ("tag", "u1")])
_TAG_VALUES = 128
_KEY_STATUS_DTYPE = np.dtype("u1")
_HIT_DTYPE = np.dtype(
    [("entry", "<u4"), ("start", "<u2"), ("length", "<u2"), ("first_doc", "<i8")]
)


class BlockRepeats(NamedTuple):
    """A block's rows, their concatenated texts, and the repeat occurrences found in them.

    Each occurrence has a ``row`` index, a ``start`` offset into ``data``, a ``length``, and
    ``first_doc``, the minimum document id in its repeat group across the whole corpus.
    """

    table: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first_doc: np.ndarray

    @property
    def doc_id(self) -> np.ndarray:
        return self.table["doc_id"].take(self.row).to_numpy()


def search_repeats(
    df: DataFrame,
    process_block: Callable[[BlockRepeats], pa.Table],
    schema: StructType | str,
    min_length: int,
    block_bytes: int = BLOCK_BYTES,
    every_group: bool = False,
) -> DataFrame:
    """Find the repeats in ``df`` and apply ``process_block`` to each block's results.

    ``df`` must have ``doc_id`` and non-null ``text`` columns. Unless ``every_group`` is set,
    occurrences within a segment that share a ``first_doc`` are merged. All three passes over the
    blocks are part of one query plan, so they reuse the same shuffle.
    """
    if not 2 <= min_length <= 1000:
        raise ValueError("the least length of a repeat must be from 2 to 1000 bytes")
    total_bytes, max_duplicate_bytes = _sizes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    router = ShuffleRouter.among(compute_block_count(total_bytes, cores, block_bytes))
    layout = _SearchLayout(min_length, router, every_group)
    num_partitions, row_hash = (
        min(router.parties, get_shuffle_partitions(df)),
        row_key(),
    )
    if max_duplicate_bytes > block_bytes:
        # Hashing cannot split duplicate rows, so add unique ids. Materialize to keep them stable
        # across retries.
        df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
        row_hash = F.xxhash64("serial")

    def group_round_robin(input_df: DataFrame, id_col: str = "receiver") -> GroupedData:
        """Assign groups to partitions round-robin; hashing so few ids would cause skew."""
        return input_df.repartitionById(num_partitions, F.col(id_col)).groupBy(id_col)

    def relay_if_needed(messages: DataFrame, item_dtype: np.dtype) -> DataFrame:
        if not router.has_relays:
            return messages
        return group_round_robin(messages).applyInArrow(
            lambda batch: router.relay(batch, item_dtype.itemsize), PARCELS
        )

    def group_by_block() -> GroupedData:
        block_id = F.pmod(row_hash, F.lit(router.parties)).cast("int")
        return group_round_robin(df.withColumn("block", block_id), "block")

    def emit_signatures(block: pa.Table) -> pa.Table:
        return _Block(block, layout).census()

    def emit_entries(block: pa.Table, key_statuses: pa.Table) -> pa.Table:
        return _Block(block, layout).offer(key_statuses)

    def classify_keys(messages: pa.Table) -> pa.Table:
        return _classify_signatures(messages, router)

    def find_hits(messages: pa.Table) -> pa.Table:
        return _match_entries(messages, layout)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        exchange = responses["exchange"].to_numpy()
        key_statuses = responses.filter(exchange == 1)
        hits = responses.filter(exchange == 2)
        return process_block(_Block(block, layout).repeats(key_statuses, hits))

    signatures = relay_if_needed(
        group_by_block().applyInArrow(emit_signatures, PARCELS), _SIGNATURE_DTYPE
    )
    key_statuses = relay_if_needed(
        group_round_robin(signatures).applyInArrow(classify_keys, PARCELS),
        _KEY_STATUS_DTYPE,
    )
    entries = (
        group_by_block()
        .cogroup(group_round_robin(key_statuses))
        .applyInArrow(emit_entries, PARCELS)
    )
    hits = relay_if_needed(
        group_round_robin(relay_if_needed(entries, layout.entry)).applyInArrow(
            find_hits, PARCELS
        ),
        _HIT_DTYPE,
    )
    responses = key_statuses.selectExpr("*", "1 AS exchange").union(
        hits.selectExpr("*", "2")
    )
    return (
        group_by_block()
        .cogroup(group_round_robin(responses))
        .applyInArrow(finalize_block, schema)
    )


def compute_block_count(
    total_bytes: int, cores: int, block_bytes: int = BLOCK_BYTES
) -> int:
    """Return the number of blocks to partition ``total_bytes`` of text into.

    A bucket receives a very common segment once from every block. Beyond a few terabytes, the block
    size therefore grows with the square root of the total, keeping that bucket within a block's size.
    """
    max_block_bytes = max(block_bytes, 3 * math.isqrt(total_bytes))
    return math.ceil(
        max(
            total_bytes / max_block_bytes,
            min(total_bytes / _MIN_BLOCK_BYTES, 2 * cores),
            1,
        )
    )


def _sizes(df: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the most bytes added by duplicates of any single row."""
    row_bytes = F.octet_length("text").cast("long") + 8
    sizes_by_key = df.groupBy(row_key()).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    duplicate_bytes = F.col("all") - F.col("one")
    return sizes_by_key.agg(
        F.zeroifnull(F.sum("all")), F.zeroifnull(F.max(duplicate_bytes))
    ).first()


@dataclass(frozen=True)
class _SearchLayout:
    """Configuration shared by blocks and buckets. There are ``post.parties`` of each."""

    min_length: int
    post: ShuffleRouter
    every_group: bool

    @property
    def entry(self) -> np.dtype:
        """The dtype of a segment sent to its bucket, with its minimum document id in the block."""
        width = self.min_length + self.min_length // 2
        segment_fields = [("key", ">u4"), ("bytes", "u1", (width,)), ("length", ">u2")]
        return np.dtype([("segment", segment_fields), ("first_doc", "<i8")])

    def bucket(self, key: np.ndarray) -> np.ndarray:
        """Map each key to a bucket by its top 24 bits; only its low 32 bits are transmitted."""
        return (key >> np.uint64(40)) * np.uint64(
            min(self.post.parties, 1 << 24)
        ) >> np.uint64(24)


class _Block:
    """The documents and segments of one block.

    Outgoing items are sorted by content, so every pass rebuilds the same lists regardless of row
    order and responses can refer to items by index.
    """

    def __init__(self, table: pa.Table, layout: _SearchLayout):
        self.table = table
        self.layout = layout
        self.post = layout.post
        self.number = table["block"][0].as_py()
        self.ids = table["doc_id"].fill_null(0).to_numpy()
        self.data, self.offsets = to_flat_bytes(table["text"])
        self.segmenter = Segmenter(self.data, self.offsets, layout.min_length)
        segments = self.segmenter.segments()
        self.segments = segments.where(
            table["doc_id"].is_valid().to_numpy()[segments.row]
        )

    def census(self) -> pa.Table:
        codes, counts = np.unique(self._mark_codes(), return_counts=True)
        signatures = np.empty(len(codes), _SIGNATURE_DTYPE)
        signatures["key"], signatures["tag"] = codes >> np.uint64(8), codes | (
            counts > 1
        )
        return self.post.send(self.number, codes >> np.uint64(40), signatures)

    def offer(self, key_statuses: pa.Table) -> pa.Table:
        buckets, entries, _ = self._entries(self._candidates(key_statuses))
        return self.post.send(self.number, buckets, entries)

    def repeats(self, key_statuses: pa.Table, hit_messages: pa.Table) -> BlockRepeats:
        candidates = self._candidates(key_statuses)
        buckets, _, entry_idx = self._entries(candidates)
        inbox = self.post.open(hit_messages, _HIT_DTYPE)
        hit_entry_idx = np.searchsorted(buckets, inbox.senders) + inbox.items["entry"]
        candidate_idx, hit_idx = _equi_join_indices(entry_idx, hit_entry_idx)
        hits = inbox.items[hit_idx]
        start = candidates.start[candidate_idx] + hits["start"]
        occurrences = (
            candidates.row[candidate_idx],
            start,
            hits["length"].astype(np.int64),
            hits["first_doc"],
        )
        return BlockRepeats(self.table, self.data, self.offsets, *occurrences)

    def _mark_codes(self) -> np.ndarray:
        key = self.segments.key
        content_hash = self.segments.content
        tag = content_hash & np.uint64(2 * _TAG_VALUES - 2)
        low_key = key & np.uint64(0xFFFFFFFF)
        return self.layout.bucket(key) << np.uint64(40) | low_key << np.uint64(8) | tag

    def _candidates(self, key_statuses: pa.Table) -> Segments:
        _, signature_idx = np.unique(self._mark_codes(), return_inverse=True)
        status = self.post.open(key_statuses, _KEY_STATUS_DTYPE).items[signature_idx]
        shared_segments = self.segments.where(status == _SHARED)
        skewed_windows = self.segmenter.single_windows(
            self.segments.where(status == _CROWDED)
        )
        return Segments(*map(np.concatenate, zip(shared_segments, skewed_windows)))

    def _entries(
        self, candidates: Segments
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate and sort by bucket; return buckets, entries and each candidate's entry index."""
        record_dtype = np.dtype(
            [("bucket", ">u4"), ("segment", self.layout.entry["segment"])]
        )
        (width,) = record_dtype["segment"]["bytes"].shape
        windows = sliding_window_view(
            np.append(self.data, np.zeros(width, np.uint8)), width
        )
        distinct = np.empty(0, record_dtype)
        entry_idx = np.empty(0, np.int64)
        for batch_start in range(0, len(candidates.row), _SEGMENTS_PER_COPY):
            batch = candidates.where(
                slice(batch_start, batch_start + _SEGMENTS_PER_COPY)
            )
            records = np.empty(len(batch.row), record_dtype)
            records["bucket"], segments = (
                self.layout.bucket(batch.key),
                records["segment"],
            )
            segments["key"], segments["bytes"] = batch.key, windows[batch.start]
            segments["length"] = lengths = batch.windows + self.layout.min_length - 1
            segments["bytes"][np.arange(width) >= lengths[:, None]] = PADDING_BYTE
            num_existing = len(distinct)
            distinct, inverse = _deduplicate_records(
                np.concatenate([distinct, records], dtype=record_dtype)
            )
            entry_idx = np.concatenate([inverse[entry_idx], inverse[num_existing:]])
        entries = np.empty(len(distinct), self.layout.entry)
        entries["segment"] = distinct["segment"]
        entries["first_doc"] = _min_by_group(
            entry_idx, self.ids[candidates.row], len(entries)
        )
        return distinct["bucket"].astype(np.int64), entries, entry_idx


def _classify_signatures(messages: pa.Table, router: ShuffleRouter) -> pa.Table:
    """Classify each signature's key as unique, shared or skewed, and reply to the sending block."""
    inbox = router.open(messages, _SIGNATURE_DTYPE)
    tags = inbox.items["tag"]
    keys, key_idx = np.unique(inbox.items["key"], return_inverse=True)
    is_shared = np.bincount(key_idx, 1 + (tags & 1)) > 1
    key_tag_codes = np.sort(key_idx * _TAG_VALUES + (tags >> 1))
    distinct_tag_counts = np.bincount(
        key_tag_codes[find_run_starts(key_tag_codes)] // _TAG_VALUES,
        minlength=len(keys),
    )
    status = np.select(
        [distinct_tag_counts == _TAG_VALUES, is_shared], [_CROWDED, _SHARED], _UNIQUE
    )
    return router.send(
        inbox.receiver, inbox.senders, status.astype(_KEY_STATUS_DTYPE)[key_idx]
    )


def _match_entries(messages: pa.Table, layout: _SearchLayout) -> pa.Table:
    """Send each block the repeats found in its entries, with each group's minimum document id."""
    inbox = layout.post.open(messages, layout.entry)
    segments, segment_idx = _deduplicate_records(inbox.items["segment"])
    first_doc = _min_by_group(segment_idx, inbox.items["first_doc"], len(segments))

    # Identical segments were deduplicated, so each segment's copies form a repeat group of their
    # own. If no other segment shares its key, that is the only possible match.
    hit_batches = [
        _build_hits(np.arange(len(segments)), 0, segments["length"], first_doc)
    ]
    run_starts = find_run_starts(segments["key"])
    run_lengths = np.diff(np.append(run_starts, len(segments)))
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    for key_slice in slice_by_size(
        run_lengths * (layout.min_length // 4 + 1), _SUFFIXES_PER_SORT
    ):
        batch_idx = concat_ranges(run_starts[key_slice], run_lengths[key_slice])
        lengths = segments["length"][batch_idx].astype(np.int64)
        repeats = find_maximal_repeats(
            segments["bytes"][batch_idx], lengths, layout.min_length
        )
        hit_segment_idx = batch_idx[repeats.string]
        min_doc_ids = np.minimum.reduceat(
            first_doc[hit_segment_idx], repeats.groups[:-1]
        )
        min_doc_ids = np.repeat(min_doc_ids, np.diff(repeats.groups))
        hits = _build_hits(hit_segment_idx, repeats.start, repeats.length, min_doc_ids)
        hit_batches.append(hits if layout.every_group else _merge_hits(hits))
    hits = np.concatenate(hit_batches)
    hits = (
        hits[np.argsort(hits["entry"], kind="stable")]
        if layout.every_group
        else _merge_hits(hits)
    )

    entry_idx, hit_idx = _equi_join_indices(segment_idx, hits["entry"])
    responses = hits[hit_idx]
    responses["entry"] = inbox.places()[entry_idx]
    return layout.post.send(inbox.receiver, inbox.senders[entry_idx], responses)


def _merge_hits(hits: np.ndarray) -> np.ndarray:
    """Merge hits with the same segment and ``first_doc``. Any two hits in a segment overlap."""
    hits = hits[np.lexsort((hits["first_doc"], hits["entry"]))]
    run_starts = find_run_starts(hits[["entry", "first_doc"]])
    start = np.minimum.reduceat(hits["start"], run_starts)
    end = np.maximum.reduceat(hits["start"] + hits["length"], run_starts)
    return _build_hits(
        hits["entry"][run_starts], start, end - start, hits["first_doc"][run_starts]
    )


def _build_hits(entry_idx: np.ndarray, *columns: np.ndarray | int) -> np.ndarray:
    hits = np.empty(len(entry_idx), _HIT_DTYPE)
    for name, values in zip(_HIT_DTYPE.names, (entry_idx, *columns)):
        hits[name] = values
    return hits


def _deduplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct records sorted bytewise, and each input record's index among them."""
    as_bytes = np.ascontiguousarray(records).view(f"S{records.itemsize}")
    _, first_idx, inverse = np.unique(as_bytes, return_index=True, return_inverse=True)
    return records[first_idx], inverse


def _min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, np.ascontiguousarray(values))
    return min_values


def _equi_join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of an equi-join on small integer keys."""
    counts = np.bincount(sorted_keys, minlength=keys.max(initial=-1) + 1)
    match_counts = counts[keys]
    return np.repeat(np.arange(len(keys)), match_counts), concat_ranges(
        lengths_to_offsets(counts)[keys], match_counts
    )
