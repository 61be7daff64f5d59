"""Find full-length maximal repeats and all of their occurrences.

``repeat_search`` sorts suffixes only up to the end of their segments. That is enough to identify
the repeated bytes and the windows where a maximal repeat can start: those whose occurrences differ
in the preceding byte. This module extends only the suffixes at those windows, up to the end of the
enclosing repeated span. Spark deduplicates and sorts them, then a stack-based scan of the sorted
stream enumerates the longest common prefix (LCP) intervals and keeps the left-diverse ones.

The scan holds one suffix and the open intervals in memory. The output can be large: a run of n
identical characters has n maximal repeats with n^2 / 2 occurrences, which is why repeat removal
does not enumerate them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from motortally.llm.batches import to_binary_array, concat_ranges
from motortally.llm.corpus import select_id_and_text
from motortally.llm.repeat_search import BLOCK_BYTES, BlockRepeats, search_repeats
from motortally.llm.repeats import MIN_REPEAT_LENGTH, merge_spans
from motortally.operators.joins import join_lookup
from motortally.session import materialize

# Sentinel for the byte before the start of a text. Treated as unequal to every byte and to itself.
_NO_BYTE = -1
_REPEAT_STARTS_SCHEMA = (
    "window BINARY, doc_id LONG, start LONG, reach LONG, before LONG"
)
# Each row is a suffix's rank within its window or, if length is set, an interval of those ranks.
_SCAN_RESULT_SCHEMA = """
    window BINARY, rank LONG, digest STRING, end LONG, length LONG, occurrences LONG,
    first_doc_id LONG
"""
_ROWS_PER_BATCH = 10_000


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all occurrences of cross-document maximal repeats of at least ``min_length`` bytes.

    Output columns are ``group_id``, ``length``, ``occurrences``, ``first_doc_id``, ``doc_id`` and
    ``start``, with lengths and offsets in bytes. Nested and overlapping repeats form separate
    groups. The occurrences outside each group's first document cover exactly the bytes that
    ``annotate_repeats`` removes. Null and empty texts have no repeats, rows with a null ID are
    dropped, and rows with the same ID are assumed to have the same text.
    """
    texts = select_id_and_text(documents)
    find_starts = partial(_find_repeat_starts, min_length=min_length)
    starts = search_repeats(
        texts,
        find_starts,
        _REPEAT_STARTS_SCHEMA,
        min_length,
        block_bytes,
        every_group=True,
    )
    starts = materialize(starts.distinct())
    min_max_aggs = [
        agg_func(col_name).alias(f"{prefix}_{col_name}")
        for col_name in ("before", "doc_id")
        for prefix, agg_func in (("least", F.min), ("most", F.max))
    ]
    windows = (
        starts.groupBy("window").agg(*min_max_aggs).where("least_doc_id < most_doc_id")
    )
    windows = windows.where(f"least_before < most_before OR least_before = {_NO_BYTE}")
    candidate_starts = join_lookup(starts, windows.select("window"), "window")
    suffix = F.substring(
        F.col("text").cast("binary"), F.col("start") + 1, F.col("reach")
    )
    suffixes = materialize(
        candidate_starts.join(texts.dropDuplicates(["doc_id"]), "doc_id")
        .select("window", "doc_id", "start", "before", suffix.alias("suffix"))
        .withColumn("digest", F.sha2("suffix", 256))
    )
    scan_partition = partial(
        _scan_batches, row=to_arrow_type(StructType.fromDDL(_SCAN_RESULT_SCHEMA))
    )
    scan_results = materialize(
        suffixes.groupBy("window", "suffix", "digest")
        .agg(F.count("*").alias("occurrences"), *min_max_aggs)
        .repartition("window")
        .sortWithinPartitions("suffix")
        .mapInArrow(scan_partition, _SCAN_RESULT_SCHEMA)
    )
    group_members = scan_results.where("length IS NOT NULL").select(
        F.xxhash64("window", "rank", "length").alias("group_id"),
        *("window", "length", "occurrences", "first_doc_id"),
        F.explode(F.sequence("rank", F.col("end") - 1)).alias("rank"),
    )
    suffix_ranks = scan_results.where("length IS NULL").select(
        "window", "rank", "digest"
    )
    return (
        group_members.join(suffix_ranks, ["window", "rank"])
        .join(suffixes.select("digest", "doc_id", "start"), "digest")
        .select("group_id", "length", "occurrences", "first_doc_id", "doc_id", "start")
    )


def _find_repeat_starts(block: BlockRepeats, min_length: int) -> pa.Table:
    """Return repeat start offsets within segments, listing all or none of a window's occurrences."""
    _, span_starts, span_ends = merge_spans(
        block.row, block.start, block.start + block.length
    )
    start, first_index = np.unique(block.start, return_index=True)
    relative_start = start - block.offsets[block.row[first_index]]
    window = block.data[concat_ranges(start, np.full(len(start), min_length))]
    return pa.table(
        {
            "window": to_binary_array(window, np.arange(len(start) + 1) * min_length),
            "doc_id": block.doc_id[first_index],
            "start": relative_start,
            "reach": span_ends[np.searchsorted(span_starts, start, side="right") - 1]
            - start,
            "before": np.where(
                relative_start > 0, block.data[start - 1].astype(np.int64), _NO_BYTE
            ),
        }
    )


@dataclass
class _LcpInterval:
    """Aggregates for the suffixes starting at ``rank`` that share a prefix of ``length`` bytes."""

    length: int
    rank: int
    occurrences: int
    least_before: int
    most_before: int
    least_doc_id: int
    most_doc_id: int

    def absorb(self, child: _LcpInterval) -> None:
        self.occurrences += child.occurrences
        self.least_before = min(self.least_before, child.least_before)
        self.most_before = max(self.most_before, child.most_before)
        self.least_doc_id = min(self.least_doc_id, child.least_doc_id)
        self.most_doc_id = max(self.most_doc_id, child.most_doc_id)

    @property
    def is_wanted(self) -> bool:
        is_left_diverse = (
            self.least_before == _NO_BYTE or self.least_before < self.most_before
        )
        return is_left_diverse and self.least_doc_id < self.most_doc_id


def _scan_batches(
    batches: Iterator[pa.RecordBatch], row: pa.DataType
) -> Iterator[pa.RecordBatch]:
    rows = _scan(
        chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row))


def _scan(suffixes: Iterator[tuple]) -> Iterator[tuple]:
    """Yield suffix ranks and left-diverse, cross-document LCP intervals from sorted suffixes.

    Each distinct suffix opens an interval of its full length that covers all of its duplicates.
    """
    stack = []
    prev_window = None
    prev_suffix = b""
    rank = 0
    for window, suffix, digest, *stats in chain(suffixes, [(None, b"", None)]):
        lcp = _common_prefix_length(prev_suffix, suffix) if window == prev_window else 0
        while stack and stack[-1].length > lcp:
            interval = stack.pop()
            if interval.is_wanted:
                group = interval.length, interval.occurrences, interval.least_doc_id
                yield prev_window, interval.rank, None, rank + 1, *group
            if stack and stack[-1].length >= lcp:
                stack[-1].absorb(interval)
            elif lcp:
                stack.append(replace(interval, length=lcp))
        if window is not None:
            prev_window = window
            prev_suffix = suffix
            rank = rank + 1 if lcp else 0
            stack.append(_LcpInterval(len(suffix), rank, *stats))
            yield window, rank, digest, None, None, None, None


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size
