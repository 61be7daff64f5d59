"""Exact substring deduplication across documents.

Texts are treated as UTF-8 bytes. A byte is removed if a ``min_length``-byte substring covering it
also occurs in a document with a smaller id, so the first occurrence is kept (Lee et al. 2022).
``repeat_search`` finds every occurrence of each repeat that is maximal within its segments, along
with the minimum document id in its group; the occurrences in the other documents cover exactly the
bytes to remove. ``long_repeats`` lists the same repeats at their full length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motortally.llm.batches import to_binary_array, lengths_to_offsets
from motortally.llm.corpus import nest_input_columns, text_or_empty
from motortally.llm.repeat_search import BLOCK_BYTES, BlockRepeats, search_repeats

MIN_REPEAT_LENGTH = 50

_REMOVAL_SCHEMA = (
    "n_bytes LONG, spans ARRAY<STRUCT<start: LONG, length: LONG>>, kept BINARY"
)


def annotate_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or overwrite ``n_bytes``, the removed ``spans`` and the ``kept`` bytes; drop ``text``.

    With ``whole_characters``, spans are extended to character boundaries so that ``kept`` is valid
    UTF-8. Repeats within a single document, or between rows with the same id, are kept. Rows with a
    null id are excluded from matching: they are left intact and cause no removals elsewhere. Null
    text is treated as empty, and empty input yields empty output. A text larger than the block size
    grows its block to fit and needs about 30 times its size in memory.
    """
    doc_id = F.col("doc_id").cast("long")
    nested_df = nest_input_columns(
        documents, "n_bytes", "spans", "kept", doc_id=doc_id, text=text_or_empty()
    )
    if "text" in documents.columns:
        nested_df = nested_df.withColumn("row", F.col("row").dropFields("text"))
    schema = StructType([nested_df.schema["row"], *StructType.fromDDL(_REMOVAL_SCHEMA)])
    remove_spans = partial(_remove_duplicate_spans, whole_characters=whole_characters)
    annotated_df = search_repeats(
        nested_df, remove_spans, schema, min_length, block_bytes
    )
    return annotated_df.select("row.*", "n_bytes", "spans", "kept")


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_REPEAT_LENGTH
) -> DataFrame:
    """Remove repeated passages from the documents, preserving the input columns.

    ``n_chars``, if present, is recomputed for modified texts. Rows reduced to only whitespace are
    dropped. Rows with nothing removed, including those with null or empty text, are unchanged.
    """
    blanked_row = F.col("row").withField(
        "text", F.when(F.col("text").isNotNull(), F.lit(""))
    )
    nested_df = nest_input_columns(
        documents, doc_id=F.col("doc_id"), text=F.col("text")
    ).withColumn("row", blanked_row)
    deduplicated_text = F.col("kept").cast("string")
    is_modified = F.size("spans") > 0
    row = F.col("row").withField("text", F.concat("row.text", deduplicated_text))
    if "n_chars" in documents.columns:
        length = F.length(deduplicated_text).cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    annotated_df = annotate_repeats(nested_df, min_length, whole_characters=True)
    return (
        annotated_df.where(~is_modified | deduplicated_text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_duplicate_spans(
    block: BlockRepeats, whole_characters: bool
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each maximal span duplicated from a lower-id document."""
    is_duplicate = block.first_doc < block.doc_id
    row = block.row[is_duplicate]
    start = block.start[is_duplicate]
    end = (block.start + block.length)[is_duplicate]
    if whole_characters:
        is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
        for _ in range(3):
            start = start - (is_continuation_byte[start] & (start > block.offsets[row]))
            end = end + (is_continuation_byte[end] & (end < block.offsets[row + 1]))
    return merge_spans(row, start, end)


def merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort a block's spans and merge overlapping or adjacent spans within each row."""
    order = np.argsort(start)
    row = row[order]
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(row), np.bool_)
    is_new_span[1:] = (start[1:] > max_end[:-1]) | (row[1:] != row[:-1])
    return row[is_new_span], start[is_new_span], max_end[np.roll(is_new_span, -1)]


def _remove_duplicate_spans(block: BlockRepeats, whole_characters: bool) -> pa.Table:
    row, start, end = _find_duplicate_spans(block, whole_characters)
    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row, np.arange(len(block.offsets)))
    relative_start = start - block.offsets[row]
    spans = pa.StructArray.from_arrays(
        [relative_start, end - start], ["start", "length"]
    )
    kept_offsets = block.offsets - lengths_to_offsets(end - start)[span_offsets]
    return pa.table(
        {
            "row": block.table["row"].combine_chunks(),
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(block.data[keep_mask], kept_offsets),
        }
    )
