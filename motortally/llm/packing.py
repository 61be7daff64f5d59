"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths, at most one row per length, is collected to the driver. The
plan built from it (see ``packing_plan``) assigns each slot of each pattern a range of ranks among
the pieces of that length, so a piece's length and rank determine its sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from motortally.llm.corpus import nest_input_columns, select_id_and_text
from motortally.llm.packing_plan import Pattern, plan_sequences
from motortally.llm.ranks import rank_within_group
from motortally.llm.tokens import load_tokenizer, worker_encoder
from motortally.session import materialize

DEFAULT_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_PIECES_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "slot_offset",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids. Every document ends with ``eos_token_id``, so null
    or empty text yields a single one-token piece. Only documents longer than ``capacity`` are
    split, and only their first piece can be short. Duplicate rows and rows with a null id are kept.
    """
    tokenizer_definition = load_tokenizer(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = worker_encoder(tokenizer_definition)
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                token_ids, offsets = encoder.encode(texts)
                token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                    "<u4", copy=False
                )
                yield _pieces(
                    batch["doc_id"][row_offset:],
                    token_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )
                row_offset += len(texts)

    return select_id_and_text(documents).mapInArrow(tokenize, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, replacing existing columns of those names.

    Only ``doc_id``, ``piece`` and ``length`` are required. Sequences are numbered from 0 and filled
    from offset 0 without gaps. Pieces of equal length are ordered by a hash of id and piece.
    """
    required_cols = ("doc_id", "piece", "length")
    nested_df = materialize(
        nest_input_columns(
            pieces, "sequence_id", "offset", **{n: F.col(n) for n in required_cols}
        )
    )
    plan = plan_sequences(dict(nested_df.groupBy("length").count().collect()), capacity)
    slots_df = pieces.sparkSession.createDataFrame(_slots(plan))

    rank, copies = F.col("rank"), F.col("copies")
    in_rank_range = (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    rank_in_slot = rank - F.col("first_rank")
    return (
        rank_within_group(nested_df, "length", ["doc_id", "piece"])
        .join(
            F.broadcast(slots_df),
            (F.col("length") == F.col("slot_length")) & in_rank_range,
        )
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (F.col("slot_offset") + rank_in_slot % copies * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return sequences_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.length").alias("lengths"),
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths - 1) // capacity + 1
    doc_idx = get_parent_indices(lengths_to_offsets(piece_counts))
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
        }
    )


def _slots(plan: Sequence[tuple[Pattern, int]]) -> pa.Table:
    """Convert the plan to a slot table, whose size is bounded by the capacity, not the piece count."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, copies in pattern:
            end_rank = next_rank[length] + copies * count
            rows.append(
                (length, next_rank[length], end_rank, copies, first_sequence, offset)
            )
            next_rank[length], offset = end_rank, offset + copies * length
        first_sequence += count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
