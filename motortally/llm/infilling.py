"""Fill-in-the-middle (FIM) transformation (Bavarian et al. 2022) using Arrow compute kernels.

Each text is split at two unit boundaries into a prefix, a middle and a suffix. The middle is moved
to the end so that a left-to-right model learns infilling. Processing is vectorized per batch: texts
are split into lists of units, the lists are flattened, each unit is assigned to a segment by its
position in the text, and each segment's units are regrouped and concatenated. The index arrays use
far more memory than the units themselves, so they are computed over bounded windows of units.

Split points and formats are derived from a hash of the seed and document ID, so they are stable
across partitionings and task retries. Change the seed for a new epoch. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.llm.batches import iter_text_slices
from motortally.llm.corpus import nest_input_columns, text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Regex for each split granularity. Each pattern's matches cover every byte of a UTF-8 text.
UNITS = {
    "token": rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": rb"[^\n]*\n|[^\n]+",
    "character": rb"[^\x80-\xBF][\x80-\xBF]*",
}

# Temporary unit delimiter used for splitting. This byte never occurs in valid UTF-8.
_UNIT_END = b"\xff"
_SLICE_BYTES = 1 << 20
_WINDOW_UNITS = 1 << 18
_RESULT = {
    "n_units": "LONG",
    "form": "STRING",
    "prefix_chars": "LONG",
    "middle_chars": "LONG",
    "text": "STRING",
}


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: transform ``percent`` of texts, ``spm_percent`` of those in suffix-first order.

    ``sentinels`` are the tokens that mark the prefix, the suffix and the middle, in that order.
    """

    unit: str = "token"
    percent: int = 50
    spm_percent: int = 80
    seed: int = 42
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(
                f"the unit must be one of {list(UNITS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("a percentage must be from 0 to 100")
        if len(set(self.sentinels)) != 3:
            raise ValueError("three different sentinels are needed")
        for sentinel, other in product(self.sentinels, repeat=2):
            overlaps = any(
                other.startswith(sentinel[i:]) for i in range(1, len(sentinel))
            )
            if overlaps or (sentinel != other and other in sentinel):
                raise ValueError(
                    f"a text next to {sentinel!r} could be taken for {other!r}"
                )


def apply_fim(documents: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM to ``text`` and add ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    A text stays ``plain``, with null lengths, if it is not sampled, is empty, or contains a
    sentinel (which would make the transform irreversible). Null texts and IDs are treated as empty
    strings, and invalid UTF-8 is replaced with U+FFFD. Rows with the same ID get the same random
    parameters. All rows and other columns are preserved, except that output columns overwrite input
    columns of the same name. Empty input produces empty output. Each text is processed by a single
    task, and a long one needs five to ten times its size in memory.
    """

    @F.arrow_udf(", ".join(map(" ".join, _RESULT.items())))
    def fim_udf(texts: pa.Array, params: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in list(iter_text_slices(texts, _SLICE_BYTES)) or [texts]:
            results.append(
                _apply_fim_batch(chunk, params[offset : offset + len(chunk)], config)
            )
            offset += len(chunk)
        return pa.concat_arrays(results)

    result = fim_udf(F.make_valid_utf8(text_or_empty()), _draw_fim_params(config))
    return nest_input_columns(documents, *_RESULT, result=result).select(
        "row.*", "result.*"
    )


def invert_fim(text: Column, form: Column, config: FimConfig = FimConfig()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` produced by ``apply_fim``."""
    prefix_token, suffix_token, middle_token = config.sentinels
    context = F.substring_index(text, middle_token, 1)

    def extract(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(context, start_token, -1), end_token, 1
        )

    middle = F.substring_index(text, middle_token, -1)
    original = F.concat(
        extract(prefix_token, suffix_token), middle, extract(suffix_token, prefix_token)
    )
    return F.when(form == PLAIN, text).otherwise(original)


def _draw_fim_params(config: FimConfig) -> Column:
    """Derive two hashes for the split points, plus the format to use if the text is eligible."""
    seeded_id = F.concat_ws(
        "", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")
    )
    digest = F.sha2(seeded_id, 256)
    first_hash, second_hash, sample_hash, order_hash = (
        F.conv(F.substring(digest, pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    )
    form = F.when(sample_hash % 100 >= config.percent, PLAIN)
    form = form.when(order_hash % 100 < config.spm_percent, SPM).otherwise(PSM)
    return F.struct(
        first_hash.alias("first"), second_hash.alias("second"), form.alias("form")
    )


def _apply_fim_batch(
    texts: pa.Array, params: pa.StructArray, config: FimConfig
) -> pa.StructArray:
    texts = texts.cast(pa.string())
    first_hash, second_hash, sampled_form = params.flatten()
    n_units, (prefix, middle, suffix) = _split_texts(
        texts, first_hash, second_hash, config.unit
    )

    is_ineligible = pc.equal(n_units, 0)
    for sentinel in config.sentinels:
        is_ineligible = pc.or_(is_ineligible, pc.match_substring(texts, sentinel))
    form = pc.if_else(is_ineligible, PLAIN, sampled_form.cast(pa.string()))
    is_plain = pc.equal(form, PLAIN)
    is_spm = pc.equal(form, SPM)
    prefix_token, suffix_token, middle_token = config.sentinels
    psm = prefix_token, prefix, suffix_token, suffix
    context = (pc.if_else(is_spm, *pair) for pair in zip(psm[2:] + psm[:2], psm))
    transformed = pc.binary_join_element_wise(*context, middle_token, middle, "")
    lengths = [
        pc.if_else(is_plain, None, pc.utf8_length(segment).cast(pa.int64()))
        for segment in (prefix, middle)
    ]
    columns = [n_units, form, *lengths, pc.if_else(is_plain, texts, transformed)]
    return pa.StructArray.from_arrays(columns, list(_RESULT))


def _split_texts(
    texts: pa.Array, first_hash: pa.Array, second_hash: pa.Array, unit: str
) -> tuple[pa.Array, list[pa.Array]]:
    """Return each text's unit count and the prefix, middle and suffix selected by the hashes."""
    # The delimiter follows every unit, so each list ends with an empty element.
    lists = pc.split_pattern(
        pc.replace_substring_regex(
            texts.cast(pa.binary()), UNITS[unit], rb"\0" + _UNIT_END
        ),
        _UNIT_END,
    )
    n_boundaries = pc.list_value_length(lists).cast(pa.int64())
    split_points = [
        _mod(hash_value, n_boundaries) for hash_value in (first_hash, second_hash)
    ]
    low = pc.min_element_wise(*split_points)
    high = pc.max_element_wise(*split_points)
    window_segments = [
        _pieces(*window) for window in _iter_unit_windows(lists, low, high)
    ]
    segments = [
        pc.binary_join_element_wise(*parts, "") for parts in zip(*window_segments)
    ]
    return pc.subtract(n_boundaries, 1), segments


def _iter_unit_windows(
    lists: pa.ListArray, *split_points: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield the lists sliced to each window of units, with split points relative to the slices."""
    list_starts = lists.offsets[:-1].cast(pa.int64())
    for window_start in range(0, max(len(lists.values), 1), _WINDOW_UNITS):
        units = lists.values[window_start : window_start + _WINDOW_UNITS]
        offsets = _clip(pc.subtract(lists.offsets, window_start), len(units))
        window = pa.ListArray.from_arrays(offsets.cast(pa.int32()), units)
        consumed, sizes = (
            pc.subtract(pc.add(offsets[:-1], window_start), list_starts),
            window.value_lengths(),
        )
        yield window, *(
            _clip(pc.subtract(point, consumed), sizes) for point in split_points
        )


def _pieces(lists: pa.ListArray, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Concatenate each list's units into three strings: ``[:low]``, ``[low:high]``, ``[high:]``."""
    units = pc.list_flatten(lists)
    parents = pc.list_parent_indices(lists)
    flat_indices = pc.cumulative_sum(pa.repeat(1, len(units)), start=-1)
    positions = pc.subtract(flat_indices, lists.offsets.take(parents))
    past_split = [
        pc.greater_equal(positions, point.take(parents)).cast(pa.int8())
        for point in (low, high)
    ]
    segment_ids = pc.add(*past_split)
    sizes = low, pc.subtract(high, low), pc.subtract(pc.list_value_length(lists), high)
    segments = []
    for segment_id, size in enumerate(sizes):
        offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(size)]).cast(
            pa.int32()
        )
        segment_units = pa.ListArray.from_arrays(
            offsets, units.filter(pc.equal(segment_ids, segment_id))
        )
        segments.append(pc.binary_join(segment_units, b"").cast(pa.string()))
    return segments


def _mod(values: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))


def _clip(values: pa.Array, upper_bound: pa.Array | int) -> pa.Array:
    return pc.min_element_wise(pc.max_element_wise(values, 0), upper_bound)
