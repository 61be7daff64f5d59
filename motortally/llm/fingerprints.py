"""Fingerprint documents with FracMinHash sketches, using only native Spark expressions.

A sketch is the sorted set of a text's shingle hashes that fall in the lowest ``fraction`` of the
hash range (Broder 1997; "FracMinHash" in Irber et al. 2022). Sampling is consistent across texts,
and sketch size grows with text length. The sketch of a union is therefore the union of the
sketches, and the containment of a short text in a very long one can still be estimated.

A short text may have no hash below the threshold. With ``never_empty`` it keeps its minimum hash
instead, so that short texts do not all get the same sketch. Null text, or text with no words,
always produces an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.llm.corpus import text_or_empty
from motortally.llm.shingles import SHINGLE_WORDS, bind_once, shingle_hashes

DEFAULT_SAMPLE_FRACTION = 1 / 8


def fingerprint_documents(
    documents: DataFrame,
    text: str = "text",
    into: str = "sketch",
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    never_empty: bool = True,
) -> DataFrame:
    """Add the sketch of column ``text`` as column ``into``, overwriting it if it exists.

    All rows and other columns are preserved, and there is no shuffle. Identical texts get identical
    sketches. All hashes of a text must fit in one task's memory, at eight bytes per word.
    """
    hashes = shingle_hashes(text_or_empty(text), shingle_words)
    return documents.withColumn(into, downsample_sketch(hashes, fraction, never_empty))


def compare_sketches(df: DataFrame, sketch_col: str, **other_cols: str) -> DataFrame:
    """Add ``near_<name>`` and ``contained_in_<name>`` columns for each entry in ``other_cols``."""
    metrics = {"near": similarity, "contained_in": containment}
    return df.withColumns(
        {
            f"{prefix}_{name}": metric(F.col(sketch_col), F.col(other_col))
            for name, other_col in other_cols.items()
            for prefix, metric in metrics.items()
        }
    )


def downsample_sketch(
    hashes: Column, fraction: float, never_empty: bool = True
) -> Column:
    """Downsample a text's hashes, or a sketch with a larger fraction, to ``fraction``."""
    max_hash = F.lit(_get_hash_threshold(fraction) - 1)

    def filter_hashes(values: Column) -> Column:
        cutoff = F.greatest(F.array_min(values), max_hash) if never_empty else max_hash
        return bind_once(
            cutoff, lambda limit: F.filter(values, lambda value: value <= limit)
        )

    return F.sort_array(F.array_distinct(bind_once(hashes, filter_hashes)))


def merge_sketches(
    first: Column,
    second: Column,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    never_empty: bool = True,
) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return downsample_sketch(F.concat(first, second), fraction, never_empty)


def similarity(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. Returns 1 if both sketches are empty."""
    union_size = F.size(F.array_union(first, second))
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(first, second)), union_size), F.lit(1.0)
    )


def containment(
    part: Column, whole: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Estimate the fraction of ``part``'s shingles in ``whole``. Null if none were sampled."""
    sampled = F.filter(part, lambda value: value <= _get_hash_threshold(fraction) - 1)
    return F.try_divide(F.size(F.array_intersect(sampled, whole)), F.size(sampled))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def _get_hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return int(fraction * 2**63)
