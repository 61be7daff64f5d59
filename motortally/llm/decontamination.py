"""Detect short benchmark items in long documents, using only native Spark expressions.

A document contains an item if it has at least ``threshold`` of the item's distinct shingles. Their
Jaccard similarity can still be tiny, so fixed-length signatures would miss the pair.

1. Items are bucketed by size, in powers of two. Each bucket has its own MinHash signature length
   k, derived from its upper bound; an item's signature is its k smallest shingle hashes. An item
   shorter than a shingle is treated as a single shorter shingle and bucketed by word count.
2. A document's sketch holds all its hashes, at every shingle length in use, up to the maximum
   signature hash. It is matched against the buckets whose items the document is large enough to
   contain. If the signatures are too large to broadcast, a Bloom filter is applied before the
   shuffle.
3. k exceeds the number of shingles that may be missing for any item in the bucket. A containing
   document must therefore match a known number of signature hashes, so there are no false negatives.
4. Candidate pairs with enough hits are verified by comparing the shingle strings.

The corpus is scanned twice and shuffled at most once, for the join with its candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.llm.corpus import (
    nest_input_columns,
    select_id_and_text,
    row_key,
    text_or_empty,
)
from motortally.llm.shingles import (
    SHINGLE_WORDS,
    join_shingles,
    bind_once,
    shingle_hashes,
    tokenize_words,
)
from motortally.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from motortally.session import materialize

THRESHOLD = 0.8
# Extra signature hashes beyond the number allowed to be missing. Requiring several hits prevents
# one common phrase from pairing its item with much of the corpus.
SURE_HITS = 4
# Candidates include the item text. They are broadcast up to this size and shuffled above it.
MAX_BROADCAST_BYTES = 16 << 20
# The Bloom filter is a table of at most this many 64-bit words, regardless of benchmark size. Its
# false positive rate is about 0.2% at one million signature hashes and 10% at six million.
FILTER_WORDS, _BITS_PER_VALUE = 499_979, 4


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return every (``doc_id``, ``item_id``, ``containment``) match at or above ``threshold``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item with no words never matches,
    and one shorter than a shingle matches wherever its words appear consecutively. Duplicate rows
    in either input count once, null ids are reported as null, and other columns are ignored. The
    result is empty if either input is. All shingles of a text must fit in one task's memory.
    """
    with_matches = _with_benchmark_matches(
        select_id_and_text(documents), benchmark, threshold, shingle_words
    )
    return with_matches.select("row.doc_id", F.inline("leaks")).distinct()


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``containment`` and ``item_id`` per row.

    The last two describe the item with the highest containment, with ties broken by smallest id.
    They are 0 and null for an uncontaminated document. Null or empty text is never contaminated.
    """
    sort_keys = F.transform(
        "leaks", lambda match: F.struct(-match["containment"], match.alias("leak"))
    )
    top_match = F.array_min(sort_keys)["leak"]
    return _with_benchmark_matches(
        select_id_and_text(documents), benchmark, threshold, shingle_words
    ).select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(top_match["containment"], F.lit(0.0)).alias("containment"),
        top_match["item_id"].alias("item_id"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns of the remaining rows."""
    with_matches = _with_benchmark_matches(
        documents, benchmark, threshold, shingle_words
    )
    return with_matches.where(F.size("leaks") == 0).select("row.*")


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each input ``row`` with ``leaks``, an array of (``item_id``, ``containment``)."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    keyed_docs = nest_input_columns(documents, doc_key=row_key())
    items = materialize(_build_item_signatures(benchmark, threshold, shingle_words))
    candidates = materialize(
        _candidates(keyed_docs.select("doc_key", "row.text"), items)
        .join(items, "item_key")
        .groupBy("doc_key")
        .agg(
            F.collect_list(F.struct("item_id", "item_text")).alias("items"),
            F.sum(F.octet_length("item_text") + 100).alias("bytes"),
        )
    )
    # Repeated texts compress so well that the planner would underestimate their size from the files.
    (total_bytes,) = candidates.agg(F.zeroifnull(F.sum("bytes"))).first()
    candidates = candidates.hint(
        "broadcast" if total_bytes <= MAX_BROADCAST_BYTES else "merge"
    )

    def verify_candidates(words: Column, doc_shingles: Column) -> Column:
        def compute_containment(item_words: Column) -> Column:
            item_shingles = F.array_distinct(join_shingles(item_words, shingle_words))
            overlap = bind_once(
                item_shingles,
                lambda x: F.size(F.array_intersect(doc_shingles, x)) / F.size(x),
            )
            phrase_match = (
                _join_and_pad_words(words)
                .contains(_join_and_pad_words(item_words))
                .cast("double")
            )
            return F.when(F.size(item_words) < shingle_words, phrase_match).otherwise(
                overlap
            )

        def score_item(item: Column) -> Column:
            containment = bind_once(
                tokenize_words(item["item_text"]), compute_containment
            ).alias("containment")
            return F.struct(item["item_id"].alias("item_id"), containment)

        scored_items = F.transform("items", score_item)
        return F.filter(scored_items, lambda item: item["containment"] >= threshold)

    def find_matches(words: Column) -> Column:
        return bind_once(
            join_shingles(words, shingle_words),
            lambda shingles: verify_candidates(words, shingles),
        )

    matches = bind_once(tokenize_words(F.col("row.text")), find_matches)
    matches = F.when(F.col("items").isNotNull(), matches).otherwise(F.array())
    return keyed_docs.join(candidates, "doc_key", "left").select(
        "row", with_optimizer_barrier(leaks=matches)
    )


def _join_and_pad_words(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _build_item_signatures(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each item's ``signature`` and the minimum hit count and document size for a match."""

    def max_missing(shingle_count: Column) -> Column:
        return F.floor(shingle_count * (1 - threshold) + 1e-6)

    hashes = F.sort_array(
        F.array_distinct(shingle_hashes(F.col("item_text"), shingle_words))
    )
    num_shingles = F.size("hashes")
    bucket_max = F.pow(2, F.ceil(F.log2(num_shingles)))
    bucket_min = F.floor(bucket_max / 2) + 1
    signature = F.slice("hashes", 1, (max_missing(bucket_max) + SURE_HITS).cast("int"))
    return (
        benchmark.select("item_id", text_or_empty().alias("item_text"))
        .distinct()
        .select("item_id", "item_text", with_optimizer_barrier(hashes=hashes))
        .where(num_shingles > 0)
        .select(
            F.xxhash64("item_id", "item_text").alias("item_key"),
            "item_id",
            "item_text",
            F.least(
                F.size(tokenize_words(F.col("item_text"))), F.lit(shingle_words)
            ).alias("width"),
            signature.alias("signature"),
            (F.size(signature) - max_missing(num_shingles)).alias("hits_needed"),
            (bucket_min - max_missing(bucket_min)).alias("size_needed"),
        )
    )


def _candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Find (document, item) pairs with enough signature hits, broadcasting the index if small."""
    signature = F.col("signature")
    agg_exprs = (
        F.sum(F.size(signature)),
        F.max(F.array_max(signature)),
        F.collect_set("width"),
    )
    num_entries, max_hash, widths = items.agg(*agg_exprs).first()
    index = items.select(
        "item_key", "hits_needed", "size_needed", F.explode(signature).alias("hash")
    )
    sketches = (
        texts.select(
            "doc_key",
            with_optimizer_barrier(hashes=shingle_hashes(F.col("text"), *widths)),
        )
        .select("doc_key", F.size("hashes").alias("size"), "hashes")
        .select("doc_key", "size", F.explode("hashes").alias("hash"))
        .where(F.col("hash") <= F.lit(max_hash))
    )
    can_broadcast = (num_entries or 0) <= MAX_BROADCAST_ROWS
    return (
        join_lookup(
            sketches if can_broadcast else _prefilter_by_hash(sketches, index),
            index,
            "hash",
            small=can_broadcast,
        )
        .where(F.col("size") >= F.col("size_needed"))
        .groupBy("doc_key", "item_key", "hits_needed")
        .agg(F.count_distinct("hash").alias("hits"))
        .where(F.col("hits") >= F.col("hits_needed"))
        .select("doc_key", "item_key")
    )


def _prefilter_by_hash(sketches: DataFrame, index: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` may be in ``index``, using a Bloom filter (no false negatives)."""
    word_index = F.pmod("hash", F.lit(FILTER_WORDS)).alias("word")
    bit_positions = (
        f"int(shiftright(hash, {6 * n}) & 63)" for n in range(_BITS_PER_VALUE)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = index.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    joined = sketches.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    filtered = joined.where(F.col("bits").bitwiseAND(bitmask) == bitmask).select(
        sketches.columns
    )
    # The planner cannot estimate the number of hashes per text and might otherwise broadcast them.
    return filtered.hint("merge")
