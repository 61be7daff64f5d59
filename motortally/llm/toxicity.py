"""Toxicity scoring with a fuzzy lexicon and context-based weighting of each match.

Words are lower-cased, leetspeak digits and symbols are mapped to letters, and the result is looked
up in a ``FuzzyLexicon``. Each hit contributes its term's weight, discounted per edit. The weight is
then adjusted for context: it is much lower inside quotation marks or near a reporting word, and
higher near a second-person word. A logistic regression over the total weight, the peak weight in a
sliding window and the word count produces the score.

The lexicon is either learned from labelled documents in any language or supplied manually.
Inflection and compounding produce many forms of an insult, each too rare to learn individually.
Their counts are pooled under a stem, such as ``idiot*``, which also matches unseen forms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motortally.llm.batches import (
    to_flat_bytes,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
    split_words,
    iter_text_slices,
)
from motortally.llm.corpus import nest_input_columns, select_id_and_text, text_or_empty
from motortally.llm.fuzzy_lexicon import SUFFIX_WILDCARD, NO_TERM, FuzzyLexicon
from motortally.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from motortally.session import materialize, scratch_scope

# Maximum number of labelled documents used for training. This is the only limit on model size.
MAX_EXAMPLES = 500_000
MAX_EDITS = 1
# Window sizes in words: the context on each side of a hit, and the sliding window for peak weight.
CONTEXT_WORDS, PEAK_WORDS = 4, 100
# Hit weight multipliers: per edit, inside quotes, in reported speech, and in direct address.
EDIT_FACTOR = 0.75
QUOTED_FACTOR = 0.15
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 2.0
# Context cues for reported speech (a term is mentioned rather than used) and for direct address.
REPORTING_WORDS = (
    "called",
    "described",
    "insult",
    "quote",
    "quoted",
    "reported",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "words",
    "wrote",
)
SECOND_PERSON_WORDS = ("you", "your", "yours", "yourself", "yourselves")
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Untrained intercept and coefficients for log total evidence, log peak evidence and log word count.
DEFAULT_COEFFICIENTS = (-3.0, 3.0, 4.0, -0.5)

_FEATURES = ("evidence", "peak", "n_words")
_METRICS_SCHEMA = """
    evidence DOUBLE, peak DOUBLE, n_words LONG, n_hits LONG, n_misspelt LONG, n_quoted LONG
"""
_WORD_BYTES = bytes(
    byte >= 0x80 or chr(byte).isalnum() or byte in b"*@$" for byte in range(256)
)
_LEETSPEAK_TABLE = bytes.maketrans(
    *("".join(chars).encode() for chars in zip(*LEETSPEAK_MAP.items()))
)
# Minimum log-likelihood ratio for a lexicon word, and the ratio at which its weight is halved.
_LEAST_SURPRISE, _HALF_SURPRISE = 6.0, 20.0
# A stem also matches words absent from the training data, so it needs more evidence than a word.
_MIN_STEM_SURPRISAL = 2 * _LEAST_SURPRISE
_MIN_STEM_LENGTH = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Lower-case words and stems with weights up to 1, plus an allowlist of similar clean words."""

    terms: Mapping[str, float]
    innocent: frozenset[str] = frozenset()
    curve: tuple[float, ...] = DEFAULT_COEFFICIENTS
    max_edits: int = MAX_EDITS


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_edits: int = MAX_EDITS,
) -> ToxicityModel:
    """Learn the lexicon, allowlist and regression coefficients from labelled documents.

    If more than ``max_examples`` ids are labelled, about that many are sampled by hash. Every word
    in the sampled texts is counted, regardless of length, and all significant words and stems are
    kept.

    ``labels`` has ``doc_id`` and ``toxic``. Null ids and labels are ignored, and an id with both
    labels is toxic. Unless both classes are present, the lexicon is empty and nothing is flagged.
    """
    with scratch_scope():
        doc_labels = labels.select(
            F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
        ).dropna()
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        label_count = doc_labels.count()
        if label_count > max_examples:
            doc_labels = materialize(
                doc_labels.where(
                    F.pmod(F.xxhash64("doc_id"), label_count) < max_examples
                )
            )
            label_count = doc_labels.count()
        can_broadcast = label_count <= MAX_BROADCAST_ROWS
        examples = join_lookup(
            select_id_and_text(documents), doc_labels, "doc_id", small=can_broadcast
        ).drop("doc_id")
        examples = examples if can_broadcast else materialize(examples)
        word_counts = materialize(_count_word_usage(examples))
        model = ToxicityModel(_select_toxic_terms(word_counts), max_edits=max_edits)
        if not model.terms:
            return model
        model = replace(model, innocent=_build_allowlist(word_counts, model))
        return replace(model, curve=_fit_logistic_regression(examples, model))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_hits``, ``n_misspelt`` and ``n_quoted`` per row.

    The score depends only on the text, so identical texts score the same. Null or empty text has
    no hits and a low score. Duplicate rows are each scored, other columns are ignored, and empty
    input gives empty output. Each text is scored whole in a single task, using about 20 times its
    size in memory.
    """
    metrics_df = select_id_and_text(documents).select(
        "doc_id", _metrics_column(model).alias("measures")
    )
    count_cols = [f"measures.{name}" for name in ("n_hits", "n_misspelt", "n_quoted")]
    return metrics_df.select("doc_id", _score_column(model).alias("score"), *count_cols)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all input columns unchanged."""
    metrics_df = nest_input_columns(documents, measures=_metrics_column(model))
    return metrics_df.where(_score_column(model) < threshold).select("row.*")


class _TokenizedBatch:
    """Dictionary-encoded tokens of a text batch: ``codes`` index the normalized ``distinct`` words."""

    def __init__(self, texts: pa.Array):
        texts = pc.replace_substring_regex(texts, "[“”„«»]", '"')
        texts = pc.replace_substring_regex(
            texts, r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}]", " "
        )
        self.texts = texts
        self.words = split_words(texts, _WORD_BYTES)
        raw_tokens = self.words.values.dictionary_encode()
        cleaned = pc.utf8_lower(raw_tokens.dictionary.cast(pa.string()))
        cleaned = pc.utf8_ltrim(pc.utf8_rtrim(cleaned, "*@$"), "*@")
        data, offsets = to_flat_bytes(cleaned)
        translated = pa.py_buffer(data.tobytes().translate(_LEETSPEAK_TABLE))
        normalized = pa.LargeStringArray.from_buffers(
            len(cleaned), pa.py_buffer(offsets), translated
        )
        normalized = normalized.cast(pa.string()).dictionary_encode()
        self.distinct = normalized.dictionary
        self.codes = normalized.indices.to_numpy()[raw_tokens.indices.to_numpy()]
        self.document = get_parent_indices(self.words.offsets)

    def near(self, positions: np.ndarray, cues: tuple[str, ...]) -> np.ndarray:
        """Return whether each position has one of ``cues`` in its context window, in the same text."""
        is_cue = pc.is_in(self.distinct, pa.array(cues)).to_numpy(zero_copy_only=False)
        cue_positions = np.flatnonzero(is_cue[self.codes])
        doc_indices = self.document[positions]
        start = np.maximum(positions - CONTEXT_WORDS, self.words.offsets[doc_indices])
        end = np.minimum(
            positions + CONTEXT_WORDS + 1, self.words.offsets[doc_indices + 1]
        )
        return np.searchsorted(cue_positions, end) > np.searchsorted(
            cue_positions, start
        )

    def quoted(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position is between an opening and a closing quote on its line."""
        data, offsets = to_flat_bytes(self.texts)
        quote_offsets = np.flatnonzero(data == ord('"'))
        breaks = np.sort(np.concatenate([np.flatnonzero(data == ord("\n")), offsets]))
        word_starts = self.words.starts[positions]
        line = np.searchsorted(breaks, word_starts, side="right")
        first, current, end = (
            np.searchsorted(quote_offsets, n)
            for n in (breaks[line - 1], word_starts, breaks[line])
        )
        return ((current - first) % 2 == 1) & (end > current)


def _metrics_column(model: ToxicityModel) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = FuzzyLexicon(list(model.terms), model.max_edits)
        for texts in batches:
            metrics = [
                _compute_batch_metrics(_TokenizedBatch(chunk), lexicon, model)
                for chunk in iter_text_slices(texts)
            ]
            yield pa.concat_arrays(metrics)

    return compute_metrics(text_or_empty())


def _compute_batch_metrics(
    tokens: _TokenizedBatch, lexicon: FuzzyLexicon, model: ToxicityModel
) -> pa.Array:
    term_ids, edits = lexicon.look_up(tokens.distinct)
    is_allowlisted = pc.is_in(tokens.distinct, pa.array(model.innocent, pa.string()))
    is_match = (term_ids != NO_TERM) & ~is_allowlisted.to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(is_match[tokens.codes])
    word_ids = tokens.codes[positions]
    doc_indices = tokens.document[positions]

    is_quoted = tokens.quoted(positions)
    weights = (
        np.fromiter(model.terms.values(), float)[term_ids[word_ids]]
        * EDIT_FACTOR ** edits[word_ids]
    )
    weights[is_quoted] *= QUOTED_FACTOR
    weights[tokens.near(positions, REPORTING_WORDS)] *= REPORTED_FACTOR
    weights[
        tokens.near(positions, SECOND_PERSON_WORDS) & ~is_quoted
    ] *= ADDRESSED_FACTOR

    # Fixed-point sums are exact, so a text's totals do not depend on the other texts in the batch.
    prefix_sums = lengths_to_offsets(np.rint(weights * 1e6).astype(np.int64))
    window_ends = np.minimum(
        positions + PEAK_WORDS, tokens.words.offsets[doc_indices + 1]
    )
    n_words = np.diff(tokens.words.offsets)
    peak = np.zeros_like(n_words)
    np.maximum.at(
        peak,
        doc_indices,
        prefix_sums[np.searchsorted(positions, window_ends)] - prefix_sums[:-1],
    )
    columns = {
        "evidence": np.diff(
            prefix_sums[np.searchsorted(positions, tokens.words.offsets)]
        )
        / 1e6,
        "peak": peak / 1e6,
        "n_words": n_words,
        "n_hits": np.bincount(doc_indices, minlength=len(peak)),
        "n_misspelt": np.bincount(
            doc_indices[edits[word_ids] > 0], minlength=len(peak)
        ),
        "n_quoted": np.bincount(doc_indices[is_quoted], minlength=len(peak)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _feature_columns() -> list[Column]:
    return [F.log1p(f"measures.{name}") for name in _FEATURES]


def _score_column(model: ToxicityModel) -> Column:
    """Return the logistic score. Texts with no hits stay below 0.5, whatever the training labels."""
    bias, *weights = model.curve
    logit = sum(
        (weight * feature for weight, feature in zip(weights, _feature_columns())),
        F.lit(bias),
    )
    logit = F.when(F.col("measures.n_hits") > 0, logit).otherwise(
        F.least(logit, F.lit(-1.0))
    )
    return 1 / (1 + F.exp(-logit))


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` documents that contain each ``word``.

    Duplicates of one toxic text would make all its rare words look toxic. The toxic count is
    therefore capped at both the number of distinct preceding words and the number of distinct
    following words in toxic texts.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                ):
                    yield from _build_usage_batches(_TokenizedBatch(texts), is_toxic)

    def sum_for_kind(kind: str, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value).otherwise(0))

    count, one = F.col("count"), F.lit(1)
    return (
        examples.mapInArrow(
            count_words, "word STRING, kind STRING, neighbour STRING, count LONG"
        )
        .where(F.col("word") != "")
        .groupBy("word", "kind", F.hash("neighbour").alias("neighbour"))
        .agg(F.sum(count).alias("count"))
        .groupBy("word")
        .agg(
            sum_for_kind("clean", count).alias("clean"),
            F.least(
                sum_for_kind("toxic", count),
                sum_for_kind("before", one),
                sum_for_kind("after", one),
            ).alias("toxic"),
        )
    )


def _build_usage_batches(
    tokens: _TokenizedBatch, is_toxic: bool
) -> Iterator[pa.RecordBatch]:
    vocab_size = len(tokens.distinct)
    codes = tokens.codes.astype(np.int64)

    def get_distinct_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(keys * vocab_size + codes)
        return np.divmod(pairs[find_run_starts(pairs)], max(vocab_size, 1))

    def build_batch(
        kind: str, words: pa.Array, neighbours: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = [words, pa.repeat(kind, len(words)), neighbours, counts]
        return pa.record_batch(columns, ["word", "kind", "neighbour", "count"])

    doc_counts = np.bincount(
        get_distinct_pairs(tokens.document)[1], minlength=vocab_size
    )
    yield build_batch(
        "toxic" if is_toxic else "clean",
        tokens.distinct,
        pa.repeat("", vocab_size),
        doc_counts,
    )
    if is_toxic:
        vocab = pa.concat_arrays([tokens.distinct, pa.array([""])])
        for kind, shift in (("before", 1), ("after", -1)):
            neighbour_pos = np.arange(len(codes)) - shift
            offsets = tokens.words.offsets
            doc_indices = tokens.document
            same_text = (neighbour_pos >= offsets[doc_indices]) & (
                neighbour_pos < offsets[doc_indices + 1]
            )
            neighbour_ids, word_ids = get_distinct_pairs(
                np.where(same_text, np.roll(codes, shift), vocab_size)
            )
            yield build_batch(
                kind,
                vocab.take(word_ids),
                vocab.take(neighbour_ids),
                np.ones_like(word_ids),
            )


def _count_stem_usage(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem, returning the stem in the ``word`` column.

    Each stem's toxic count excludes its most toxic trie branch. A stem therefore gains evidence
    only where toxic forms diverge, and a single insult does not flag all words sharing its prefix.
    """
    word = F.col("word")
    prefix_length = F.col("size")
    toxic = F.col("toxic")
    words = word_counts.where(F.length(word) >= _MIN_STEM_LENGTH)
    words = words.withColumn("root", F.left(word, F.lit(_MIN_STEM_LENGTH)))
    prefixes = materialize(
        _find_branching_prefixes(words.where(toxic > 0).select("root", "word"))
    )
    stem = F.concat(F.left(word, prefix_length), F.lit(SUFFIX_WILDCARD))
    branch = F.when(toxic > 0, F.substring(word, prefix_length + 1, 1))
    return (
        join_lookup(
            words, prefixes, "root", small=prefixes.count() <= MAX_BROADCAST_ROWS
        )
        .where(F.length(word) >= prefix_length)
        .groupBy(stem.alias("word"), branch)
        .agg(F.sum("clean").alias("clean"), F.sum(toxic).alias("toxic"))
        .groupBy("word")
        .agg(
            F.sum("clean").alias("clean"), (F.sum(toxic) - F.max(toxic)).alias("toxic")
        )
    )


def _find_branching_prefixes(words: DataFrame) -> DataFrame:
    """Return each prefix length (``size``) at which the distinct words of a ``root`` diverge.

    These are the longest common prefixes of adjacent words in sorted order. Words are
    range-partitioned to avoid skew from common roots and compared within each partition. The first
    and last words of all partitions are then compared to cover the partition boundaries.
    """
    partitioned = words.repartitionByRange("word").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    min_max = F.array(
        *[agg_func(F.struct("root", "word")) for agg_func in (F.min, F.max)]
    ).alias("ends")
    boundaries = (
        partitioned.groupBy("range").agg(min_max).select(F.inline("ends"), F.lit(-1))
    )
    previous = F.lag("word").over(Window.partitionBy("range").orderBy("word"))
    char_matches = F.zip_with(
        F.split("word", ""), F.split("previous", ""), lambda a, b: a.eqNullSafe(b)
    )
    prefix_length = (
        (F.array_position(char_matches, False) - 1).cast("int").alias("size")
    )
    pairs = partitioned.union(boundaries).withColumn("previous", previous)
    pairs = pairs.where("startswith(previous, root) AND previous != word")
    return pairs.select("root", prefix_length).distinct()


def _select_toxic_terms(word_counts: DataFrame) -> dict[str, float]:
    """Select the words and stems significantly associated with toxic texts, highest weight first."""
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = F.try_divide(toxic, toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.ln((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    llr = toxic * F.ln(toxic_rate / base_rate) + clean_llr
    weight = toxic_rate * toxic_rate * llr / (llr + _HALF_SURPRISE)
    words = word_counts.where(llr >= _LEAST_SURPRISE)
    stems = _count_stem_usage(word_counts).where(llr >= _MIN_STEM_SURPRISAL)
    selected = words.unionByName(stems).where(toxic_rate >= (1 + base_rate) / 2)
    terms = selected.select("word", weight).collect()
    return dict(sorted(terms, key=lambda term: (-term[1], term[0])))


def _build_allowlist(word_counts: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Return words from clean documents that would falsely match as a misspelling or by stem.

    A stem match is backed by the stem's evidence, so the word is allowlisted only if its clean
    count exceeds its toxic count by more than one.
    """

    @F.arrow_udf("long")
    def get_edit_distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = FuzzyLexicon(list(model.terms), model.max_edits)
        for words in batches:
            term_ids, edits = lexicon.look_up(words)
            yield pa.array(edits, mask=term_ids == NO_TERM)

    edits = F.col("edits")
    clean_margin = F.col("clean") - F.col("toxic")
    candidates = word_counts.where(clean_margin >= 0).withColumn(
        "edits", get_edit_distance("word")
    )
    candidates = candidates.where((edits > 0) | ((edits == 0) & (clean_margin > 1)))
    return frozenset(candidates.select("word").toArrow()["word"].to_pylist())


def _fit_logistic_regression(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, ...]:
    """Fit a logistic regression on all examples, aggregated into a bounded grid of feature bins.

    The default coefficients act as a prior, which keeps the fit stable when examples are few or
    perfectly separable.
    """
    bins = [F.round(feature * 4) / 4 for feature in _feature_columns()]
    metrics_df = examples.select("toxic", _metrics_column(model).alias("measures"))
    bin_counts = metrics_df.groupBy(*bins).agg(F.count_if("toxic"), F.count("*"))
    *features, n_toxic, n_total = np.array(sorted(bin_counts.collect()), np.float64).T
    design = np.column_stack([np.ones(len(n_total)), *features])
    prior = np.array(model.curve)

    def loss(coefs: np.ndarray) -> float:
        logit = design @ coefs
        log_loss = n_total @ np.logaddexp(0, logit) - n_toxic @ logit
        return log_loss + (coefs - prior) @ (coefs - prior) / 2

    coefs = prior
    for _ in range(50):
        prob = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (n_total * prob - n_toxic) + coefs - prior
        hessian = (design.T * n_total * prob * (1 - prob)) @ design + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(10)), key=loss)
    return tuple(coefs.tolist())
