"""Hidden Markov language model trained with Baum-Welch on the full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The hidden
states, which learn to represent languages and registers, emit symbols from a bounded set: the end
token, the most frequent words, and word classes that bucket all other words by their last bytes.
Within a class, a word's weight is its training count plus 0.5, so an unseen word has weight 0.5.
This gives a proper distribution over the full vocabulary without the matrices growing with the
corpus.

The vocabulary remains a DataFrame. Frequent words are shipped in the task closure, and the rest
are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.llm.batches import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    get_parent_indices,
    split_words,
    iter_text_slices,
)
from motortally.llm.corpus import select_id_and_text
from motortally.llm.markov import (
    HmmParams,
    compute_expected_counts,
    compute_log10_likelihoods,
)
from motortally.session import materialize, scratch_scope

STATES = 8
ITERATIONS = 5
PSEUDO_COUNT = 0.5
WORD_CLASSES = 2048
# Default maximum number of words with a dedicated symbol, and the minimum count to qualify.
SYMBOL_WORDS, SYMBOL_COUNT = 16_384, 8
# Maximum number of words whose counts are shipped to tasks, and their maximum length in bytes.
CARRIED_WORDS, CARRIED_WORD_BYTES = 1 << 18, 64

_END_TOKEN_CLASS = WORD_CLASSES
_SLICE_BYTES = 8 << 20


class SymbolTable(NamedTuple):
    """Frequent words and their counts, in descending order. The first ``own`` have symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int


@dataclass(frozen=True)
class LanguageModel:
    """Trained model, with word counts in ``vocabulary`` and per-iteration log10 likelihoods in
    ``history``.
    """

    chain: HmmParams
    alphabet: SymbolTable
    class_weights: np.ndarray
    vocabulary: DataFrame
    documents: int
    tokens: int
    types: int
    history: tuple[float, ...]


def train_language_model(
    documents: DataFrame,
    states: int = STATES,
    iterations: int = ITERATIONS,
    seed: int = 0,
    carried_words: int = CARRIED_WORDS,
    symbol_words: int | None = SYMBOL_WORDS,
) -> LanguageModel:
    """Train the model on all tokens in all rows. A null or empty text contributes one end token.

    Each iteration aggregates expected counts within and then across partitions, so only the totals
    are collected to the driver. With empty input, the model is determined by smoothing alone.

    Up to ``symbol_words`` frequent words get a dedicated symbol, and the rest map to word classes.
    If it is None, every training word gets a symbol. This raises ValueError if there are more than
    ``carried_words``, because the emission matrix has one row per symbol and is sent to every task.
    """
    texts = select_id_and_text(documents).select("text")
    partial_counts = texts.mapInArrow(
        _count_words, "word BINARY, class INT, count LONG"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )
    symbol_table = build_symbol_table(vocabulary, carried_words, symbol_words)

    token_counts, type_counts = np.zeros((2, _END_TOKEN_CLASS + 1), np.int64)
    for class_id, *sums in (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[class_id], type_counts[class_id] = sums
    indices = np.arange(symbol_table.own)
    symbols = SymbolTable(
        symbol_table.words.take(indices), symbol_table.counts[indices], symbol_table.own
    )
    symbol_classes = _assign_word_classes(symbols.words)
    pooled_tokens = token_counts - np.bincount(
        symbol_classes, symbols.counts, _END_TOKEN_CLASS + 1
    )
    pooled_types = type_counts - np.bincount(
        symbol_classes, minlength=_END_TOKEN_CLASS + 1
    )
    class_weights = (pooled_tokens + PSEUDO_COUNT * (pooled_types + 1))[
        :_END_TOKEN_CLASS
    ]

    hmm = _initialize_hmm(np.concatenate([pooled_tokens, symbols.counts]), states, seed)
    history = []
    with scratch_scope():
        sequences = materialize(_encode_sequences(texts, symbols))
        for _ in range(iterations):
            counts, log_likelihood = _run_e_step(sequences, hmm)
            hmm = _run_m_step(counts)
            history.append(log_likelihood)
    totals = (
        int(token_counts[_END_TOKEN_CLASS]),
        int(token_counts.sum()),
        int(type_counts.sum()),
    )
    return LanguageModel(
        hmm, symbol_table, class_weights, vocabulary, *totals, tuple(history)
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the exact log10 probability of the text under the model, and ``base_score`` is its
    log10 probability under a unigram model with add-0.5 smoothing. ``n_known`` counts the tokens
    seen in training. A null or empty text is scored as a single end token. Duplicate rows are
    scored separately, other columns are ignored, and empty input produces empty output. Each text
    is processed sequentially by a single task, one step per token.
    """
    partial_scores = _compute_partial_scores(select_id_and_text(documents), model)
    partial_scores = materialize(
        partial_scores.withColumn("row_id", F.monotonically_increasing_id())
    )
    gain = F.log10(F.col("count") / PSEUDO_COUNT + 1)
    rare_word_stats = (
        partial_scores.select("row_id", F.explode("rare_words").alias("word"))
        .join(model.vocabulary.select("word", "count"), "word")
        .groupBy("row_id")
        .agg(F.count("*").alias("rare_known"), F.sum(gain).alias("rare_gain"))
    )
    rare_gain = F.coalesce("rare_gain", F.lit(0.0))
    log_normalizer = np.log10(model.tokens + PSEUDO_COUNT * (model.types + 1))
    scores = partial_scores.join(rare_word_stats, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + rare_gain - F.col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (F.col("score") + rare_gain).alias("score"),
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


class _TokenBatch:
    """Dictionary-encoded tokens for a batch of texts, with each word's count and symbol ID."""

    def __init__(self, texts: pa.Array, symbol_table: SymbolTable):
        words = split_words(pc.ascii_lower(texts))
        encoded = words.values.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = words.offsets
        self.symbol_type = _get_symbol_dtype(_END_TOKEN_CLASS + 1 + symbol_table.own)
        rank = np.full(len(self.distinct) + 1, len(symbol_table.words))
        indices = (
            pc.index_in(symbol_table.words, self.distinct).fill_null(-1).to_numpy()
        )
        rank[indices] = np.arange(len(symbol_table.words))
        rank = rank[:-1]
        self.counts = np.append(symbol_table.counts, 0)[rank]
        self.symbols = np.where(
            rank < symbol_table.own,
            _END_TOKEN_CLASS + 1 + rank,
            _assign_word_classes(self.distinct),
        )

    def sequences(self) -> tuple[np.ndarray, np.ndarray]:
        symbol_ids = self.symbols.astype(self.symbol_type)[self.codes]
        return np.insert(
            symbol_ids, self.offsets[1:], _END_TOKEN_CLASS
        ), self.offsets + np.arange(len(self.offsets))


def _get_symbol_dtype(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols - 1)


def _assign_word_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's last three bytes, a proxy for language and punctuation, into a class."""
    data, offsets = to_flat_bytes(words)
    suffix = np.zeros(len(words), np.int64)
    for offset_from_end in (1, 2, 3):
        suffix = (
            suffix << 8 | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return (suffix * 2654435761 >> 21) % WORD_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each batch. The end token is represented by the empty word."""
    for batch in batches:
        chunks = iter_text_slices(batch["text"])
        words = pa.chunked_array(
            [split_words(pc.ascii_lower(chunk)).values for chunk in chunks]
        )
        distinct_words, counts = words.value_counts().flatten()
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([distinct_words, pa.array([b""])]),
                "class": np.append(
                    _assign_word_classes(distinct_words), _END_TOKEN_CLASS
                ).astype(np.int32),
                "count": np.append(counts.to_numpy(), len(batch)),
            }
        )


def build_symbol_table(
    vocabulary: DataFrame, carried_words: int, symbol_words: int | None
) -> SymbolTable:
    """Collect up to ``carried_words`` frequent words, keeping only whole log-frequency buckets."""
    words = vocabulary.where(F.length("word") > 0)
    if symbol_words is not None:
        words = words.where(F.length("word") <= CARRIED_WORD_BYTES)
    frequency_bucket = F.floor(F.log2("count") * 8)
    remaining, cutoff_bucket = carried_words, -1
    for bucket, size in sorted(
        words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining -= size
        if remaining < 0 and symbol_words is None:
            raise ValueError(f"more than {carried_words} words would be symbols")
        if remaining < 0:
            cutoff_bucket = bucket
            break
    table = (
        words.where(frequency_bucket > cutoff_bucket).select("word", "count").toArrow()
    )
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    counts = table["count"].to_numpy()
    n_frequent = int((counts >= SYMBOL_COUNT).sum())
    n_symbol_words = (
        len(counts) if symbol_words is None else min(symbol_words, n_frequent)
    )
    return SymbolTable(
        table["word"].cast(pa.binary()).combine_chunks(), counts, n_symbol_words
    )


def _encode_sequences(texts: DataFrame, symbol_table: SymbolTable) -> DataFrame:
    """Encode each text as symbol IDs to avoid re-tokenizing it on every iteration."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "symbols": to_binary_array(
                            *_TokenBatch(chunk, symbol_table).sequences()
                        )
                    }
                )

    return texts.mapInArrow(encode, "symbols BINARY")


def _initialize_hmm(frequencies: np.ndarray, states: int, seed: int) -> HmmParams:
    """Initialize with strong self-transitions and randomly perturbed frequencies for each state."""
    noise = np.random.default_rng(seed).gamma(1.0, size=(len(frequencies), states))
    self_transitions = 100.0 * states * np.eye(states)
    return _run_m_step(
        HmmParams(
            np.zeros(states), self_transitions, frequencies[:, None] * noise / states
        )
    )


def _run_m_step(counts: HmmParams) -> HmmParams:
    """Normalize counts to probabilities. A pseudo-count split across states prevents zeros."""
    start, transitions, emissions = (
        array + PSEUDO_COUNT / len(counts.start) for array in counts
    )
    return HmmParams(
        start / start.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _run_e_step(sequences: DataFrame, hmm: HmmParams) -> tuple[HmmParams, float]:
    """Sum expected counts and log10 likelihood over all sequences, keyed by stacked-matrix row."""
    states = len(hmm.start)
    state_cols = [f"state_{state}" for state in range(states)]
    shape = (2 + states + len(hmm.emissions), states)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stacked = np.zeros(shape)
        for batch in batches:
            data, offsets = to_flat_bytes(batch["symbols"])
            symbols = data.view(_get_symbol_dtype(len(hmm.emissions)))
            counts, log_likelihood = compute_expected_counts(
                hmm, symbols, offsets // symbols.itemsize
            )
            stacked[0, 0] += log_likelihood
            stacked[1:] += np.vstack(counts)
        row_indices = np.flatnonzero(stacked.any(axis=1))
        yield pa.record_batch(
            [row_indices, *stacked[row_indices].T.astype(np.float32)],
            ["line", *state_cols],
        )

    partial_counts = sequences.mapInArrow(
        accumulate_counts, ", ".join(["line LONG", *(f"{n} FLOAT" for n in state_cols)])
    )
    row_indices, *sums = (
        partial_counts.groupBy("line").sum(*state_cols).toArrow().columns
    )
    total = np.zeros(shape)
    total[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return HmmParams(total[1], total[2 : 2 + states], total[2 + states :]), float(
        total[0, 0]
    )


def _compute_partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts, treating words not in the symbol table as unseen, listed in ``rare_words``."""
    hmm = model.chain
    symbol_table = model.alphabet
    end_token_count = model.documents
    log_class_weights = np.log10(model.class_weights)

    def score_chunk(doc_ids: pa.Array, tokens: _TokenBatch) -> pa.RecordBatch:
        doc_indices = get_parent_indices(tokens.offsets)
        n_docs = len(doc_ids)

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, values[tokens.codes], n_docs)

        log_counts = np.log10(tokens.counts + PSEUDO_COUNT)
        log_prob_in_class = (
            log_counts
            - log_class_weights[np.minimum(tokens.symbols, _END_TOKEN_CLASS - 1)]
        )
        log_prob_in_class[tokens.symbols > _END_TOKEN_CLASS] = 0
        is_rare = (tokens.counts == 0)[tokens.codes]
        n_words = np.diff(tokens.offsets)
        n_rare = np.bincount(doc_indices[is_rare], minlength=n_docs)
        rare_words = tokens.distinct.take(tokens.codes[is_rare])
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": n_words + 1,
                "n_known": n_words - n_rare + (end_token_count > 0),
                "log_counts": sum_by_document(log_counts)
                + np.log10(end_token_count + PSEUDO_COUNT),
                "score": compute_log10_likelihoods(hmm, *tokens.sequences())
                + sum_by_document(log_prob_in_class),
                "rare_words": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare).astype("i4"), rare_words
                ),
            }
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield score_chunk(
                    batch["doc_id"].slice(offset, len(chunk)),
                    _TokenBatch(chunk, symbol_table),
                )
                offset += len(chunk)

    score_schema = "n_tokens LONG, n_known LONG, log_counts DOUBLE, score DOUBLE"
    return texts.mapInArrow(
        score_batches, f"doc_id LONG, {score_schema}, rare_words ARRAY<BINARY>"
    )
