from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from motortally.llm.language_model import score_documents, train_language_model
from motortally.llm.markov import (
    HmmParams,
    compute_expected_counts,
    compute_log10_likelihoods,
)
from motortally.llm.queries import language_model_scores
from motortally.llm.queries_sql import WORD_FREQUENCY_SCORES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_texts,
    run_corpus_query,
    documents,
    reference_tokenize,
    generate_text,
)


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    hmm = HmmParams(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[1, 0], [3], [0, 2, 2, 1, 3], [2, 3]]
    expected = HmmParams(*map(np.zeros_like, hmm))
    likelihoods = []
    for symbols in sequences:
        path_probs = {
            path: hmm.start[path[0]]
            * math.prod(hmm.transitions[step] for step in pairwise(path))
            * hmm.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            posterior = prob / likelihoods[-1]
            expected.start[path[0]] += posterior
            np.add.at(expected.emissions, (symbols, path), posterior)
            for step in pairwise(path):
                expected.transitions[step] += posterior

    flat_symbols = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert compute_log10_likelihoods(hmm, flat_symbols, offsets) == pytest.approx(
        np.log10(likelihoods), 1e-12
    )
    counts, log_likelihood = compute_expected_counts(hmm, flat_symbols, offsets)
    assert np.vstack(counts) == pytest.approx(np.vstack(expected), 1e-5)
    assert log_likelihood == pytest.approx(np.log10(likelihoods).sum(), 1e-5)


def test_counts_match_sql_and_hmm_beats_unigram_on_held_out_texts(spark, sample_dir):
    scores_df = language_model_scores(spark, sample_dir)
    unigram_rows = collect_sorted_rows(scores_df.drop("score", "perplexity"))
    assert_same_rows(unigram_rows, run_corpus_query(sample_dir, WORD_FREQUENCY_SCORES))
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert scores_df.where("held_out").agg(gain_per_token).first()[0] > 0.3


def test_edge_case_rows_with_most_words_looked_up_by_join(awkward):
    model = train_language_model(awkward, states=3, iterations=3, carried_words=30)
    assert len(model.alphabet.words) <= 30 and list(model.history) == sorted(
        model.history
    )
    tokenized_docs = [
        (doc_id, [*reference_tokenize(text), None])
        for doc_id, text in make_edge_case_texts()
    ]
    counts = Counter(token for _, tokens in tokenized_docs for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            len(tokens),
            sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scores = collect_sorted_rows(score_documents(awkward, model))
    assert_same_rows([row[:4] for row in scores], expected)
    assert all(-math.inf < row[4] < 0 for row in scores)


def test_model_is_valid_distribution_regardless_of_partitioning(spark):
    texts = [generate_text(seed, 3 + seed % 20) for seed in range(200)]
    words = sorted({word for text in texts for word in reference_tokenize(text)})
    probe_df = documents(spark, ["", *words])
    scores, repartitioned_scores = (
        collect_sorted_rows(
            score_documents(probe_df, train_language_model(df, 1, 1)), "doc_id", "score"
        )
        for df in (
            documents(spark, texts).coalesce(1),
            documents(spark, texts).repartition(3),
        )
    )
    assert_same_rows(scores, repartitioned_scores)
    assert (
        0.3
        < sum(10 ** (score - scores[0][1]) for _, score in scores[1:])
        + 10 ** scores[0][1]
        < 1
    )


def test_empty_input(spark, nothing):
    model = train_language_model(nothing, iterations=1)
    assert score_documents(nothing, model).count() == 0
    (row,) = score_documents(documents(spark, ["new words"]), model).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and -math.inf < row.score < 0


def test_full_vocabulary_score_matches_sum_over_all_state_paths(spark):
    docs_df = documents(spark, ["a b A", "b " + "x" * 100, "c", None])
    model = train_language_model(docs_df, states=2, iterations=1, symbol_words=None)
    words = [word.decode() for word in model.alphabet.words.to_pylist()]
    emissions = dict(zip([None, *words], model.chain.emissions[-len(words) - 1 :]))

    def reference_score(text):
        tokens = [*reference_tokenize(text), None]
        return math.log10(
            sum(
                model.chain.start[path[0]]
                * math.prod(model.chain.transitions[step] for step in pairwise(path))
                * math.prod(
                    emissions[token][state] for token, state in zip(tokens, path)
                )
                for path in product(range(2), repeat=len(tokens))
            )
        )

    expected = [
        (doc_id, reference_score(text)) for doc_id, text in collect_sorted_rows(docs_df)
    ]
    assert_same_rows(
        collect_sorted_rows(score_documents(docs_df, model), "doc_id", "score"),
        expected,
    )
    with pytest.raises(ValueError, match="more than 3 words"):
        train_language_model(docs_df, carried_words=3, symbol_words=None)
