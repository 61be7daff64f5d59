from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motortally.llm import tokens
from motortally.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from motortally.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_exact_patterns,
    solve_repeat_counts,
    plan_sequences,
)
from motortally.llm.queries import packed_pieces
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import make_edge_case_texts, run_corpus_query, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x00",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u3000",
    "word",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "©",
    "漢",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokens.load_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return tokens.ChunkEncoder(tokens.load_tokenizer())


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_cached_chunks_match_tokenizer_ids(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_full_cache_is_cleared_without_changing_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 100)
    for seed in range(3):
        assert_same_ids(encoder, tokenizer, [generate_text(seed, 2000)])
    assert len(encoder.known) <= 2000


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    histogram = np.random.default_rng(0).integers(0, 1000, 33).astype(float)
    histogram[0], patterns = 0, enumerate_exact_patterns(32)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=33)[1:] for pattern in patterns]
    )
    repeats = solve_repeat_counts(patterns, histogram)
    neg_gradient = pattern_matrix @ (histogram[1:] - repeats @ pattern_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.1
        and neg_gradient[repeats > 0].min() > -0.1
    )


@settings(deadline=None, max_examples=25)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 10**12)))
def test_plan_uses_every_piece_once_and_respects_capacity(histogram):
    packed_counts = Counter()
    for pattern, count in plan_sequences(histogram, 20):
        assert count > 0 and sum(length * copies for length, copies in pattern) <= 20
        for length, copies in pattern:
            packed_counts[length] += copies * count
    assert packed_counts == histogram


def test_plan_is_near_lower_bound_and_beats_best_fit_decreasing():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1.2, 100_000).astype(int) % 1024 + 1
    )
    histogram = Counter(lengths.tolist())
    lower_bound = math.ceil(lengths.sum() / 1024)
    n_sequences = sum(count for _, count in plan_sequences(histogram, 1024))
    assert lower_bound <= n_sequences <= lower_bound * 1.0002
    assert n_sequences < sum(
        count for _, count in pack_best_fit_decreasing(histogram, 1024)
    )


@pytest.mark.parametrize("capacity", [64, 1024])
def test_edge_case_rows_pack_losslessly_into_contiguous_sequences(
    awkward, tokenizer, capacity
):
    expected = []
    for doc_id, text in make_edge_case_texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            id_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected.append((doc_id, piece, start, end - start, id_bytes))
    packed_df = pack_pieces(tokenize_into_pieces(awkward, capacity=capacity), capacity)
    rows = collect_sorted_rows(
        packed_df, "sequence_id", "offset", "doc_id", "piece", "start", "length", "ids"
    )
    assert sort_rows(row[2:] for row in rows) == sort_rows(expected)

    sequences = [list(pieces) for _, pieces in groupby(rows, lambda row: row[0])]
    for pieces in sequences:
        *offsets, total = accumulate((row[5] for row in pieces), initial=0)
        assert [row[1] for row in pieces] == offsets and total <= capacity
    sequence_bytes = [b"".join(row[6] for row in pieces) for pieces in sequences]
    assert collect_sorted_rows(
        assemble_sequences(packed_df), "sequence_id", "ids"
    ) == list(enumerate(sequence_bytes))


def test_empty_input(nothing):
    assert assemble_sequences(pack_pieces(tokenize_into_pieces(nothing))).count() == 0


def test_query_returns_all_pieces_and_is_no_worse_than_best_fit(
    spark, sample_dir, tokenizer
):
    expected = []
    for doc_id, text in run_corpus_query(
        sample_dir, "SELECT doc_id, text FROM documents"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, piece, end - start, zlib.crc32(ids[start:end])))
    columns = ("doc_id", "piece", "length", "ids_crc32", "sequence_id")
    actual = collect_sorted_rows(packed_pieces(spark, sample_dir), *columns)
    assert [row[:4] for row in actual] == sorted(expected)
    best_fit_plan = pack_best_fit_decreasing(Counter(row[2] for row in actual), 1024)
    assert len({row[4] for row in actual}) <= sum(count for _, count in best_fit_plan)


@settings(deadline=None, max_examples=20)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_plan_is_within_one_sequence_of_brute_force_optimum(lengths):
    def count_min_bins(remaining, free_space):
        if not remaining:
            return len(free_space)
        eligible_bins = [
            n for n, space in enumerate(free_space) if space >= remaining[0]
        ]
        next_states = [
            [*free_space[:n], free_space[n] - remaining[0], *free_space[n + 1 :]]
            for n in eligible_bins
        ]
        return min(
            count_min_bins(remaining[1:], state)
            for state in [*next_states, [*free_space, 12 - remaining[0]]]
        )

    n_sequences = sum(count for _, count in plan_sequences(Counter(lengths), 12))
    assert 0 <= n_sequences - count_min_bins(lengths, []) <= 1
