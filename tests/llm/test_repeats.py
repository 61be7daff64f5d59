from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motortally.llm import parcels
from motortally.llm.batches import to_flat_bytes
from motortally.llm.long_repeats import find_repeat_groups
from motortally.llm.queries import repeated_bytes
from motortally.llm.repeat_search import (
    BLOCK_BYTES,
    compute_block_count,
    search_repeats,
)
from motortally.llm.repeats import annotate_repeats, remove_repeats
from motortally.llm.segments import Segmenter
from motortally.llm.suffix_array import PADDING_BYTE, find_maximal_repeats
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_rows,
    make_edge_case_texts,
    run_corpus_query,
    documents,
    make_df,
    generate_text,
)


def brute_force_remove_repeats(rows, width):
    """Yield (doc_id, removed spans, kept bytes) for each row by indexing every byte window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for pos in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[pos : pos + width], doc_id)
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - width + 1) if doc_id is not None else ():
            if first_doc_ids[data[pos : pos + width]] < doc_id:
                removed_mask[pos : pos + width] = True
        bounds = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, [(start, end - start) for start, end in bounds], kept_bytes


def collect_removed_spans(annotated_df):
    rows = annotated_df.select("doc_id", "spans", "kept").collect()
    return sort_rows(
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=12), min_size=1, max_size=5), st.integers(1, 4)
)
def test_find_maximal_repeats_returns_all_occurrences(texts, min_length):
    occurrences = defaultdict(set)
    for row, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((row, start, end - start))

    def is_maximal(adjacent_chars):
        return len(adjacent_chars) > 1 and (
            "" in adjacent_chars or len(set(adjacent_chars)) > 1
        )

    expected = [
        sorted(group)
        for group in occurrences.values()
        if is_maximal([texts[row][:start][-1:] for row, start, _ in group])
        and is_maximal([texts[row][start + size :][:1] for row, start, size in group])
    ]
    padded = np.array(
        [list(text.encode().ljust(12, bytes([PADDING_BYTE]))) for text in texts],
        np.uint8,
    )
    *columns, group_offsets = find_maximal_repeats(
        padded, np.array(list(map(len, texts))), min_length
    )
    entries = list(zip(*(column.tolist() for column in columns)))
    assert sorted(
        sorted(entries[a:b]) for a, b in zip(group_offsets, group_offsets[1:])
    ) == sorted(expected)


@pytest.mark.parametrize("width", [2, 7, 50])
def test_segments_cover_each_window_once_and_equal_windows_share_key(width):
    texts = [
        generate_text(1, 9000),
        "",
        "x",
        generate_text(2, 20) + generate_text(1, 9000),
        "ab" * 100,
    ]
    data, offsets = to_flat_bytes(pa.array(texts))
    segments = Segmenter(data, offsets, width).segments()
    covered, keys_by_window = [], defaultdict(set)
    for start, num_windows, key in zip(segments.start, segments.windows, segments.key):
        for pos in range(start, start + num_windows):
            covered.append(pos)
            keys_by_window[data[pos : pos + width].tobytes()].add(key)
    assert covered == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - width + 1)
    ]
    assert {len(keys) for keys in keys_by_window.values()} == {1}


@pytest.mark.parametrize("width", [5, 50])
def test_removal_matches_brute_force_on_spliced_and_periodic_texts(spark, width):
    rng = random.Random(width)
    source = generate_text(9, 300)
    starts = [[rng.randrange(len(source)) for _ in range(5)] for _ in range(80)]
    texts = [
        "".join(source[pos : pos + rng.randint(30, 120)] for pos in row)
        for row in starts
    ]
    texts += ["a" * 49, "a" * 50, "a" * 200_000, "abc" * 90, "bca" * 17, source, source]
    annotated_df = annotate_repeats(documents(spark, texts), width, block_bytes=30_000)
    assert collect_removed_spans(annotated_df) == sort_rows(
        brute_force_remove_repeats(enumerate(texts), width)
    )


def test_removal_matches_brute_force_on_passage_repeated_in_many_contexts(spark):
    texts = [
        f"{generate_text(n, 6)} {generate_text(-1, 14)} {generate_text(n + 9000, 6)}"
        for n in range(2, 3000)
    ]
    annotated_df = annotate_repeats(documents(spark, texts), block_bytes=100_000)
    assert collect_removed_spans(annotated_df) == sort_rows(
        brute_force_remove_repeats(enumerate(texts), 50)
    )


def test_heavily_duplicated_rows_do_not_skew_blocks(spark):
    rows = [(n, generate_text(n % 150, 20)) for n in range(200)]
    rows += [(160, generate_text(10, 20)), (None, generate_text(11, 20))] * 400
    corpus_df = make_df(spark, rows, "doc_id LONG, text STRING")
    block_sizes_df = search_repeats(
        corpus_df,
        lambda block: pa.table({"size": [len(block.data)]}),
        "size LONG",
        50,
        10_000,
    )
    assert max(collect_sorted_rows(block_sizes_df)) < (20_000,)
    assert collect_removed_spans(
        annotate_repeats(corpus_df, block_bytes=10_000)
    ) == sort_rows(brute_force_remove_repeats(rows, 50))


def test_block_size_grows_only_for_multi_terabyte_corpora():
    assert (
        compute_block_count(0, 8) == 1
        and compute_block_count(1 << 40, 8) == (1 << 40) // BLOCK_BYTES
    )
    assert 10**14 / compute_block_count(10**14, 4000) == pytest.approx(30e6)


def test_corpus_is_shuffled_once(spark, sample_dir):
    deduplicated_df = remove_repeats(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduplicated_df.collect()
    plan = get_physical_plan(deduplicated_df, "simple").partition("== Initial Plan ==")[
        0
    ]
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan


def test_handles_edge_case_rows_and_empty_input(awkward, nothing):
    assert collect_removed_spans(annotate_repeats(awkward)) == sort_rows(
        brute_force_remove_repeats(make_edge_case_texts(), 50)
    )
    assert annotate_repeats(nothing).count() == remove_repeats(nothing).count() == 0


def test_remove_repeats_preserves_schema_and_first_occurrences(awkward):
    remaining_text = "\n" + generate_text(6, 70)
    expected = [row for row in make_edge_case_rows() if row[0] not in (7, 8)]
    expected.append((7, remaining_text, None, len(remaining_text), *expected[0][4:]))
    result_df = remove_repeats(awkward)
    assert result_df.dtypes == awkward.dtypes and collect_sorted_rows(
        result_df
    ) == sort_rows(expected)


def test_partially_repeated_multibyte_character_is_fully_removed(spark):
    shared_text = generate_text(3, 20)
    result_df = remove_repeats(
        documents(spark, [f"é{shared_text}è", f"one ©{shared_text}ê two"])
    )
    assert collect_sorted_rows(result_df)[1] == (1, "one  two")


def test_groups_list_all_occurrences_at_full_length(spark):
    passage = generate_text(1, 60)
    other_passage = generate_text(2, 30)
    texts = [
        f"A{passage}B",
        f"CC{passage}D{other_passage}",
        f"EEE{passage}F{passage}G",
        f"H{other_passage}I",
    ]
    size = len(passage.encode())
    columns = ("group_id", "length", "occurrences", "first_doc_id", "doc_id", "start")
    actual = collect_sorted_rows(
        find_repeat_groups(documents(spark, [*texts, generate_text(3, 20) * 2])),
        *columns,
    )
    groups = {
        key[1:]: [row[4:] for row in rows]
        for key, rows in groupby(actual, lambda r: r[:4])
    }
    assert groups == {
        (size, 4, 0): [(0, 1), (1, 2), (2, 3), (2, size + 4)],
        (len(other_passage.encode()), 2, 1): [(1, size + 3), (3, 1)],
    }


def reference_maximal_repeats(texts, min_length):
    """Yield (length, occurrences) per cross-document maximal repeat by extending windows bytewise."""
    pending = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for pos in range(len(text) - min_length + 1):
            pending[text[pos : pos + min_length]].append((doc_id, pos))
    while pending:
        repeat, occurrences = pending.popitem()
        left_contexts = {
            texts[doc_id][pos - 1 : pos] or doc_id for doc_id, pos in occurrences
        }
        if len(left_contexts) > 1 and len({doc_id for doc_id, _ in occurrences}) > 1:
            next_bytes = [
                texts[doc_id][pos + len(repeat) :][:1] for doc_id, pos in occurrences
            ]
            if len(set(next_bytes)) > 1 or b"" in next_bytes:
                yield len(repeat), occurrences
            for occurrence, byte in zip(occurrences, next_bytes):
                if byte:
                    pending[repeat + byte].append(occurrence)


def test_nested_and_overlapping_groups_match_brute_force_and_cover_removed_spans(spark):
    rng = random.Random(1)
    source = generate_text(9, 200)
    starts = [[rng.randrange(len(source)) for _ in range(3)] for _ in range(12)]
    texts = [
        "".join(source[pos : pos + rng.randint(40, 500)] for pos in row)
        for row in starts
    ]
    texts += [
        source,
        source,
        source[:411],
        source[150:260],
        "ab" * 60,
        "ba" * 40,
        "",
        "x" * 55,
    ]
    actual = collect_sorted_rows(
        find_repeat_groups(documents(spark, texts), block_bytes=5000)
    )
    groups = [
        (key, [row[4:] for row in rows])
        for key, rows in groupby(actual, lambda r: r[:4])
    ]
    expected = sorted(reference_maximal_repeats([text.encode() for text in texts], 50))
    assert sorted((key[1], occurrences) for key, occurrences in groups) == expected
    assert all(
        key[2:] == (len(occurrences), occurrences[0][0]) for key, occurrences in groups
    )

    covered = {
        (doc_id, pos + n)
        for _, size, _, first_doc_id, doc_id, pos in actual
        if doc_id > first_doc_id
        for n in range(size)
    }
    spans = [
        (doc_id, *span)
        for doc_id, doc_spans, _ in brute_force_remove_repeats(enumerate(texts), 50)
        for span in doc_spans
    ]
    assert covered == {
        (doc_id, pos + n) for doc_id, pos, size in spans for n in range(size)
    }


def test_relay_routing_limits_fan_out_without_changing_results(spark, monkeypatch):
    terabyte_router = parcels.ShuffleRouter.among(compute_block_count(1 << 40, 8))
    destinations = np.arange(terabyte_router.parties)
    assert len(terabyte_router.send(7, destinations, destinations)) == 512

    monkeypatch.setattr(parcels, "DIRECT_PARTIES", 2)
    texts = [
        f"{generate_text(n, 30)} {generate_text(n % 7, 25)} {generate_text(n + 500, 5)}"
        for n in range(7, 200)
    ]
    annotated_df = annotate_repeats(documents(spark, texts), block_bytes=7000)
    assert collect_removed_spans(annotated_df) == sort_rows(
        brute_force_remove_repeats(enumerate(texts), 50)
    )


def test_query_matches_brute_force(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    texts = run_corpus_query(data_dir, "SELECT doc_id, text FROM documents")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_repeats(texts, 50):
        num_removed = sum(length for _, length in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert collect_sorted_rows(repeated_bytes(spark, data_dir)) == sorted(expected)
