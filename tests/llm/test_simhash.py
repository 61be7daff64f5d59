from __future__ import annotations

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from motortally.llm import simhash
from motortally.llm.queries import simhash_groups
from motortally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_rows,
    make_edge_case_texts,
    documents,
    make_df,
    reference_tokenize,
    generate_text,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            hamming_distance(fingerprints[a], fingerprints[b]) <= 2
            and labels[a] != labels[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), fingerprint, doc_label in zip(rows, fingerprints, labels):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("max_distance, crowd", [(1, 256), (2, 256), (2, 3), (3, 3)])
def test_finds_all_pairs_within_max_distance(spark, max_distance, crowd):
    rng, fingerprints = random.Random(1), [0, 2**64 - 1, 0x9D2C5680A1B2C3D4]
    while len(fingerprints) < 250:
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    fingerprints = sorted(set(map(signed, fingerprints)))
    pairs_df = find_near_duplicate_pairs(
        make_df(spark, zip(fingerprints), "fingerprint LONG"), max_distance, crowd
    )
    expected = {
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    }
    assert set(collect_sorted_rows(pairs_df)) == expected


def test_groups_include_transitive_near_duplicates(spark):
    words = generate_text(1, 600).split()
    rows = make_edge_case_texts()
    for step in range(40):
        words[step * 15] = "edited"
        rows.append((200 - step, " ".join(words)))
    expected = sort_rows(reference_duplicate_groups(rows))
    fingerprint_by_id = {doc_id: fingerprint for doc_id, fingerprint, _ in expected}
    assert any(
        hamming_distance(fingerprint, fingerprint_by_id[component_id]) > 2
        for doc_id, fingerprint, component_id in expected[-30:]
    )
    groups_df = find_near_duplicate_groups(
        make_df(spark, rows, "doc_id LONG, text STRING")
    )
    assert collect_sorted_rows(groups_df) == expected


def test_keeps_exactly_one_row_per_group(awkward):
    duplicates = {(2, ""), (3, " \t\n"), (None, None), (8, generate_text(4, 50))}
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.dtypes == awkward.dtypes
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        {row for row in make_edge_case_rows() if row[:2] not in duplicates}
    )


def test_heavily_duplicated_rows_are_partially_aggregated_before_shuffle(spark):
    rows = [(None, generate_text(1, 30), str(n % 7)) for n in range(3000)] + [
        (0, generate_text(2, 30), "own")
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id INT, text STRING, source STRING")
    )
    assert "partial_min_by" in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(None, generate_text(1, 30)), (0, generate_text(2, 30))]
    )


def test_row_key_collisions_are_resolved_by_doc_id(spark, monkeypatch):
    monkeypatch.setattr(simhash, "row_key", lambda: F.lit(7))
    texts = [
        generate_text(1, 30),
        generate_text(2, 30),
        generate_text(1, 30),
        generate_text(3, 30),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [(0,), (1,), (3,)]


def test_handles_empty_input(nothing):
    assert (
        find_near_duplicate_groups(nothing).count()
        == drop_near_duplicates(nothing).count()
        == 0
    )


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    texts = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{bits % 2**64:016x}", component_id)
        for doc_id, bits, component_id in reference_duplicate_groups(texts)
    ]
    columns = ("doc_id", "fingerprint", "component_id")
    assert collect_sorted_rows(simhash_groups(spark, sample_dir), *columns) == expected


def test_drop_near_duplicates_does_not_broadcast_variants(spark):
    texts = [generate_text(1, 30), generate_text(2, 30), generate_text(1, 30)]
    original_components = simhash.connected_components
    with mock.patch.object(
        simhash, "connected_components", wraps=original_components
    ) as components_spy:
        assert collect_sorted_rows(
            drop_near_duplicates(documents(spark, texts)), "doc_id"
        ) == [(0,), (1,)]
    assert "Broadcast" not in get_physical_plan(components_spy.call_args.args[0])


def test_oversized_bucket_neighbours_are_not_broadcast(spark):
    pairs_df = find_near_duplicate_pairs(spark.range(16).toDF("fingerprint"), crowd=3)
    assert "middle" in get_physical_plan(
        pairs_df
    ) and "Broadcast" not in get_physical_plan(pairs_df)
    expected = {
        (b, a) for a, b in combinations(range(16), 2) if hamming_distance(a, b) <= 2
    }
    assert set(collect_sorted_rows(pairs_df)) == expected
