from __future__ import annotations

import random
import re
from itertools import product

import pytest

from motortally.llm import decontamination
from motortally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from motortally.llm.queries import benchmark_contamination
from motortally.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_rows,
    run_corpus_query,
    documents,
    make_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id LONG, text STRING"


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_finds_all_pairs_at_or_above_threshold(
    spark, configure, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    items = [
        generate_text(size, size)
        for size in (5, 9, 12, 14, 19, 20, 21, 24, 37, 54, 69, 300)
    ]
    texts = []
    for seed in range(1000, 1300):
        words = rng.choice(items).split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.75, 1.05))])
        prefix = generate_text(seed, rng.choice([0, 30, 1500]))
        texts.append(f"{prefix}, {excerpt.title()}%% {generate_text(-seed, 9)}")
    item_shingle_sets = list(map(shingles, items))
    overlaps = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(item_shingle_sets)
    ]
    assert 0.8 in {ratio for *_, ratio in overlaps} and any(
        0.75 < r < 0.8 for *_, r in overlaps
    )
    matches_df = find_contamination(
        documents(spark, texts), make_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_same_rows(
        collect_sorted_rows(matches_df), [row for row in overlaps if row[2] >= 0.8]
    )


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_short_and_unsegmented_items_match_substring_search(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_limit)
    items = [generate_text(seed, 1 + seed % 4) for seed in range(12)]
    items += ["太阳系中最大的行星是哪一颗请回答", "行星", "สวัสดี"]
    texts = [
        f"{generate_text(seed, 300)} {item} {generate_text(-seed, 40)}"
        for seed, item in enumerate(items, 50)
    ]
    texts += [
        "今天的问题是太阳系中最大的行星是哪一颗请回答谢谢",
        generate_text(3, 3),
        items[2],
    ]

    def contains_item(text, item):
        return f" {item} " in f" {text} " if item in items[:12] else item in text

    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (d, i, 1.0) for (d, text), (i, item) in pairs if contains_item(text, item)
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(matches_df) == expected


def test_query_matches_brute_force_sql_join(spark, sample_dir):
    actual = collect_sorted_rows(benchmark_contamination(spark, sample_dir))
    assert any(row[1] for row in actual)
    assert_same_rows(actual, run_corpus_query(sample_dir, BENCHMARK_CONTAMINATION))


def test_edge_case_rows(spark, awkward):
    long_doc_excerpt = " ".join(generate_text(7, 30_000).split()[-20:-5])
    items = [
        (1, generate_text(3, 12)),
        (1, generate_text(3, 12)),
        (0, generate_text(3, 9)),
        (None, generate_text(5, 20)),
    ]
    items += [
        (2, None),
        (3, ""),
        (4, "two words"),
        (5, long_doc_excerpt),
        (6, generate_text(8, 30)),
    ]
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    flags = collect_sorted_rows(flag_contaminated(awkward, benchmark_df))
    assert len(flags) == len(make_edge_case_rows())
    assert [(row[0], row[2], row[4]) for row in flags if row[1]] == [
        (None, 1, 6),
        (4, 1, 4),
        (5, 2, 0),
        (5, 2, 0),
        (6, 1, None),
        (2**62, 1, 5),
    ]
    contaminated_texts = {
        "Two WORDS",
        generate_text(3, 80),
        generate_text(5, 50),
        generate_text(7, 30_000),
        generate_text(8, 30),
    }
    clean_rows = sort_rows(
        row for row in make_edge_case_rows() if row[1] not in contaminated_texts
    )
    assert collect_sorted_rows(drop_contaminated(awkward, benchmark_df)) == clean_rows


def test_empty_corpus_or_benchmark(spark, awkward, nothing):
    assert (
        flag_contaminated(
            nothing, make_df(spark, [(1, "an item")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert drop_contaminated(awkward, make_df(spark, [], ITEMS_SCHEMA)).count() == len(
        make_edge_case_rows()
    )
