from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from motortally.llm.filter_audit import (
    audit_documents,
    audit_filters,
    find_cheapest_orders,
    compute_filter_overlaps,
)
from motortally.llm.queries import filter_interactions
from motortally.llm.queries_sql import FILTER_INTERACTIONS
from tests.compare import (
    assert_same_rows,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.texts import (
    make_edge_case_texts,
    run_corpus_query,
    make_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id LONG, quality INT, toxic INT, mask STRING"


def reference_filter_audit(documents, labels):
    """Yield the expected audit rows by applying the filters sequentially in every order."""

    def get_failed_filters(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same_text_ids = [
            n for n, other, _ in documents if (other or "") == text and n is not None
        ]
        conditions = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            set(text) & set("#$%&*|"),
            doc_id is not None and min(same_text_ids) < doc_id,
        )
        return {name for name, failed in zip("ABCDE", conditions) if failed}

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [
        (doc_id, part or "", get_failed_filters(doc_id, text or ""))
        for doc_id, text, part in documents
    ]
    for part in {row[1] for row in evaluated}:
        part_rows, audit_rows, shapley = (
            [row for row in evaluated if row[1] == part],
            [],
            Counter(),
        )
        for order in map("".join, permutations("ABCDE")):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, _, failures in remaining if name in failures
                ]
                remaining = [row for row in remaining if name not in row[2]]
                redundant = sum(name in failures for *_, failures in part_rows) - len(
                    removed_ids
                )
                unique = sum(failures == {name} for *_, failures in part_rows)
                lost_counts = [
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                audit_rows.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique,
                        *lost_counts,
                        name,
                    )
                )
                shapley[name] += len(removed_ids)
        yield from ((part, *row[:-1], shapley[row[-1]], row[-1]) for row in audit_rows)


def test_edge_case_and_borderline_documents_match_reference(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{n % n_distinct}" for n in range(n_words))

    borderline = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(65, 100),
        make_text(64, 100),
        make_text(9, 90) + "|",
    ]
    borderline += [
        "A" + "é" * 19,
        "A" + "😀" * 18,
        "a b " * 25,
        generate_text(1, 70).upper(),
    ] * 2
    texts = [*make_edge_case_texts(), *enumerate(borderline, 100)]
    documents = [(*row, [None, "", "web", "Web"][n % 4]) for n, row in enumerate(texts)]
    labels = [
        (1, 1, 1),
        (4, 1, 0),
        (4, 1, 1),
        (8, 1, None),
        (None, 1, 1),
        (103, 0, 1),
        (999, 1, 1),
    ]
    schema = "doc_id LONG, text STRING, source STRING, part INT, words INT, digest INT, A INT"
    audit_df = audit_documents(
        make_df(spark, documents, schema), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(audit_df) == sort_rows(
        reference_filter_audit(documents, labels)
    )


def test_empty_tables(spark, awkward, nothing):
    empty_labels_df = make_df(spark, [], LABELS_SCHEMA)
    assert collect_sorted_rows(audit_documents(nothing, empty_labels_df, "lang")) == []
    lost_counts = collect_sorted_rows(
        audit_documents(awkward, empty_labels_df, "lang"),
        "part",
        "good_lost",
        "toxic_lost",
    )
    assert lost_counts == [("", 0, 0)] * 600


def test_custom_filter_shapley_values_sum_to_total_removed(spark):
    id_col = F.col("id")
    failures = {
        "x": id_col % 2 == 0,
        "y": id_col % 3 == 0,
        "z": F.when(id_col < 5, True),
    }
    audit_df = audit_filters(spark.range(60), failures, F.lit("all"))
    shapley_values = dict(collect_sorted_rows(audit_df, "filter", "shapley"))
    assert audit_df.count() == 18 and sum(shapley_values.values()) == 6 * 41
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(spark.range(1), {"long": id_col > 0}, F.lit("all"))


def test_cheapest_order_accounts_for_filter_cost_and_selectivity(spark):
    id_col = F.col("id")
    failures = {"x": id_col % 2 == 0, "y": id_col % 3 == 0, "z": id_col < 0}
    audit_df = audit_filters(spark.range(60), failures, F.lit("all"))
    assert collect_sorted_rows(find_cheapest_orders(audit_df)) == [
        ("all", "xyz", 60 + 30 + 20, 60 + 60 + 40)
    ]
    weighted_df = find_cheapest_orders(audit_df, {"x": 10, "z": 0})
    assert collect_sorted_rows(weighted_df) == [
        ("all", "yxz", 60 + 10 * 40, 10 * 60 + 30)
    ]


def test_overlaps_distinguish_independent_and_subsumed_filters(spark):
    id_col = F.col("id")
    failures = {
        "w": id_col < 0,
        "x": id_col % 2 == 0,
        "y": id_col % 3 == 0,
        "z": id_col % 4 == 0,
    }
    overlaps_df = compute_filter_overlaps(
        audit_filters(spark.range(48), failures, F.lit("all"))
    )
    actual = {
        name + other: tuple(metrics)
        for _, name, other, *metrics in collect_sorted_rows(overlaps_df)
    }
    assert len(actual) == 12 and actual["yx"] == (16, 8, 0.5, 1.0)
    assert (actual["zx"], actual["xz"]) == ((12, 12, 1.0, 2.0), (24, 12, 0.5, 2.0))
    assert (actual["wx"], actual["xw"]) == ((0, 0, None, None), (24, 0, 0.0, None))
    single_filter_df = audit_filters(spark.range(3), {"x": id_col > 0}, F.lit("all"))
    assert collect_sorted_rows(compute_filter_overlaps(single_filter_df)) == []


def test_query_matches_sql_without_cross_join(spark, sample_dir):
    result_df = filter_interactions(spark, sample_dir)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(result_df))
    assert_same_rows(
        collect_sorted_rows(result_df),
        run_corpus_query(sample_dir, FILTER_INTERACTIONS),
    )
