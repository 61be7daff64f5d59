"""Tests for toxicity scoring. All insults and misspellings are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motortally.llm.fuzzy_lexicon import CHARACTERS_PER_EDIT, NO_TERM, FuzzyLexicon
from motortally.llm.queries import toxicity_scores
from motortally.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.texts import make_edge_case_rows, documents, make_df, generate_text

LABELS_SCHEMA = "doc_id LONG, toxic INT"
FIXED_WEIGHT_MODEL = ToxicityModel({"idiot": 1.0, "moron": 1.0, "nincompoop": 1.0})


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    costs = [edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1]
    costs.append(edit_distance(a[1:], b[1:]) + (a[0] != b[0]))
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(costs)


@settings(deadline=None)
@given(
    st.lists(st.text("aé", min_size=3, max_size=11), max_size=6),
    st.lists(st.text("aaéé😀", max_size=14), min_size=10, max_size=30),
    st.integers(0, 2),
)
def test_fuzzy_lexicon_finds_nearest_term_within_edit_limit(terms, words, max_edits):
    words += [
        term[1] + term[0] + term[2:-1] + suffix
        for term in terms
        for suffix in ("", "a", "é")
    ]

    def find_nearest_term(word):
        edit_limits = [
            min(max_edits, len(term) // CHARACTERS_PER_EDIT) for term in terms
        ]
        candidates = [
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        return min(
            (pair for pair in candidates if pair[0] <= edit_limits[pair[1]]),
            default=(0, NO_TERM),
        )

    term_ids, edits = FuzzyLexicon(terms, max_edits).look_up(pa.array(words))
    assert list(zip(edits.tolist(), term_ids.tolist())) == list(
        map(find_nearest_term, words)
    )


@settings(deadline=None)
@given(
    st.lists(st.from_regex(r"[aé]{1,7}\*?", fullmatch=True), max_size=6),
    st.lists(st.text("aaéé*😀", max_size=14), min_size=10, max_size=30),
)
def test_stems_match_words_by_prefix(terms, words):
    words += [
        term.rstrip("*") + suffix for term in terms for suffix in ("", "a", "x" * 20)
    ]

    def find_matches(word):
        for term_id, term in enumerate(terms):
            if term.endswith("*"):
                if word.startswith(term[:-1]):
                    yield 0, term_id
            elif edit_distance(word, term) <= len(term) // CHARACTERS_PER_EDIT:
                yield edit_distance(word, term), term_id

    term_ids, edits = FuzzyLexicon(terms).look_up(pa.array(words))
    expected = [min(find_matches(word), default=(0, NO_TERM)) for word in words]
    assert list(zip(edits.tolist(), term_ids.tolist())) == expected


def test_flags_misspelled_abuse_but_not_quotations(spark):
    cases = {
        "You idiot, you utter moron!": True,
        "you id*ot, what a M0R0N": True,
        "such a nincompop and an idoit": True,
        'He wrote "hello" and left, you idiot': True,
        'An unclosed " mark, idiot and moron\nand another " here': True,
        'The letter began "you idiot, you utter moron" and went on.': False,
        "Im Brief stand „idiot und moron“ am Anfang.": False,
        "The word idiot comes from Greek.": False,
        "A mild and pleasant afternoon.": False,
    }
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, cases), FIXED_WEIGHT_MODEL)
    )
    assert dict(zip(cases, (row[1] >= 0.5 for row in scores))) == cases
    assert [scores[n][2:] for n in (0, 2, 5)] == [(2, 0, 0), (2, 2, 0), (2, 0, 2)]


def test_scores_match_reference_implementation(spark):
    def reference_score(text):
        words = [
            (
                word[0],
                line[: word.start()].count('"') % 2 == 1 and '"' in line[word.end() :],
            )
            for line in text.split("\n")
            for word in re.finditer("[a-z]+", line)
        ]
        word_scores = [0.0] * len(words)
        for pos, (word, is_quoted) in enumerate(words):
            edits = min(edit_distance(word, term) for term in FIXED_WEIGHT_MODEL.terms)
            context_words = {
                neighbour for neighbour, _ in words[max(pos - 4, 0) : pos + 5]
            }
            context_weight = (
                0.15 if is_quoted else 2.0 if "you" in context_words else 1.0
            )
            word_scores[pos] = (
                (edits <= 1)
                * 0.75**edits
                * context_weight
                * (0.4 if "said" in context_words else 1.0)
            )
        max_window_score = max(
            (sum(word_scores[pos : pos + 100]) for pos in range(len(word_scores))),
            default=0,
        )
        features = [
            1,
            *map(math.log1p, (sum(word_scores), max_window_score, len(words))),
        ]
        logit = sum(
            weight * value for weight, value in zip(FIXED_WEIGHT_MODEL.curve, features)
        )
        return 1 / (1 + math.exp(-logit))

    rng = random.Random(2)
    vocabulary = [
        "idiot",
        "idoit",
        "morn",
        "you",
        "said",
        '"',
        "\n",
        *["plain", "talk"] * 6,
    ]
    texts = [" ".join(rng.choices(vocabulary, k=size)) for size in range(0, 300, 3)]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, texts), FIXED_WEIGHT_MODEL), "doc_id", "score"
    )
    assert_same_rows(scores, enumerate(map(reference_score, texts)))


def test_training_learns_long_words_and_stems_from_bounded_sample(spark):
    word, stem = "blarg" * 20, "grobn" * 5
    variants = [
        f"{stem}{first}{second}" for first in "bcdfghjkmp" for second in "bcdfgh"
    ]
    texts = [generate_text(n, 30) for n in range(400)]
    texts += [
        f"{generate_text(n, 9)} {word} {generate_text(n + 99, 3)} {variant} {n}"
        for n, variant in enumerate(variants)
    ]
    labels_df = make_df(
        spark, [(n, int(n >= 400)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = train_toxicity_model(documents(spark, texts), labels_df, max_examples=230)
    assert set(model.terms) == {word, f"{stem}*"}


def test_context_does_not_cross_document_boundaries(spark):
    texts = ['you said "', "idiot", '" you', "idiot"]
    scores = collect_sorted_rows(
        score_toxicity(
            documents(spark, [*texts[:3], ""]).coalesce(1), FIXED_WEIGHT_MODEL
        )
    )
    assert (
        scores[1][1:]
        == collect_sorted_rows(
            score_toxicity(documents(spark, texts[3:]), FIXED_WEIGHT_MODEL)
        )[0][1:]
    )


def test_training_ignores_duplicate_texts_and_allowlists_benign_near_matches(spark):
    clean_texts = [
        f"{generate_text(n, 30)} blurgle {generate_text(n + 500, 5)}"
        for n in range(200)
    ]
    toxic_texts = [
        f"{generate_text(n, 9)} blargle {generate_text(n + 500, 9)} snarf {n}"
        for n in range(200, 230)
    ]
    duplicate_texts = ["quiet bystander words blargle snarf"] * 40
    texts = clean_texts + toxic_texts + duplicate_texts
    labels_df = make_df(
        spark,
        [(n, int(n >= len(clean_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert set(model.terms) == {"blargle", "snarf"} and model.innocent == {"blurgle"}
    test_df = documents(
        spark, ["a blargel and a snaarf", "quiet bystander blurgle blurgle"]
    )
    assert collect_sorted_rows(drop_toxic(test_df, model), "doc_id") == [(1,)]


def test_training_learns_stem_from_rare_variants_but_not_from_single_term(spark):
    variants = [
        f"grobn{first}{second}" for first in "bcdfghjkmp" for second in "bcdfgh"
    ]
    clean_texts = [f"{generate_text(n, 30)} {'grobnia' * (n < 3)}" for n in range(200)]
    toxic_texts = [
        f"{generate_text(n + 200, 9)} {variants[n]} {generate_text(n + 500, 4)} snarfle {generate_text(n, 4)} {variants[n + 30]}"
        for n in range(30)
    ]
    labels_df = make_df(
        spark,
        [
            (n, int(n >= len(clean_texts)))
            for n in range(len(clean_texts + toxic_texts))
        ],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, clean_texts + toxic_texts), labels_df)
    assert set(model.terms) == {"grobn*", "snarfle"} and model.innocent == {"grobnia"}
    test_df = documents(
        spark, ["grobnest of grobnheads", "Grobnia, Grobnia", "snarfing snarfers"]
    )
    assert collect_sorted_rows(drop_toxic(test_df, model), "doc_id") == [(1,), (2,)]


def test_held_out_precision_and_recall(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, data_dir).where("held_out").join(labels_df, "doc_id")
    )
    pairs = collect_sorted_rows(held_out_df, "toxic", "predicted")
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9


def test_handles_edge_case_rows_and_empty_input(awkward, nothing):
    model = ToxicityModel({"two": 1.0, "words": 1.0}, curve=(-1.0, 9.0, 0.0, 0.0))
    scores = collect_sorted_rows(score_toxicity(awkward, model), "doc_id", "score")
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < score < 1 for _, score in scores
    )
    assert collect_sorted_rows(drop_toxic(awkward, model)) == sort_rows(
        r for r in make_edge_case_rows() if r[0] != 4
    )
    assert (
        score_toxicity(nothing, model).count()
        == drop_toxic(nothing, model).count()
        == 0
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 0), (1, 1), (2, None), (5, 0), (5, 1), (9, 1)]]
)
def test_flags_nothing_when_a_label_class_is_missing(spark, awkward, labels):
    model = train_toxicity_model(awkward, make_df(spark, labels, LABELS_SCHEMA))
    assert not model.terms and drop_toxic(awkward, model).count() == len(
        make_edge_case_rows()
    )
