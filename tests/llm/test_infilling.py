from __future__ import annotations

import hashlib
import re
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motortally.llm import infilling
from motortally.llm.infilling import FimConfig, apply_fim, invert_fim
from motortally.llm.queries import infilled_texts
from motortally.llm.queries_sql import INFILLED_TEXTS
from tests.compare import (
    assert_same_rows,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_edge_case_texts,
    run_corpus_query,
    documents,
    make_df,
    generate_text,
)

COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text")
PATTERNS = {
    "token": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
# Texts with boundary characters that could be mistaken for a sentinel, terminator or whitespace.
EDGE_CASE_TEXTS = [
    "a <P",
    "S> b",
    "<",
    " lead",
    "trail \n",
    "ÿ \xff\x00 😀",
    "a b　c\x85",
    "\r\n\n",
]


def reference_infill(doc_id, text, settings):
    text = text or ""
    units = re.findall(PATTERNS[settings.unit], text)
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    draws = [int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    is_ineligible = not text or any(sentinel in text for sentinel in settings.sentinels)
    if is_ineligible or draws[2] % 100 >= settings.percent:
        return doc_id, len(units), "plain", None, None, text
    p, s, m = map("".join, zip(settings.sentinels, (prefix, suffix, middle)))
    form, context = (
        ("spm", s + p) if draws[3] % 100 < settings.spm_percent else ("psm", p + s)
    )
    return doc_id, len(units), form, len(prefix), len(middle), context + m


@pytest.mark.parametrize(
    "settings",
    [
        FimConfig(),
        FimConfig("line", 100, 50, 7, ("<fim_prefix>", "<fim_suffix>", "<fim_middle>")),
        FimConfig("character", 100, 50),
    ],
    ids=lambda settings: settings.unit,
)
def test_fim_matches_reference_and_round_trips(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS * 12,
        "has <M> inside",
        "<fim_middle>",
        *[generate_text(1, 60_000)] * 6,
    ]
    texts += [generate_text(n, n).replace("a ", "a\n") for n in range(60)]
    fim_df = apply_fim(documents(spark, texts), settings)
    expected = [reference_infill(*row, settings) for row in enumerate(texts)]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    restored_col = invert_fim(F.col("text"), F.col("form"), settings)
    actual = collect_sorted_rows(fim_df.select(*COLUMNS, restored_col))
    assert actual == [(*row, text) for row, text in zip(expected, texts)]


@examples(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("ab \né😀", max_size=30), st.integers(0, 99), st.integers(0, 99)
        )
    ),
    st.sampled_from(list(PATTERNS)),
    st.integers(1, 9),
)
def test_splits_texts_spanning_multiple_windows(rows, unit, window_units):
    texts = pa.array([text for text, *_ in rows], pa.string())
    draws = (pa.array([row[i] for row in rows], pa.int64()) for i in (1, 2))
    with (
        mock.patch.object(infilling, "_WINDOW_UNITS", window_units),
        mock.patch.object(infilling, "_pieces", wraps=infilling._pieces) as pieces_spy,
    ):
        counts, pieces = infilling._split_texts(texts, *draws, unit)
    assert all(
        len(call.args[0].flatten()) <= window_units
        for call in pieces_spy.call_args_list
    )
    for i, (text, *row_draws) in enumerate(rows):
        units = re.findall(PATTERNS[unit], text)
        start, end = sorted(draw % (len(units) + 1) for draw in row_draws)
        expected = [
            len(units),
            *map("".join, (units[:start], units[start:end], units[end:])),
        ]
        assert [column[i].as_py() for column in (counts, *pieces)] == expected


def test_edge_case_rows(spark, awkward, nothing):
    settings = FimConfig(percent=100)
    fim_df = apply_fim(
        awkward.withColumns({"Form": F.lit(1), "result": F.lit(2)}), settings
    )
    assert collect_sorted_rows(fim_df, *COLUMNS) == sort_rows(
        reference_infill(*row, settings) for row in make_edge_case_texts()
    )
    assert fim_df.columns == [
        "doc_id",
        "lang",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "result",
        *COLUMNS[1:],
    ]
    assert collect_sorted_rows(apply_fim(nothing)) == []


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = make_df(spark, [(1, b"a \xff b")], "doc_id LONG, text BINARY")
    assert collect_sorted_rows(apply_fim(malformed_df), *COLUMNS) == [
        reference_infill(1, "a � b", FimConfig())
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "word"},
        {"percent": 101},
        {"sentinels": ("<P>", "<P>", "<M>")},
        {"sentinels": ("|P|", "|S|", "|M|")},
        {"sentinels": ("", "<S>", "<M>")},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        FimConfig(**wrong)


def test_query_matches_sql_in_single_pass_without_shuffle(spark, sample_dir):
    result_df = infilled_texts(spark, sample_dir)
    plan = get_physical_plan(result_df, "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_same_rows(
        collect_sorted_rows(result_df), run_corpus_query(sample_dir, INFILLED_TEXTS)
    )
