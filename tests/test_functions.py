import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motortally.functions import numbers, periods
from motortally.functions.file_tags import extract_file_tags
from motortally.functions.text import WHITE_SPACE, is_blank, missing_as_null, trimmed
from tests import plain_python
from tests.odd_tables import COUNTS, day, make_df


def evaluate(spark, func, data_type, values, **kwargs):
    """Apply a column function to each value or pair of values of the given Spark type."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = make_df(
        spark, ", ".join(f"{name} {data_type}" for name in "xy"[: len(rows[0])]), rows
    )
    result_df = df.select(func(*map(F.col, df.columns), **kwargs))
    return [row[0] for row in result_df.collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_trimming_removes_only_unicode_whitespace(spark):
    texts = [
        f"{WHITE_SPACE}A  b{WHITE_SPACE}",
        "\N{ZERO WIDTH SPACE}A\x1f",
        WHITE_SPACE,
        None,
    ]
    assert evaluate(spark, trimmed, "STRING", texts) == ["A  b", texts[1], "", None]
    assert evaluate(spark, is_blank, "STRING", texts) == [False, False, True, True]


def test_null_markers_must_match_exactly(spark):
    texts = [*plain_python.NULL_MARKERS, " N/A", "Null", " "]
    actual = evaluate(spark, missing_as_null, "STRING", texts)
    assert [text for text in actual if text is not None] == [" N/A", "Null", " "]


@pytest.mark.usefixtures("either_mode")
def test_parse_number_matches_reference_on_edge_cases(spark):
    texts = [
        *COUNTS,
        "9" * 15,
        "1" + "0" * 15,
        "0" * 30 + "7",
        "1\n",
        "\x011",
        "1e",
        ".",
        "0x1p3",
    ]
    expected = [plain_python.number(text) for text in texts]
    assert evaluate(spark, numbers.parse_number, "STRING", texts) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE, \td", max_size=7), min_size=50, max_size=200))
def test_parse_number_matches_reference_on_arbitrary_text(spark, texts):
    expected = [plain_python.number(text) for text in texts]
    assert evaluate(spark, numbers.parse_number, "STRING", texts) == expected


def test_to_count_truncates_and_accepts_optional_thousands_separator(spark):
    texts = ["20.9", "-3.9", ".5", "1,234", None]
    assert evaluate(spark, numbers.to_count, "STRING", texts) == [20, -3, 0, 0, 0]
    assert evaluate(spark, numbers.to_count, "STRING", texts[3:], thousands=",") == [
        1234,
        0,
    ]


@pytest.mark.usefixtures("either_mode")
def test_growth_defaults_to_absolute_rounds_half_even_and_requires_positive_base(spark):
    pairs = [(50, 100), (3, 32), (-5, 80), (10, 0), (10, -4), (10, None)]
    unsigned = evaluate(spark, numbers.growth_pct, "BIGINT", pairs)
    assert unsigned == [50.0, 90.62, 106.25, None, None, None]
    signed = evaluate(spark, numbers.growth_pct, "BIGINT", pairs, signed=True)
    assert signed[:3] == [-50.0, -90.62, -106.25]


def test_growth_matches_python_reference_exactly(spark):
    pairs = [
        (current, previous)
        for current in range(0, 200, 3)
        for previous in range(1, 170)
    ]
    expected = [plain_python.compute_growth_pct(*pair) for pair in pairs]
    assert evaluate(spark, numbers.growth_pct, "BIGINT", pairs) == expected


def test_growth_is_never_infinite_or_nan(spark):
    pairs = [(1e14, 1e-300), (math.inf, 1.0), (math.nan, 1.0), (1.0, math.nan)]
    assert evaluate(spark, numbers.growth_pct, "DOUBLE", pairs) == [None] * 4


def test_ratios_round_decimal_ties_to_even(spark):
    pairs = [(345.0, 8.0), (195.0, 8.0), (1.015, 1.0), (1.0, 0.0)]
    ratios = evaluate(spark, numbers.rounded_ratio, "DOUBLE", pairs)
    assert ratios == [43.12, 24.38, 1.02, None]


def test_count_and_percent_formatting(spark):
    totals = evaluate(
        spark, numbers.count_text, "BIGINT", [1234567, 0, -1000, 2**53 + 1]
    )
    assert totals == ["1,234,567", "0", "-1,000", "9,007,199,254,740,993"]
    percentages = evaluate(spark, numbers.percent_text, "DOUBLE", [1234.5, 0.0, None])
    assert percentages == ["1234.50%", "0.00%", None]


@pytest.mark.usefixtures("either_mode")
def test_calendar_functions(spark):
    names = ["JAN", "dec", "Sept", "jan,feb", "", None]
    assert (
        evaluate(spark, periods.month_number, "STRING", names) == [1, 12] + [None] * 4
    )
    years = [2023.0, 0.0, 1e12, None]
    assert (
        evaluate(spark, periods.calendar_year, "DOUBLE", years) == [2023] + [None] * 3
    )
    (december_index,) = evaluate(
        spark, periods.month_index, "DATE", [day(2023, 12, 31)]
    )
    assert evaluate(spark, periods.month_at, "INT", [december_index + 1]) == [
        day(2024, 1)
    ]


def test_tags_are_extracted_from_anywhere_in_file_name(spark):
    expected = {
        "2W_2023_Jan.xlsx": ("2W", 2023, 1),
        "3w-2021-december.xlsx": ("3W", 2021, 12),
        "4W 2024.xlsx": ("4W", 2024, None),
        "4W_2W_2022.xlsx": ("2W", 2022, None),
        "4W_2019_2020_Oct_Feb.xlsx": ("4W", 2019, 10),
        "4W_2022week1.xlsx": ("2W", 2022, None),
        "summary_1999.xlsx": ("Unknown", None, 3),
        "\N{LATIN SMALL LETTER LONG S}ep.xlsx": ("Unknown", None, None),
    }
    actual = evaluate(
        spark,
        lambda name: F.struct(*extract_file_tags(name).values()),
        "STRING",
        expected,
    )
    assert list(map(tuple, actual)) == list(expected.values())
