"""Tests for the revision history's shuffle volume when no table is small enough to broadcast."""

import pytest

from motortally.operators import joins
from motortally.operators.revisions import build_revision_history
from tests.compare import collect_sorted_rows, get_shuffle_stats
from tests.odd_tables import make_count_row, day, make_df, make_timestamp


@pytest.mark.parametrize(("words", "most"), [(1, 5001), (64, 150)])
def test_prefilter_has_no_false_negatives_at_any_size(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = make_df(spark, "key BIGINT", [(key,) for key in [*range(5000), 50]])
    keys_df = make_df(
        spark, "key INT", [(key,) for key in [*range(0, 5000, 50), 0, None]]
    )
    retained_keys = [
        key
        for (key,) in collect_sorted_rows(joins.prefilter_by_keys(df, keys_df, "key"))
    ]
    assert [key for key in retained_keys if key % 50 == 0] == sorted(
        [*range(0, 5000, 50), 50]
    )
    assert len(retained_keys) <= most


def test_revision_history_shuffles_each_row_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loaded_rows = [
        make_count_row(day(2020, 1), 5, f"M{n}", n // 20, make_timestamp(2020))
        for n in range(1000)
    ]
    resent_rows = [make_count_row(day(2020, 1), 7, "M0", 0, make_timestamp(2021))]
    history_df = build_revision_history(
        *[make_df(spark, "monthly_counts", rows) for rows in (loaded_rows, resent_rows)]
    )
    shuffled_count = sum(
        count
        for columns, count in get_shuffle_stats(history_df)
        if "manufacturer" in columns
    )
    assert 1000 <= shuffled_count < 1100
    assert collect_sorted_rows(
        history_df.where("manufacturer = 'M0'"), "registrations", "valid_to"
    ) == [
        (5, make_timestamp(2021)),
        (7, None),
    ]
