from unittest import mock

import pytest

from motortally.operators import versions
from motortally.operators.revisions import get_snapshot_as_of
from motortally.operators.rollups import SOURCE_ROWS
from motortally.operators.selections import MONTHLY
from motortally.operators.versions import resolve_versions
from motortally.plans.dashboard import compute_view_growth
from motortally.plans.late_files import (
    IncompleteDeliveryError,
    apply_late_files,
    align_with_stored_versions,
    current_growth_table,
    facts_table,
    run_initial_load,
    read_facts,
    refresh_growth,
    write_facts,
    write_current_growth,
    write_history,
    upsert_files,
)
from motortally.sources.inputs import read_input
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows
from tests.odd_tables import make_count_row, day, make_df, make_timestamp
from tests.stops import Stopped, stop_before_commit
from tests.writes import rows_written


def make_file_version(file_id, year, **counts):
    return [
        make_count_row(day(2020, 1), n, maker, file_id, make_timestamp(year))
        for maker, n in counts.items()
    ]


def test_upsert_is_atomic_and_idempotent(spark, output):
    untouched = make_file_version(1, 2020, A=1)
    newer_than_resent = make_file_version(2, 2023, A=2)
    loaded_rows = (
        untouched
        + newer_than_resent
        + make_file_version(3, 2023, A=3, B=3)
        + make_file_version(4, 2023, A=4)
    )
    latest_rows = (
        make_file_version(3, 2025, A=30)
        + make_file_version(4, 2023, A=40)
        + make_file_version(5, 2021, A=50)
    )
    resent_df = make_df(
        spark,
        "resent_counts",
        latest_rows + make_file_version(2, 2022, A=0) + make_file_version(3, 2024, B=0),
    )

    table = write_facts(make_df(spark, "monthly_counts", loaded_rows), output)
    initial_folders = set(table.layers.folders())
    with stop_before_commit("facts"), pytest.raises(Stopped):
        upsert_files(table, resent_df)
    assert collect_sorted_rows(read_facts(table)) == sort_rows(loaded_rows)
    for _ in range(2):
        upsert_files(table, resent_df)
        assert collect_sorted_rows(read_facts(table)) == sort_rows(
            untouched + newer_than_resent + latest_rows
        )
    assert initial_folders < set(table.layers.folders())


def test_incremental_refresh_matches_full_recomputation(spark, data_dir, output):
    loaded_df = read_input(spark, data_dir, "monthly_counts")
    resent_df = read_input(spark, data_dir, "resent_counts")
    table = write_current_growth(loaded_df, output)
    assert not refresh_growth(table, loaded_df, resent_df).isEmpty()
    recomputed_df = compute_view_growth(
        resolve_versions(loaded_df, resent_df).merged, MONTHLY
    )
    assert collect_sorted_rows(table.read().drop(SOURCE_ROWS)) == collect_sorted_rows(
        recomputed_df
    )
    assert refresh_growth(table, loaded_df, resent_df).isEmpty()


def test_refresh_writes_only_changed_and_dependent_months(spark, output):
    months = [day(2019, 12), day(2020, 12), day(2021, 1), day(2021, 12), day(2022, 12)]
    rows = [
        make_count_row(month, 10, file_id=file_id)
        for file_id, month in enumerate(months)
    ]
    loaded_df = make_df(spark, "monthly_counts", rows)
    table = write_current_growth(loaded_df, output)
    resent_df = make_df(
        spark, "resent_counts", [make_count_row(day(2020, 12), 20, file_id=1)]
    )
    with rows_written(output) as get_written_count:
        changes_df = refresh_growth(table, loaded_df, resent_df)
    assert collect_sorted_rows(
        changes_df, "month_start", "change_kind", "yoy_growth_pct", "qoq_growth_pct"
    ) == [
        (day(2020, 12), "changed", 100.0, None),
        (day(2021, 1), "changed", None, 50.0),
        (day(2021, 12), "changed", 50.0, None),
    ]
    assert get_written_count() == 3


def test_unchanged_delivery_writes_no_rows(spark, output):
    loaded_df = make_df(spark, "monthly_counts", make_file_version(1, 2020, A=1, B=2))
    table = write_current_growth(loaded_df, output)
    resent_df = make_df(spark, "resent_counts", make_file_version(1, 2021, B=2, A=1))
    with rows_written(output) as get_written_count:
        assert refresh_growth(table, loaded_df, resent_df).isEmpty()
    assert get_written_count() == 0


def test_successive_deliveries_keep_facts_and_growth_consistent(spark, output):
    loaded_rows = make_file_version(1, 2019, X=9) + make_file_version(1, 2020, A=1)
    run_initial_load(make_df(spark, "monthly_counts", loaded_rows), output)
    first_df = make_df(
        spark,
        "resent_counts",
        make_file_version(1, 2022, B=2) + make_file_version(2, 2021, A=3),
    )
    with stop_before_commit("facts"), pytest.raises(Stopped):
        apply_late_files(first_df, output)
    apply_late_files(first_df, output)
    second_df = make_df(
        spark,
        "resent_counts",
        make_file_version(1, 2021, C=4) + make_file_version(2, 2023, D=5),
    )
    changes_df = apply_late_files(second_df, output)

    assert collect_sorted_rows(changes_df, "manufacturer", "change_kind") == [
        ("A", "removed"),
        ("D", "added"),
    ]
    facts_df = read_facts(facts_table(spark, output))
    assert collect_sorted_rows(facts_df) == sort_rows(
        make_file_version(1, 2022, B=2) + make_file_version(2, 2023, D=5)
    )
    stored_df = current_growth_table(spark, output).read().drop(SOURCE_ROWS)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        compute_view_growth(facts_df, MONTHLY)
    )


def test_partially_applied_delivery_blocks_next_until_retried(spark, output):
    run_initial_load(
        make_df(spark, "monthly_counts", make_file_version(1, 2020, A=1)), output
    )
    first_df = make_df(spark, "resent_counts", make_file_version(1, 2021, A=20))
    second_df = make_df(spark, "resent_counts", make_file_version(1, 2022, A=300))
    with stop_before_commit("facts"), pytest.raises(Stopped):
        apply_late_files(first_df, output)
    with pytest.raises(IncompleteDeliveryError):
        apply_late_files(second_df, output)
    for delivery_df in (first_df, second_df):
        apply_late_files(delivery_df, output)
    assert collect_sorted_rows(
        current_growth_table(spark, output).read(), "registrations"
    ) == [(300,)]


def test_resent_file_writes_only_its_rows_and_affected_months(spark, output):
    months = [day(year, month) for year in range(2019, 2024) for month in range(1, 13)]
    loaded_rows = [
        make_count_row(
            month,
            10 + (file_id + maker) % 7,
            f"M{maker}",
            file_id,
            make_timestamp(2024),
        )
        for file_id, month in enumerate(months)
        for maker in range(100)
    ]
    run_initial_load(make_df(spark, "monthly_counts", loaded_rows), output)
    _, *resent_rows = [
        (*row[:-1], make_timestamp(2025)) for row in loaded_rows if row[0] == 17
    ]
    resent_rows[:5] = [(*row[:-2], 99, row[-1]) for row in resent_rows[:5]]
    with rows_written(output) as get_written_count:
        apply_late_files(make_df(spark, "resent_counts", resent_rows), output)

    # Five updated rows and one deleted row each affect two quarters and the same month a year later.
    assert get_written_count() == 99 + 6 * 7
    facts_df = read_facts(facts_table(spark, output))
    assert collect_sorted_rows(facts_df) == sort_rows(
        [row for row in loaded_rows if row[0] != 17] + resent_rows
    )
    stored_df = current_growth_table(spark, output).read().drop(SOURCE_ROWS)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        compute_view_growth(facts_df, MONTHLY)
    )


def test_small_deliveries_use_filter_pushdown_and_large_ones_use_join(spark, output):
    loaded_rows = [
        row for file_id in range(160) for row in make_file_version(file_id, 2020, A=1)
    ]
    table = write_facts(make_df(spark, "monthly_counts", loaded_rows), output)
    resent_df = make_df(
        spark,
        "resent_counts",
        make_file_version(7, 2021, A=2) + make_file_version(9, 2021, A=2),
    )
    pushdown_df, _ = align_with_stored_versions(table, resent_df)
    with mock.patch.object(versions, "MAX_NAMED_FILES", 1):
        joined_df, _ = align_with_stored_versions(table, resent_df)
    assert collect_sorted_rows(pushdown_df.drop("bucket")) == [
        loaded_rows[7],
        loaded_rows[9],
    ]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(pushdown_df)
    assert "In(file_id" in get_physical_plan(pushdown_df, "formatted")


def test_month_can_be_deleted_and_reinserted_across_layer_compaction(spark, output):
    unchanged_rows = make_file_version(1, 2020, A=5) + [
        make_count_row(day(2021, 1), 8, "B", 3, make_timestamp(2021))
    ]
    run_initial_load(make_df(spark, "monthly_counts", unchanged_rows), output)
    for year, counts in enumerate([{"B": 2}, {"A": 0}, {"B": 4}, {"C": 1}], 2021):
        apply_late_files(
            make_df(spark, "resent_counts", make_file_version(2, year, **counts)),
            output,
        )
        expected_facts_df = make_df(
            spark,
            "monthly_counts",
            unchanged_rows + make_file_version(2, year, **counts),
        )
        assert collect_sorted_rows(
            read_facts(facts_table(spark, output))
        ) == collect_sorted_rows(expected_facts_df)
        stored_df = current_growth_table(spark, output).read().drop(SOURCE_ROWS)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            compute_view_growth(expected_facts_df, MONTHLY)
        )


def test_refresh_does_not_require_unchanged_facts(spark, output):
    unchanged_rows = make_file_version(1, 2020, A=100, B=0)
    replaced_rows = make_file_version(2, 2020, A=10, B=5, C=0)
    table = write_current_growth(
        make_df(spark, "monthly_counts", unchanged_rows + replaced_rows), output
    )
    resent_df = make_df(spark, "resent_counts", make_file_version(2, 2021, A=11))
    changes_df = refresh_growth(
        table, make_df(spark, "monthly_counts", replaced_rows), resent_df
    )
    assert collect_sorted_rows(
        changes_df, "manufacturer", "change_kind", "registrations"
    ) == [
        ("A", "changed", 111),
        ("B", "changed", 0),
        ("C", "removed", None),
    ]


def test_history_supports_point_in_time_queries(spark, output):
    def make_row(file_id, year, arrival_year, count):
        return make_count_row(
            day(year, 1), count, "A", file_id, make_timestamp(arrival_year)
        )

    loaded_df = make_df(
        spark,
        "monthly_counts",
        [make_row(1, 2019, 2021, 40), make_row(2, 2020, 2020, 50)],
    )
    resent_rows = [
        make_row(2, 2020, 2022, 50),
        make_row(2, 2018, 2023, 0),
        make_row(2, 2020, 2024, 30),
    ]
    history_df = write_history(
        loaded_df, make_df(spark, "resent_counts", resent_rows), output
    ).read()
    columns = ("valid_from", "valid_to", "registrations", "yoy_growth_pct")
    assert collect_sorted_rows(
        history_df.where("month_start = '2020-01-01'"), *columns
    ) == [
        (make_timestamp(2020), make_timestamp(2021), 50, None),
        (make_timestamp(2021), make_timestamp(2023), 50, 25.0),
        (make_timestamp(2024), None, 30, 25.0),
    ]
    snapshot_rows = collect_sorted_rows(
        get_snapshot_as_of(history_df, make_timestamp(2023)),
        "month_start",
        "registrations",
    )
    assert snapshot_rows == [(day(2018, 1), 0), (day(2019, 1), 40)]
