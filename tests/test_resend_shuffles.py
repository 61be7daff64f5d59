"""Test the shuffle volume of a batch of resent files when no table is small enough to broadcast."""

from motortally.operators.versions import MAX_NAMED_FILES, filter_to_delivered_files
from motortally.sinks.revised import TOMBSTONE_COLUMN, UpsertTable
from tests.compare import collect_sorted_rows, get_shuffle_stats
from tests.odd_tables import make_df


def test_large_batch_does_not_shuffle_unaffected_files(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    file_ids = range(0, 40 * MAX_NAMED_FILES, 20)
    stored_df = spark.range(file_ids.stop).selectExpr(
        "id AS file_id", "2 * id AS registrations"
    )
    result_df = filter_to_delivered_files(
        stored_df, make_df(spark, "file_id BIGINT", list(zip(file_ids)))
    )
    shuffled_rows = sum(
        count
        for columns, count in get_shuffle_stats(result_df)
        if "registrations" in columns
    )
    assert len(file_ids) <= shuffled_rows < 1.1 * len(file_ids)
    assert collect_sorted_rows(result_df) == [
        (file_id, 2 * file_id) for file_id in file_ids
    ]


def test_lookup_returns_latest_rows_without_shuffling_other_keys(
    spark, configure, output
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    initial_df = spark.range(5000).selectExpr("id AS key", "1 AS total")
    table = UpsertTable(spark, output).replace(initial_df, ["key"])
    updates_df = make_df(
        spark, "key BIGINT, total INT", [(1, 2), (2, None), (9, 2), (6000, 2)]
    )
    table.revise(updates_df.withColumn(TOMBSTONE_COLUMN, updates_df["total"].isNull()))
    result_df = table.look_up(
        make_df(spark, "key BIGINT", list(zip([0, 1, 1, 2, 6000, 7000, None])))
    )
    assert 0 < sum(count for _, count in get_shuffle_stats(result_df)) < 50
    assert collect_sorted_rows(result_df) == [(0, 1), (1, 2), (6000, 2)]
