import math
import random

from motortally.sinks.revised import UpsertTable, _select_layers_to_compact
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.odd_tables import make_df
from tests.writes import rows_written


def test_table_matches_reference_dict_after_upserts_deletes_and_compaction(
    spark, output
):
    table = UpsertTable(spark, output)
    rng = random.Random(1)
    initial_df = spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    table.create_if_absent(initial_df.schema, ["key"])
    assert collect_sorted_rows(table.read()) == []
    table.revise(initial_df)
    expected = {key: [value] for key, value in collect_sorted_rows(initial_df)}
    with rows_written(output) as get_rows_written:
        for step in range(6):
            updates = {
                key: ["a", f"b{step}"][: rng.randrange(3)]
                for key in range(step, step + 9)
            }
            rows = [
                (key, value)
                for key, values in updates.items()
                for value in values or [None]
            ]
            updates_df = make_df(spark, "key BIGINT, value STRING", rows).coalesce(1)
            table.revise(
                updates_df.selectExpr("*", "value IS NULL AS removed"), step=step
            )
            expected |= updates
    assert (
        get_rows_written() < 300
        and len(table.layers.folders()) < 5
        and table.notes()["step"] == 5
    )
    expected = sorted(
        (key, value) for key, values in expected.items() for value in values
    )
    assert collect_sorted_rows(table.read()) == expected
    assert get_physical_plan(table.read().where("key = 3")).count("EqualTo(key,3)") == 2

    table.compact()
    assert collect_sorted_rows(
        table.read()
    ) == expected and "Join" not in get_physical_plan(table.read())
    assert table.layers.read().count() == len(expected)


def test_compaction_bounds_layer_count_and_defers_base_layer_rewrite():
    layer_sizes, rewritten_size = {0: 1000}, 0
    for layer_id in range(1, 5000):
        layer_sizes[layer_id] = 1
        if to_compact := _select_layers_to_compact(layer_sizes):
            assert 0 not in to_compact or layer_id >= 1000
            layer_sizes[to_compact[-1]] = sum(
                layer_sizes.pop(layer) for layer in to_compact
            )
            rewritten_size += layer_sizes[to_compact[-1]]
        assert len(layer_sizes) <= math.log2(layer_id) + 4
    assert rewritten_size < 5000 * math.log2(5000)
