import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

from motortally.operators.components import connected_components
from motortally.operators.spellings import group_spellings
from motortally.queries import models
from motortally.queries.common_sql import REQUIRED_FIELDS_NOT_NULL
from tests.compare import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.odd_tables import make_count_row, day, make_df


def is_one_edit_apart(shorter: str, longer: str) -> bool:
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_group_spellings(rows: list[tuple[str, int | None]]) -> list[tuple]:
    frequencies, volumes = Counter(), Counter()
    for name, count in rows:
        frequencies[name] += 1
        volumes[name] += count or 0
    normalized = {
        name: " ".join(unicodedata.normalize("NFC", name).upper().split())
        for name in frequencies
    }
    groups = {name: {name} for name in frequencies}
    for first, second in combinations(
        sorted(frequencies, key=lambda name: len(normalized[name])), 2
    ):
        if is_one_edit_apart(normalized[first], normalized[second]):
            merged = groups[first] | groups[second]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            name,
            min(group, key=lambda n: (-frequencies[n], n)),
            len(group),
            sum(map(volumes.get, group)),
        )
        for name, group in groups.items()
    ]


def query_maker_counts(data_dir):
    sql = "SELECT manufacturer, registrations FROM monthly_counts WHERE manufacturer IS NOT NULL"
    return run_duckdb_query(data_dir, sql)


def test_spelling_groups_match_brute_force(spark, any_dir):
    expected = brute_force_group_spellings(query_maker_counts(any_dir))
    assert_same_rows(
        collect_sorted_rows(models.group_maker_spellings(spark, any_dir)), expected
    )


def test_groups_many_similar_short_names_and_long_names(spark):
    rng = random.Random(3)
    alphabet = "abc \N{AUTOMOBILE}\N{LATIN SMALL LETTER SHARP S}"
    names = ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(400)]
    names += ["XY", "YX", "Q" * 3000 + "AB", "Q" * 3000 + "AC", "Q" * 3000 + "DE"]
    facts_df = make_df(
        spark,
        "monthly_counts",
        [make_count_row(day(2023, 1), 1, name) for name in names],
    )
    expected = brute_force_group_spellings([(name, 1) for name in names])
    assert_same_rows(collect_sorted_rows(group_spellings(facts_df)), expected)


def test_groups_names_with_100k_characters(spark):
    long_name = "".join(random.Random(4).choices("ABC", k=100_000))
    names = [
        long_name,
        long_name[:60_000] + long_name[60_001:],
        f"X{long_name}Y",
        "",
        "Z",
    ]
    facts_df = make_df(
        spark,
        "monthly_counts",
        [make_count_row(day(2023, 1), 1, name) for name in names],
    )
    group_sizes = dict(
        collect_sorted_rows(group_spellings(facts_df), "manufacturer", "group_size")
    )
    assert [group_sizes[name] for name in names] == [2, 2, 1, 2, 2]


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(1).sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(901, 900)]
    components_df = connected_components(
        make_df(spark, "high BIGINT, low BIGINT", edges)
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 500)
    ] + [(901, 900)]


def test_market_share_aggregates_spellings_by_standard_name(spark, odd_dir):
    standard_names = {
        row[0]: row[1]
        for row in brute_force_group_spellings(query_maker_counts(odd_dir))
    }
    totals_sql = f"""
        SELECT vehicle_type, year(month_start), manufacturer, sum(coalesce(registrations, 0))
        FROM monthly_counts WHERE {REQUIRED_FIELDS_NOT_NULL} GROUP BY ALL
    """
    maker_totals = defaultdict(list)
    market_totals = Counter()
    for vehicle_type, year, name, total in run_duckdb_query(odd_dir, totals_sql):
        maker_totals[vehicle_type, year, standard_names[name]].append(total)
        market_totals[vehicle_type, year] += total
    expected = [
        (*key, len(totals), sum(totals), 100 * sum(totals) / market_totals[key[:2]])
        for key, totals in maker_totals.items()
    ]
    assert_same_rows(
        collect_sorted_rows(models.market_share_by_standard_name(spark, odd_dir)),
        expected,
    )
