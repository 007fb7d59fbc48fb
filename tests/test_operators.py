"""Compare distributed operators with brute force, using low thresholds to cover every code path."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.operators.components import with_clusters
from starmart.operators.cubes import cube
from starmart.operators.intervals import (
    MAX_PERIODS_PER_PAGE,
    add_end_date,
    join_as_of,
    build_validity_periods,
)
from starmart.operators.itemsets import Baskets
from starmart.operators.joins import left_join, orphans
from starmart.operators.ordering import (
    lead_within,
    number_rows,
    number_within,
    running_totals,
)
from starmart.operators.similarity import find_one_edit_pairs
from starmart.operators.skew import ROWS_PER_TASK_SETTING
from tests.support import to_multiset, frame

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def chance():
    return random.Random(0)


def test_row_numbers_are_consecutive_beyond_32_bits(spark, chance):
    values = [chance.randrange(200) for _ in range(1000)]
    df = frame(spark, {"value": "int"}, [(value,) for value in [*values, None]])
    numbered = number_rows(df, ["value"], "number", start=2**40)
    assert to_multiset(numbered) == to_multiset(
        list(enumerate([None, *sorted(values)], 2**40))
    )


def test_running_totals_accumulate_across_partitions(spark, chance):
    values = [chance.randint(-50, 50) for _ in range(500)]
    df = frame(
        spark,
        {"at": "int", "value": "int"},
        chance.sample(list(enumerate(values)), 500),
    )
    totals = running_totals(df, ["at"], {"total": F.col("value")})
    assert to_multiset(totals.drop("value")) == to_multiset(
        list(enumerate(accumulate(values)))
    )


@pytest.mark.parametrize("rows_per_task", [20, 10_000])
def test_number_within_matches_row_number_on_skewed_keys(
    spark, configure, chance, rows_per_task
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    keys = [None] * 20 + [7] * 20 + list(range(20))
    values = [
        (chance.choice(keys), chance.choice([None, 1, 1, 1, 2, 3])) for _ in range(500)
    ]
    df = frame(spark, {"key": "int", "value": "int"}, values)
    expected = df.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert to_multiset(
        number_within(df, F.col("key"), ["value"], "place")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows_per_task", [5, 25, 10_000], ids=["all_hot", "one_hot", "none_hot"]
)
def test_lead_within_and_end_dates_match_builtin_lead(
    spark, configure, chance, rows_per_task
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    starts = [
        None,
        *[datetime(2024, 1, day, hour) for day in (1, 2, 9) for hour in (0, 5, 23)],
    ]
    keys = [None, "hot", "hot", "hot", *"abcdefghij"]
    values = [tuple(map(chance.choice, (keys, starts, [None, 1]))) for _ in range(200)]
    df = frame(spark, {"key": "string", "start": "timestamp_ntz", "id": "int"}, values)
    next_start = F.lead("start").over(Window.partitionBy("key").orderBy("start", "id"))

    repartitioned = df.repartition(7)
    key = F.col("key")
    with_next_start = lead_within(
        repartitioned, key, ["start", "id"], F.col("start"), "result"
    )
    assert to_multiset(with_next_start) == to_multiset(df.select("*", next_start))
    with_end_date = add_end_date(repartitioned, key, "start", ["id"], "result")
    assert to_multiset(with_end_date) == to_multiset(
        df.select("*", next_start.cast("date") - 1)
    )


@pytest.mark.parametrize(
    "rows_per_task", [3, 30, 10_000], ids=["all_hot", "one_hot", "none_hot"]
)
def test_salted_left_join_matches_builtin_join(spark, configure, chance, rows_per_task):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    left_keys = chance.choices([None, "unmatched", "hot", *"abcde"], k=40)
    right_keys = chance.choices([None, "unused", *["hot"] * 5, *"abcde"], k=150)
    left = frame(spark, {"x": "int", "left": "string"}, list(enumerate(left_keys)))
    right = frame(
        spark, {"y": "int", "right": "string"}, [(0, key) for key in right_keys]
    )
    # With only two input partitions, most salt buckets for a hot key are empty.
    joined = left_join(left, F.col("left"), right.repartition(2), F.col("right"))
    assert to_multiset(joined) == to_multiset(
        left.join(right, F.col("left") == F.col("right"), "left")
    )


@pytest.mark.parametrize("names", ["a", "ab", "abc"])
def test_cube_matches_builtin_cube(spark, chance, names):
    schema = dict.fromkeys([*names, "units", "order", "buyer"], "int")
    cardinalities = [*[2] * len(names), 9, 60, 8]
    values = [
        tuple(chance.choice([None, *range(size)]) for size in cardinalities)
        for _ in range(300)
    ]
    df = frame(spark, schema, values)
    grouping_flags = {name: f"by_{name}" for name in names}
    expected = df.cube(*names).agg(
        *[(F.grouping(name) == 0).alias(flag) for name, flag in grouping_flags.items()],
        total("units").alias("units"),
        F.count_distinct("order").alias("orders"),
        F.count_distinct("buyer").alias("buyers"),
    )
    result = cube(df, grouping_flags, ["units"], {"orders": "order", "buyers": "buyer"})
    assert to_multiset(result) == to_multiset(expected.select(*result.columns))


@pytest.mark.parametrize(
    "parents, null_aware, expected",
    [
        ([1, 1], True, [2, 2]),
        ([1, None], True, []),
        ([], True, [1, 2, 2, None]),
        ([1, None], False, [2, 2, None]),
    ],
)
def test_orphan_detection_handles_null_keys(spark, parents, null_aware, expected):
    child = frame(spark, {"key": "int"}, [(1,), (2,), (2,), (None,)])
    parent = frame(spark, {"key": "int"}, list(zip(parents)))
    result = orphans(child, F.col("key"), parent, F.col("key"), null_aware)
    assert to_multiset(result) == to_multiset(list(zip(expected)))


@pytest.mark.parametrize("longest", [5, 4 * MAX_PERIODS_PER_PAGE])
def test_as_of_join_with_ties_and_long_histories(spark, chance, longest):
    def offset_to_date(offset):
        return date(2020, 1, 1) + timedelta(offset)

    version_counts = {"long": longest, "shorter": longest // 3, "short": 5, None: 3}
    versions = [
        (key, offset_to_date(chance.randrange(900)), chance.randrange(4))
        for key, count in version_counts.items()
        for _ in range(count)
    ]
    versions += [
        ("short", offset_to_date(700), 1),
        ("short", offset_to_date(700), 2),
        ("short", None, 3),
    ]
    event_dates = [None, *map(offset_to_date, range(-80, 1100))]
    events = [
        (key, event_date)
        for key in (*version_counts, "other")
        for event_date in event_dates
    ]

    def get_value_as_of(key, event_date):
        candidates = [
            (start, value)
            for version_key, start, value in versions
            if key
            and event_date
            and start
            and version_key == key
            and start <= event_date
        ]
        return max(candidates)[1] if candidates else None

    versions_df = frame(
        spark, {"key": "string", "start": "date", "value": "int"}, versions
    )
    periods = build_validity_periods(versions_df, F.col("key"), "start", ["value"])
    events_df = frame(spark, {"key": "string", "day": "date"}, events)
    joined = join_as_of(events_df, F.col("key"), F.col("day"), periods)
    assert to_multiset(joined) == to_multiset(
        [(*event, get_value_as_of(*event)) for event in events]
    )


def test_connected_components_of_chain_star_and_cycle(spark, chance):
    nodes = chance.sample(range(-300, 300), 600)
    chain = nodes[:300]
    star = nodes[300:590]
    cycle = nodes[590:598]
    isolated = nodes[598:]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *pairwise(cycle + cycle),
    ]
    edges_df = frame(spark, {"x": "int", "y": "int"}, edges)
    clustered = with_clusters(
        frame(spark, {"id": "int"}, list(zip(nodes))), "id", edges_df
    )
    components = [chain, star, cycle, *zip(isolated)]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert to_multiset(clustered) == to_multiset(expected)


def test_one_edit_pairs_match_brute_force(spark, chance):
    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rows = [
        (chance.randrange(2), "".join(chance.choices("aé𠮷 ", k=chance.randrange(7))))
        for _ in range(400)
    ]
    expected = [
        (block_a, a, b)
        for (block_a, a), (block_b, b) in combinations(sorted(set(rows)), 2)
        if block_a == block_b and is_one_edit_apart(a, b)
    ]
    result = find_one_edit_pairs(
        frame(spark, {"block": "int", "text": "string"}, rows), "text", ["block"]
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(
    "max_ordinary_rows, max_pruning_items",
    [(0, 100), (8, 100), (8, 0), (25, 100), (1000, 100)],
    ids=["all_bulk", "some_bulk", "unpruned_pairs", "one_bulk", "no_bulk"],
)
def test_frequent_itemset_support_matches_brute_force(
    spark, monkeypatch, chance, max_ordinary_rows, max_pruning_items
):
    monkeypatch.setattr(
        "starmart.operators.itemsets.MAX_PRUNING_ITEMS", max_pruning_items
    )
    basket_sizes = [60, 14, 13, 12, 12, 11, *[chance.randint(1, 5) for _ in range(40)]]
    rows = [
        (basket, chance.randrange(16))
        for basket, size in enumerate(basket_sizes)
        for _ in range(size)
    ]
    items_by_basket = defaultdict(set)
    for basket, item in rows:
        items_by_basket[basket].add(item)

    baskets = Baskets(
        frame(spark, {"basket": "int", "item": "int"}, rows), max_ordinary_rows
    )
    assert baskets.count == len(basket_sizes)
    for size, itemsets in enumerate(
        baskets.frequent_sets(min_support=3, max_size=4), 1
    ):
        support_counts = Counter(
            subset
            for items in items_by_basket.values()
            for subset in combinations(sorted(items), size)
        )
        expected = [
            (*items, count) for items, count in support_counts.items() if count >= 3
        ]
        assert expected and to_multiset(itemsets) == to_multiset(expected)
