"""Check operators against brute-force implementations on random data with a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import ProductVersion, frame
from tests.compare import column, sort_rows, to_sorted_tuples
from tillmart.operators import joins
from tillmart.operators.as_of import AsOfLookup
from tillmart.operators.components import connected_components
from tillmart.operators.itemsets import frequent_pairs, frequent_sets
from tillmart.operators.near_match import pairs_within_one_edit
from tillmart.operators.ordered import GroupOrder
from tillmart.schemas import PRODUCT_HISTORY


@pytest.fixture
def draw():
    return random.Random(7)


def test_lag_lead_and_running_totals_are_exact_across_blocks_of_skewed_group(draw):
    rows = [
        (
            draw.choice(["hot", "hot", None, str(draw.randrange(300))]),
            draw.choice([None, "", "ｃ", "\U0001f600", 'a"b']),
            number,
            number if draw.random() < 0.005 else None,
        )
        for number in range(4_000)
    ]
    expected = []
    for _, group in groupby(sort_rows(rows), lambda row: row[0]):
        group, last_non_null, total = list(group), None, 0
        for row, next_row in zip(group, [*group[1:], None]):
            expected.append((*row, last_non_null, next_row and next_row[2], total))
            last_non_null = last_non_null if row[3] is None else row[3]
            total = total + row[2]

    df = frame("key string, label string, number int, rare int", rows)
    order = GroupOrder.of(df, ["key"], ["label", "number"])
    block_sizes_df = order.cuts.with_block(df).groupBy("key", "_block").count()
    assert max(column(block_sizes_df, "count")) < len(rows) / 6
    df = order.with_previous(df, "seen", F.col("rare"))
    df = order.with_next(df, "following", F.col("number"))
    assert (
        to_sorted_tuples(order.with_totals_before(df, so_far=F.col("number")))
        == expected
    )


def test_small_groups_are_not_split():
    df = frame(
        "key int, number int", [(number // 3, number) for number in range(3_000)]
    )
    assert GroupOrder.of(df, ["key"], ["number"]).cuts is None


@pytest.mark.parametrize("few_versions", [0, 20, 1_000])
def test_as_of_join_finds_latest_version_valid_at_event_time(draw, few_versions):
    def random_time():
        return datetime(2024, 1, 1) + timedelta(hours=draw.randrange(400))

    def random_key():
        return draw.choice(["hot", f"P{draw.randrange(25)}"])

    history = []
    for i in range(300):
        key, start = random_key(), random_time()
        end = start + timedelta(hours=draw.choice([-1, 0, 1, 1, 2, 3, 5, 30]))
        unbounded = [] if key == "hot" else [(None, end), (start, None), (None, None)]
        start, end = draw.choice([(start, end)] * 6 + unbounded)
        history.append(ProductVersion(f"r{i}", key, valid_from=start, valid_to=end))
    events = [(random_key(), random_time()) for _ in range(1_500)] + [
        ("hot", None),
        ("new", random_time()),
    ]

    def find_record_id(key, event_time):
        valid_versions = [
            (row.valid_from or datetime.min, row.record_id)
            for row in history
            if event_time and row.product_id == key
            if (row.valid_from or datetime.min)
            <= event_time
            < (row.valid_to or datetime.max)
        ]
        return max(valid_versions)[1] if valid_versions else None

    sales_df = frame("product_id string, at timestamp_ntz", events)
    history_df = frame(PRODUCT_HISTORY, history)
    lookup = AsOfLookup(
        sales_df, history_df, "product_id", "at", ["price"], few_versions
    )
    joined_df = lookup.attach(sales_df, "then")
    expected = sort_rows((*event, find_record_id(*event)) for event in events)
    assert (
        to_sorted_tuples(joined_df.select("product_id", "at", "then.record_id"))
        == expected
    )


def test_connected_components_handles_long_chains_and_large_stars(draw):
    nodes = draw.sample(range(600), 600)
    chain = nodes[:150]
    star = nodes[150:400]
    rest = nodes[400:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [tuple(draw.choices(rest, k=2)) for _ in range(120)]
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        to_sorted_tuples(connected_components(frame("one int, other int", edges)))
        == expected
    )


def test_connected_components_converges_on_chain_requiring_many_iterations(spark):
    edges_df = spark.range(10_000).withColumn("next", F.col("id") + 1)
    assert column(connected_components(edges_df), "root") == [0] * 10_000


def make_basket_items_df(baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame("basket int, item int", rows)


def count_frequent_itemsets(baskets, sizes, min_baskets):
    subsets = (
        items
        for basket in baskets
        for n in sizes
        for items in combinations(sorted(basket), n)
    )
    return {
        items: count
        for items, count in Counter(subsets).items()
        if count >= min_baskets
    }


@pytest.mark.parametrize(
    ("min_baskets", "items_per_slice"), [(3, 1_000), (3, 4), (1, 4)]
)
def test_frequent_pairs_counts_all_pairs_in_large_baskets(
    draw, min_baskets, items_per_slice
):
    baskets = [
        draw.sample(range(60), draw.choice([1, 2, 3, 4, 5, 14])) for _ in range(80)
    ]
    baskets += [range(70), range(10, 60)]
    expected = sorted(
        (*pair, n)
        for pair, n in count_frequent_itemsets(baskets, [2], min_baskets).items()
    )
    assert (
        to_sorted_tuples(
            frequent_pairs(make_basket_items_df(baskets), min_baskets, items_per_slice)
        )
        == expected
    )


def test_frequent_pairs_handles_high_min_support(draw):
    baskets = [draw.sample(range(8), draw.choice([2, 6, 7])) for _ in range(160)]
    expected = sorted(
        (*pair, n) for pair, n in count_frequent_itemsets(baskets, [2], 70).items()
    )
    assert 0 < len(expected) < 28
    assert (
        to_sorted_tuples(
            frequent_pairs(make_basket_items_df(baskets), 70, items_per_slice=4)
        )
        == expected
    )


def test_frequent_sets_finds_itemsets_of_any_size(draw):
    baskets = [draw.sample(range(12), draw.randrange(1, 7)) for _ in range(90)] + [
        range(6)
    ] * 4
    actual = to_sorted_tuples(frequent_sets(make_basket_items_df(baskets), 4))
    assert [(tuple(items), count) for items, count in actual] == sorted(
        count_frequent_itemsets(baskets, range(1, 7), 4).items()
    )


@pytest.mark.parametrize("sizes", [{}, {"ids_per_bundle": 3}, {"max_pieces": 2}])
def test_fuzzy_match_finds_all_pairs_within_edit_distance_one(draw, sizes):
    def random_word():
        return draw.choice(
            ["aa", "".join(draw.choices("ab\U0001f600", k=draw.randrange(6)))]
        )

    def is_within_one_edit(left, right):
        while left and right and left[0] == right[0]:
            left, right = left[1:], right[1:]
        return left[1:] in (right, right[1:]) or left == right[1:]

    rows = [(row_id, random_word(), draw.randrange(2)) for row_id in range(150)]
    expected = [
        (left[0], right[0], left[2], int(left[1] != right[1]))
        for left, right in combinations(rows, 2)
        if left[2] == right[2] and is_within_one_edit(left[1], right[1])
    ]
    names_df = frame("id int, name string, day int", rows)
    assert (
        to_sorted_tuples(pairs_within_one_edit(names_df, "id", "name", "day", **sizes))
        == expected
    )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_excludes_existing_keys_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    batch_df = spark.range(98, 103)
    assert joins.fits_broadcast(batch_df) == bool(limit)
    assert column(
        joins.exclude_existing_keys(batch_df, spark.range(100), ["id"]), "id"
    ) == [100, 101, 102]


def test_prefilters_existing_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "_FILTER_BLOCKS", 512)
    batch_df = spark.range(0, 300_000, 100).select(F.col("id").cast("int"))
    candidate_ids = set(
        column(joins.prefilter_for_batch(batch_df, spark.range(300_000), ["id"]), "id")
    )
    assert candidate_ids >= set(range(0, 300_000, 100))
    assert len(candidate_ids) < 3_000 + 0.025 * 297_000
