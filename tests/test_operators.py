"""Test the skew-safe operators against brute-force references, on both the default and large-scale code paths."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from pricestrata.operators.components import find_component_roots
from pricestrata.operators.effects import fit_effects
from pricestrata.operators.joins import join_as_of, join_group_aggregates, lookup_join
from pricestrata.operators.medians import exact_medians
from pricestrata.operators.proximity import find_cheaper_neighbours
from pricestrata.operators.sequences import (
    SkewAwareWindow,
    earlier_min,
    earlier_sum,
    following,
    previous,
)
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    df = make_dataframe(
        spark,
        "key bigint, id int",
        [(key, i) for i, key in enumerate([1] * 60 + [2, 3, None] * 3)],
    )
    lookup_df = make_dataframe(
        spark, "key int, name string", [(1, "hot"), (2, "cold"), (None, "nobody")]
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_when_table_is_too_large_to_broadcast(
    spark, as_if_huge, configure
):
    configure(NO_COALESCING)
    df = spark.range(3000).selectExpr("if(id % 10 = 0, id, 1) AS key", "id")
    joined_df = lookup_join(df, spark.range(3000).selectExpr("id AS key"), ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert largest_task_share(joined_df) < 0.25


def test_join_group_aggregates_allows_aqe_skew_join(spark, as_if_huge, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 50 = 0, id, NULL) AS key", "id"
    )
    joined_df = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_physical_plan(joined_df)
    assert joined_df.count() == 20_000


def test_join_as_of_matches_latest_row_on_or_before_date(spark):
    lookups = [
        ("a", "2024-01-31"),
        ("a", "2024-02-01"),
        ("a", "2030-01-01"),
        ("b", "2024-03-01"),
    ]
    df = make_dataframe(
        spark, "key string, date date", [(key, day(date)) for key, date in lookups]
    )
    changes = [("a", day("2024-02-01"), 1), ("a", day("2024-03-01"), None)]
    joined_df = join_as_of(
        df,
        make_dataframe(spark, "key string, since date, level int", changes),
        ["key"],
        "date",
        "since",
    )
    expected = [
        (None, None),
        (day("2024-02-01"), 1),
        (day("2024-03-01"), None),
        (None, None),
    ]
    assert [row[2:] for row in collect_sorted_rows(joined_df)] == expected


def test_skew_aware_window_matches_python_reference(spark, either_size):
    rng = random.Random(1)
    group_sizes = {"hot": 900, None: 300, "few": 3, "one": 1}
    values_by_key = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, i * i, value)
        for key, values in values_by_key.items()
        for i, value in enumerate(values)
    ]
    rows = make_dataframe(
        spark, "key string, step bigint, value int", rng.sample(rows, len(rows))
    )

    window_funcs = {
        "previous": previous,
        "next": following,
        "sum": earlier_sum,
        "min": earlier_min,
    }
    rows = SkewAwareWindow.plan(rows, ["key"], "step").add(
        rows, **{name: func("value") for name, func in window_funcs.items()}
    )
    expected = [
        (
            key,
            i * i,
            [None, *values][i],
            [*values, None][i + 1],
            sum(values[:i]),
            min(values[:i], default=None),
        )
        for key, values in values_by_key.items()
        for i in range(len(values))
    ]
    assert_same_rows(
        collect_sorted_rows(rows, "key", "step", "previous", "next", "sum", "min"),
        expected,
    )


def test_skew_aware_window_distributes_hot_key_across_partitions(
    spark, as_if_huge, configure
):
    configure(NO_COALESCING)
    df = spark.range(5000).selectExpr("if(id % 10 = 0, id, 1) AS key", "id")
    lagged_df = SkewAwareWindow.plan(df, ["key"], "id").add(df, previous=previous("id"))
    assert largest_task_share(lagged_df.filter("previous IS NOT NULL")) < 0.25


def test_medians_are_exact(spark, either_size):
    rng = random.Random(2)
    groups = {
        "odd": [rng.lognormvariate(0, 3) for _ in range(301)],
        None: [rng.lognormvariate(0, 3) for _ in range(300)],
        "all equal": [2.5] * 40,
        "nearly equal": [1 + step * 2**-52 for step in range(41)],
        "far apart": [5e-324] * 10 + [1e300] * 10,
        "single": [7.0],
    }
    df = make_dataframe(
        spark,
        "name string, price double",
        [(name, price) for name in groups for price in groups[name]],
    )
    actual = {
        name: (count, median)
        for name, count, median in collect_sorted_rows(
            exact_medians(df, ["name"], "price")
        )
    }
    assert actual == {
        name: (len(prices), statistics.median(prices))
        for name, prices in groups.items()
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(199)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2300, leaf) for leaf in range(2000, 2300)),
        (3001, 3000),
        (3000, 3001),
        (4000, 4000),
    ]
    non_root_nodes = [*range(1, 200), *range(1001, 1200), *range(2001, 2301), 3001]
    roots_df = find_component_roots(
        make_dataframe(spark, "a int, b int", edges), "a", "b"
    )
    assert collect_sorted_rows(roots_df) == [
        (node, node // 1000 * 1000) for node in non_root_nodes
    ]


def test_fixed_effects_match_alternating_means(spark, either_size):
    rng = random.Random(4)
    rows = [
        (shop, product, rng.random())
        for shop in range(12)
        for product in range(15)
        if shop == 0 or rng.random() < 0.4
    ]

    def mean_by_key(pairs) -> dict:
        grouped = defaultdict(list)
        for key, value in pairs:
            grouped[key].append(value)
        return {key: statistics.fmean(values) for key, values in grouped.items()}

    shop_effects = defaultdict(float)
    for _ in range(3):
        product_effects = mean_by_key(
            (product, y - shop_effects[shop]) for shop, product, y in rows
        )
        shop_effects = mean_by_key(
            (shop, y - product_effects[product]) for shop, product, y in rows
        )
    effects_df = fit_effects(
        make_dataframe(spark, "shop int, good int, y double", rows),
        ["shop"],
        ["good"],
        "y",
        sweeps=3,
    )
    assert_same_rows(
        collect_sorted_rows(effects_df, "shop", "effect"), list(shop_effects.items())
    )


def haversine_km(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def test_cheaper_neighbours_match_brute_force_search(spark, either_size):
    rng = random.Random(5)
    locations = [
        *((48 + rng.uniform(0, 0.5), 2 + rng.uniform(0, 0.7)) for _ in range(160)),
        *((48.2 + rng.uniform(0, 1e-3), 2.3) for _ in range(20)),
        *[(48.25, 2.35)] * 90,
        *(
            (rng.uniform(0, 0.2), rng.choice([-1, 1]) * rng.uniform(179.8, 180))
            for _ in range(30)
        ),
        *((rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(20)),
        (-30.0, 20.0),
    ]
    place_ids = rng.sample(range(-50, 1000), len(locations))
    offers = [
        (rng.choice("aab"), place_id, rng.randint(1, 30), *coords)
        for place_id, coords in zip(place_ids, locations)
    ]
    expected = []
    for item, place_id, price, *coords in offers:
        cheaper_offers = [
            (haversine_km(coords, other[3:]), other)
            for other in offers
            if other[0] == item and other[2] < price
        ]
        neighbours = sorted(
            (round(km, 9), other[1], float(other[2]), km)
            for km, other in cheaper_offers
            if km <= 25
        )
        expected.append(
            (
                item,
                place_id,
                float(price),
                len(neighbours),
                *(neighbours[0][1:] if neighbours else [None] * 3),
            )
        )

    offers_df = make_dataframe(
        spark,
        "item string, place_id bigint, price double, latitude double, longitude double",
        offers,
    )
    assert_same_rows(
        collect_sorted_rows(
            find_cheaper_neighbours(offers_df, offers_df, ["item"], 25)
        ),
        expected,
    )
