"""Grid-based spatial search that counts cheaper offers within a radius and finds the nearest, without a cross join.

Space is partitioned into cubic cells, and each query point probes the eight cells that its radius can overlap.
Sparse cells are joined directly with their probes. Dense cells avoid pairwise comparison:

* if all offers in the cell are within the radius, the cheaper ones are counted from the query's price rank;
* if they also share one location, the same ranking identifies the nearest;
* otherwise the cell is subdivided, and its subcells are probed only if the radius boundary crosses the offers'
  bounding box or they could contain the nearest offer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    rint,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from pricestrata.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_arc,
    arc_to_chord,
    to_cartesian,
)
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.sequences import SkewAwareWindow, earlier_min, earlier_sum
from pricestrata.operators.skew import DENSE_CELL_ROWS
from pricestrata.session import materialize

AXES = ("x", "y", "z")
SPLITS_PER_AXIS = 4
# Distances within this tolerance are ties: they differ by floating-point error only.
DISTANCE_TOLERANCE_KM = 1e-9


def find_cheaper_neighbours(
    queries: DataFrame, offers: DataFrame, item_cols: Sequence[str], radius_km: float
) -> DataFrame:
    """Count the cheaper offers of the same item within ``radius_km`` of each query point, and find the nearest.

    Both inputs must have non-null ``item_cols``, ``place_id``, ``price``, ``latitude`` and ``longitude``, and one
    row per item and place. Both are evaluated several times. The result has one row per query point: its item,
    ``place_id`` and ``price``, the number of ``cheaper`` offers, and ``nearest_id``, ``nearest_price`` and
    ``distance_km`` of the nearest. Ties are broken by the lower place id.
    """
    max_chord = arc_to_chord(radius_km)
    query_key = [*item_cols, "place_id", "price"]
    partial_matches = _search_grid_levels(
        _build_initial_probes(queries, item_cols, max_chord),
        _assign_offers_to_cells(offers, item_cols, max_chord),
        item_cols,
        max_chord,
    )
    matches = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        partial_matches,
        queries[query_key],
    )
    distance_order = when(
        isnotnull("offer_id"),
        struct(rint(col("chord") / DISTANCE_TOLERANCE_KM), "offer_id"),
    )
    return (
        matches.groupBy(*query_key)
        .agg(
            coalesce(F.sum("cheaper"), lit(0)).alias("cheaper"),
            min_by(struct("offer_id", "offer_price", "chord"), distance_order).alias(
                "nearest"
            ),
        )
        .select(
            *query_key,
            "cheaper",
            col("nearest.offer_id").alias("nearest_id"),
            col("nearest.offer_price").alias("nearest_price"),
            chord_to_arc("nearest.chord").alias("distance_km"),
        )
    )


def _search_grid_levels(
    probes: DataFrame, offers: DataFrame, item_cols: Sequence[str], max_chord: float
) -> Iterator[DataFrame]:
    """Yield the matches at each grid level. Terminates because each subdivision shrinks a cell's extent fourfold."""
    cell_key = [*item_cols, "parent", "cube"]
    query_key = [*item_cols, "place_id", "price"]
    while not (
        dense_cells := materialize(_find_dense_cells(offers, cell_key), "crowds")
    ).isEmpty():
        yield _match_sparse_cells(
            probes,
            join_group_aggregates(offers, dense_cells, cell_key, "anti"),
            cell_key,
            query_key,
            max_chord,
        )
        probes = materialize(
            _probe_dense_cells(probes, dense_cells, cell_key, max_chord), "visits"
        )
        offers = materialize(
            _subdivide_dense_cells(offers, dense_cells, cell_key), "offers"
        )
        yield _match_by_price_rank(probes, offers, cell_key, query_key, max_chord)
        offers = offers.filter(isnotnull("inner_cube"))
        probes = _descend_to_subcells(
            _build_subcell_probes(probes, offers, cell_key, query_key, max_chord)
        )
        offers = _descend_to_subcells(offers)
    yield _match_sparse_cells(probes, offers, cell_key, query_key, max_chord)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _cell_id(indices: Iterable[Column], cells_per_axis: int) -> Column:
    return reduce(lambda acc, index: acc * cells_per_axis + index, indices)


def _top_level_cell_id(indices: Iterable[Column], max_chord: float) -> Column:
    return _cell_id(indices, int(EARTH_RADIUS_KM / max_chord) + 4)


def _assign_offers_to_cells(
    offers: DataFrame, item_cols: Sequence[str], max_chord: float
) -> DataFrame:
    cartesian_offers = offers.select(
        *item_cols,
        col("place_id").alias("offer_id"),
        col("price").alias("offer_price"),
        *(
            coordinate.alias(f"offer_{axis}")
            for axis, coordinate in to_cartesian("latitude", "longitude").items()
        ),
    )
    cell_id = _top_level_cell_id(
        (floor(col(f"offer_{axis}") / (2 * max_chord)) for axis in AXES), max_chord
    )
    return cartesian_offers.withColumns({"parent": lit(0), "cube": cell_id})


def _build_initial_probes(
    queries: DataFrame, item_cols: Sequence[str], max_chord: float
) -> DataFrame:
    """Return one probe per query point and cell in range. ``counted`` marks cells whose offers are already counted."""
    probes = queries.withColumns(to_cartesian("latitude", "longitude"))
    for axis in AXES:
        first, last = (
            floor(
                (col(axis) + sign * (max_chord + DISTANCE_TOLERANCE_KM))
                / (2 * max_chord)
            )
            for sign in (-1, 1)
        )
        probes = probes.withColumn(f"step_{axis}", explode(sequence(first, last)))
    cell_id = _top_level_cell_id((col(f"step_{axis}") for axis in AXES), max_chord)
    return probes.select(
        *item_cols,
        "place_id",
        "price",
        *AXES,
        lit(0).alias("parent"),
        cell_id.alias("cube"),
        lit(False).alias("counted"),
    )


def _match_sparse_cells(
    probes: DataFrame,
    offers: DataFrame,
    cell_key: list[str],
    query_key: list[str],
    max_chord: float,
) -> DataFrame:
    """Join probes with the offers in sparse cells and keep the cheaper offers within the radius."""
    chord = _euclidean_norm(col(f"offer_{axis}") - col(axis) for axis in AXES)
    return (
        probes.join(offers, cell_key)
        .withColumn("chord", chord)
        .filter((col("offer_price") < col("price")) & (col("chord") <= max_chord))
        .select(
            *query_key,
            (~col("counted")).cast("bigint").alias("cheaper"),
            "offer_id",
            "offer_price",
            "chord",
        )
    )


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum price and bounding box of a group of offers."""
    return [
        F.min("offer_price").alias("least_price"),
        *(F.min(f"offer_{axis}").alias(f"low_{axis}") for axis in AXES),
        *(F.max(f"offer_{axis}").alias(f"high_{axis}") for axis in AXES),
    ]


def _distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum distance from a query point to a :func:`_bounding_box_aggregates` box."""
    gaps = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in AXES
    ]
    min_distance = _euclidean_norm(
        greatest(below, above, lit(0.0)) for below, above in gaps
    )
    return min_distance, _euclidean_norm(least(below, above) for below, above in gaps)


def _find_dense_cells(offers: DataFrame, cell_key: list[str]) -> DataFrame:
    """Return the dense cells with their offers' bounding box, each identified by its minimum offer id (``crowd``)."""
    return (
        offers.groupBy(*cell_key)
        .agg(
            count("*").alias("offers"),
            F.min("offer_id").alias("crowd"),
            *_bounding_box_aggregates(),
        )
        .filter(col("offers") > DENSE_CELL_ROWS.of(offers.sparkSession))
        .withColumn(
            "extent",
            greatest(*(col(f"high_{axis}") - col(f"low_{axis}") for axis in AXES)),
        )
    )


def _probe_dense_cells(
    probes: DataFrame, dense_cells: DataFrame, cell_key: list[str], max_chord: float
) -> DataFrame:
    """Keep the probes that may match in a dense cell, adding the minimum and maximum distance to its bounding box."""
    min_distance, max_distance = _distances_to_box()
    return (
        join_group_aggregates(probes, dense_cells, cell_key)
        .filter((col("least_price") < col("price")) & (min_distance <= max_chord))
        .select(
            *probes.columns,
            min_distance.alias("near"),
            max_distance.alias("far"),
            (col("extent") == 0).alias("one_spot"),
        )
    )


def _subdivide_dense_cells(
    offers: DataFrame, dense_cells: DataFrame, cell_key: list[str]
) -> DataFrame:
    """Return the offers in dense cells with a subcell id, which is null if all the cell's offers share one location."""
    relative_offsets = (
        try_divide(col(f"offer_{axis}") - col(f"low_{axis}"), col("extent"))
        for axis in AXES
    )
    subcell_id = _cell_id(
        (floor(offset * SPLITS_PER_AXIS) for offset in relative_offsets),
        SPLITS_PER_AXIS + 1,
    )
    return join_group_aggregates(offers, dense_cells, cell_key).select(
        *offers.columns, "crowd", subcell_id.alias("inner_cube")
    )


def _match_by_price_rank(
    probes: DataFrame,
    offers: DataFrame,
    cell_key: list[str],
    query_key: list[str],
    max_chord: float,
) -> DataFrame:
    """Match dense cells that lie entirely within the radius, using cumulative aggregates ordered by price."""
    probes = probes.filter(
        (col("far") <= max_chord) & (col("one_spot") | ~col("counted"))
    )
    offer = struct("offer_id", "offer_price").alias("offer")
    prices = offers.select(*cell_key, col("offer_price").alias("price"), offer)
    prices = prices.unionByName(
        probes.select(*cell_key, "price"), allowMissingColumns=True
    )
    price_levels = prices.groupBy(*cell_key, "price").agg(
        count("offer").alias("offers"), F.min("offer").alias("offer")
    )
    price_window = SkewAwareWindow.plan(prices, cell_key, "price")
    price_levels = price_window.add(
        price_levels, below=earlier_sum("offers"), first_below=earlier_min("offer")
    )
    return join_group_aggregates(probes, price_levels, [*cell_key, "price"]).select(
        *query_key,
        when(~col("counted"), col("below")).alias("cheaper"),
        when(col("one_spot"), col("first_below.offer_id")).alias("offer_id"),
        "first_below.offer_price",
        col("far").alias("chord"),
    )


def _build_subcell_probes(
    probes: DataFrame,
    offers: DataFrame,
    cell_key: list[str],
    query_key: list[str],
    max_chord: float,
) -> DataFrame:
    """Expand unresolved probes to subcells, pruning by minimum price and bounding box distance."""
    # Each of these cells contains a cheaper offer, so the far corner of any bounding box bounds the nearest distance.
    nearest_upper_bound = (
        F.min("far").over(Window.partitionBy(*query_key)) + DISTANCE_TOLERANCE_KM
    )
    is_counted = col("far") <= max_chord
    unresolved = probes.withColumns(
        {
            "counted": is_counted,
            "horizon": when(is_counted, nearest_upper_bound).otherwise(max_chord),
        }
    )
    unresolved = unresolved.filter(~col("one_spot") & (col("near") <= col("horizon")))
    min_distance, _ = _distances_to_box()
    return (
        join_group_aggregates(
            unresolved,
            offers.groupBy(*cell_key, "crowd", "inner_cube").agg(
                *_bounding_box_aggregates()
            ),
            cell_key,
        )
        .filter((col("least_price") < col("price")) & (min_distance <= col("horizon")))
        .select(*probes.drop("near", "far", "one_spot").columns, "crowd", "inner_cube")
    )


def _descend_to_subcells(df: DataFrame) -> DataFrame:
    return df.drop("parent", "cube").withColumnsRenamed(
        {"crowd": "parent", "inner_cube": "cube"}
    )
