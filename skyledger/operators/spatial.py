"""Neighbour searches that scale linearly regardless of station density.

Stations are indexed on an Earth-centred 3D grid, and only adjacent cells are joined. Dense cells
are searched on a finer grid to avoid comparing all pairs of stations.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.joins import join_lookup
from skyledger.schemas import STATION
from skyledger.workspace import checkpoint

AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]
# Round distances (km) to this many decimals for ranking, so floating-point error cannot break ties.
_RANK_DECIMALS = 6
# The search radius grows by 4x per step, with enough steps to cover 5 cm to 50 km.
_SEARCH_GROWTH = 4
_SEARCH_STEPS = 11
# A cell with more stations than this is first searched with a smaller radius.
_DENSE_CELL_THRESHOLD = 128
# An unresolved bounding box is split into this many parts along each axis.
_BOX_SPLIT_FACTOR = 8


def with_cartesian_coordinates(stations: DataFrame) -> DataFrame:
    """Return the stations with valid coordinates, adding ``x``, ``y`` and ``z`` columns."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    valid_stations = stations.filter(
        geo.has_valid_coordinates(latitude, longitude)
    ).select(STATION, *_COORDINATE_COLUMNS)
    return valid_stations.withColumns(geo.to_cartesian_km(latitude, longitude))


def grid_cell(cell_size_km: Column | float) -> Column:
    """Return the index of the grid cell that contains each row's position."""
    return F.struct(*[F.floor(F.col(axis) / cell_size_km).alias(axis) for axis in AXES])


def explode_cells_in_radius(
    df: DataFrame, radius_km: float, cell_size_km: float, output_col: str
) -> DataFrame:
    """Explode each row into the grid cells that may intersect its radius, as ``output_col``."""
    for axis in AXES:
        first, last = (
            F.floor((F.col(axis) + offset) / cell_size_km)
            for offset in (-radius_km, radius_km)
        )
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
    cell = F.struct(*[F.col(f"_{axis}").alias(axis) for axis in AXES])
    return df.withColumn(output_col, cell).drop(*[f"_{axis}" for axis in AXES])


def nearest_stations(
    stations: DataFrame, k: int = 5, max_distance_km: float = 50.0
) -> DataFrame:
    """Return each station's ``k`` nearest neighbours within ``max_distance_km``.

    Stations without valid coordinates are skipped, and ties go to the lower id. Co-located stations
    share one search, and only their lowest ``k + 1`` ids are candidates. The search starts with a
    radius small enough for the densest area, and expands only for positions that still have too
    few neighbours.
    """
    valid_stations = with_cartesian_coordinates(stations)
    candidate_limit = k + 1
    rank_at_site = F.row_number().over(
        Window.partitionBy(*_COORDINATE_COLUMNS).orderBy(STATION)
    )
    targets = checkpoint(
        valid_stations.withColumn("at_site", rank_at_site).filter(
            F.col("at_site") <= candidate_limit
        )
    )
    pending_sites = targets.filter(F.col("at_site") == 1).select(
        *_COORDINATE_COLUMNS, *AXES
    )

    results = []
    for radius_km in _initial_search_radii(targets, max_distance_km):
        matches = checkpoint(
            _nearest_within(pending_sites, targets, radius_km, candidate_limit)
        )
        strictly_within_radius = (
            F.col("distance_km") < radius_km - 10.0**-_RANK_DECIMALS
        )
        resolved_sites = matches.filter(
            (F.col("place") == candidate_limit) & strictly_within_radius
        ).select(*_COORDINATE_COLUMNS)
        results.append(matches.join(resolved_sites, _COORDINATE_COLUMNS, "left_semi"))
        pending_sites = checkpoint(
            pending_sites.join(resolved_sites, _COORDINATE_COLUMNS, "left_anti")
        )
    results.append(
        _nearest_within(pending_sites, targets, max_distance_km, candidate_limit)
    )

    site_neighbours = reduce(DataFrame.unionByName, results)
    neighbours = join_lookup(
        valid_stations, site_neighbours, _COORDINATE_COLUMNS, spread_by=STATION
    ).filter(F.col("neighbour_id") != F.col(STATION))
    return _top_k_by_distance(neighbours, [STATION], k).select(
        STATION, "place", "neighbour_id", "distance_km"
    )


def _initial_search_radii(targets: DataFrame, max_distance_km: float) -> list[float]:
    """Return the ascending radii to try first: one step below each radius that has a dense cell."""
    radii = [max_distance_km / _SEARCH_GROWTH**step for step in range(_SEARCH_STEPS)]
    dense_radii = (
        targets.withColumn("radius", F.explode(F.lit(radii)))
        .groupBy("radius", grid_cell(2 * F.col("radius")))
        .count()
        .filter(F.col("count") > _DENSE_CELL_THRESHOLD)
        .select("radius")
        .distinct()
    )
    return sorted(row.radius / _SEARCH_GROWTH for row in dense_radii.collect())


def _nearest_within(
    sites: DataFrame, targets: DataFrame, radius_km: float, k: int
) -> DataFrame:
    candidates = targets.select(
        grid_cell(2 * radius_km).alias("cell"),
        F.col(STATION).alias("neighbour_id"),
        *[F.col(name).alias(f"neighbour_{name}") for name in _COORDINATE_COLUMNS],
    )
    distance = geo.distance_km(
        *map(F.col, [*_COORDINATE_COLUMNS, "neighbour_latitude", "neighbour_longitude"])
    )
    pairs_in_radius = (
        explode_cells_in_radius(sites, radius_km, 2 * radius_km, "cell")
        .join(candidates, "cell")
        .select(*_COORDINATE_COLUMNS, "neighbour_id", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )
    return _top_k_by_distance(pairs_in_radius, _COORDINATE_COLUMNS, k)


def _top_k_by_distance(pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    distance = F.round("distance_km", _RANK_DECIMALS)
    window = Window.partitionBy(*keys).orderBy(distance, "neighbour_id")
    return pairs.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def filter_group_pairs_by_distance(
    points: DataFrame, candidates: DataFrame, max_distance_km: float
) -> DataFrame:
    """Return the ``candidates`` (``group_a``, ``group_b``) with points within ``max_distance_km``.

    ``points`` has columns ``group``, ``x``, ``y`` and ``z``. A pair of bounding boxes matches if
    their sample points are within range of each other, and is pruned if the boxes are too far
    apart. Only the remaining pairs are split and compared again; single points always resolve.
    """
    pair_keys = ["group_a", "group_b"]
    max_distance_sq = geo.chord_length_km(max_distance_km) ** 2

    def cell_at_level(level: int) -> Column:
        root_cell = F.struct(*[F.lit(0).cast("long").alias(axis) for axis in AXES])
        return (
            grid_cell(max_distance_km / _BOX_SPLIT_FACTOR**level)
            if level > 0
            else root_cell
        )

    def sum_of_squares(differences: list[Column]) -> Column:
        return sum(difference * difference for difference in differences)

    a, b = F.col("a"), F.col("b")
    sample_distance_sq = sum_of_squares(
        [a.sample[axis] - b.sample[axis] for axis in AXES]
    )
    box_distance_sq = sum_of_squares(
        [
            F.greatest(
                a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0)
            )
            for axis in AXES
        ]
    )

    matches, is_linked = [], F.col("linked")
    unresolved = candidates
    for level in itertools.count():
        boxes = _bounding_boxes(points, cell_at_level(level - 1), cell_at_level(level))
        pairs = unresolved
        for side in "ab":
            join_keys = [f"group_{side}", f"box_{side}"]
            pairs = pairs.join(
                boxes.toDF(*join_keys, side), join_keys if level else join_keys[:1]
            )
        # At level 0 each group is one box, so each candidate is one row and needs no window.
        min_distance_sq = (
            F.min("gap").over(Window.partitionBy(*pair_keys)) if level else F.col("gap")
        )
        classified = (
            pairs.filter(box_distance_sq <= max_distance_sq)
            .select(
                *pair_keys,
                a.box.alias("box_a"),
                b.box.alias("box_b"),
                sample_distance_sq.alias("gap"),
            )
            .withColumn("linked", min_distance_sq <= max_distance_sq)
            .withColumns(
                {name: F.when(~is_linked, F.col(name)) for name in ("box_a", "box_b")}
            )
            .drop("gap")
        )
        distinct_pairs = checkpoint(classified.distinct() if level else classified)
        matches.append(distinct_pairs.filter(is_linked).select(*pair_keys))
        unresolved = distinct_pairs.filter(~is_linked).drop("linked")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, matches)


def _bounding_boxes(points: DataFrame, parent_cell: Column, cell: Column) -> DataFrame:
    """Return ``group``, the ``parent`` cell, and a struct of the cell, bounds and a sample point."""
    boxes = points.groupBy("group", parent_cell.alias("parent"), cell.alias("box")).agg(
        F.min(F.struct(*AXES)).alias("sample"),
        F.struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
    )
    return boxes.select("group", "parent", F.struct("box", "sample", "low", "high"))
