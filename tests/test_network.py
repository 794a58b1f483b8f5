"""Test neighbour search, heat events and tiled correlations on dense and edge-case locations."""

import datetime
import random
from itertools import combinations

import numpy as np
import pytest

from skyledger import schemas
from skyledger.catalog import sql_definition
from skyledger.network import queries
from skyledger.network.correlation import station_correlation
from skyledger.network.heat_events import heat_event_clusters
from skyledger.operators.spatial import nearest_stations
from skyledger.sources.dataset import Dataset
from tests.brute_force import find_connected_components, great_circle_km
from tests.builders import day_row, make_df, parse_date, station_row, collect_tuples
from tests.comparison import assert_same_rows, run_sql


def generate_clustered_stations(
    seed: int, clusters: list[tuple[int, float, float, float]]
) -> list[dict]:
    """Generate stations with shuffled ids from (count, latitude, longitude, spread in degrees)."""
    rng = random.Random(seed)
    positions = [
        (
            min(latitude + rng.uniform(-spread, spread), 90.0),
            (longitude + rng.uniform(-spread, spread) * (1 if latitude < 89 else 999))
            % 360,
        )
        for count, latitude, longitude, spread in clusters
        for _ in range(count)
    ]
    rng.shuffle(positions)
    return [
        station_row(station_id, latitude, longitude - 360 * (longitude > 180))
        for station_id, (latitude, longitude) in enumerate(positions)
    ]


def test_nearest_stations_handles_dense_clusters_pole_and_antimeridian(spark):
    colocated = (60, 48, 11, 0)
    street_cluster = (200, 48, 11, 0.002)
    town_cluster = (200, 48, 11, 0.1)
    sparse_clusters = [(40, 48, 11, 2), (30, -17, 180, 0.7), (20, 89.7, 0, 0.4)]
    stations = generate_clustered_stations(
        1, [colocated, street_cluster, town_cluster, *sparse_clusters]
    )
    expected = []
    for station in stations:
        candidates = [
            (great_circle_km(station, other), other["station_id"]) for other in stations
        ]
        ranked = sorted(
            (round(distance, 6), other)
            for distance, other in candidates
            if distance <= 50 and other != station["station_id"]
        )
        expected += [
            (station["station_id"], i + 1, other)
            for i, (_, other) in enumerate(ranked[:5])
        ]

    neighbours_df = nearest_stations(
        make_df(spark, [*stations, station_row(-1, 48, 999)], schemas.STATIONS)
    )
    assert (
        collect_tuples(neighbours_df, "station_id", "place", "neighbour_id") == expected
    )


def test_heat_events_match_brute_force_connected_components(spark):
    clusters = [
        (50, 48, 11, 1.5),
        (25, 40, 0, 0.02),
        (25, 40.485, 0, 0.02),
        (20, -17, 180, 0.7),
    ]
    stations = generate_clustered_stations(2, [*clusters, (10, 89.7, 0, 0.4)])
    rng = random.Random(3)
    dates = [
        parse_date("2023-07-28") + datetime.timedelta(days=offset)
        for offset in range(9)
    ]
    maxima = {
        (date, station["station_id"]): rng.choice(
            [20, 25, 29.9, None, float("nan"), 30, 36]
        )
        for station in stations
        for date in dates
    }
    hot_days = [key for key, temp in maxima.items() if temp and temp >= 30]
    edges = [
        (a, b)
        for a, b in combinations(hot_days, 2)
        if abs((a[0] - b[0]).days) <= 1
        and great_circle_km(stations[a[1]], stations[b[1]]) <= 50
    ]
    expected = [
        (
            station,
            date,
            *min(event),
            max(event)[0],
            len(event),
            max(map(maxima.get, event)),
        )
        for event in find_connected_components(hot_days, edges)
        for date, station in event
    ]

    daily_rows = [
        day_row(station, date, temp_max=temp)
        for (date, station), temp in maxima.items()
    ]
    unregistered_row = day_row(-1, dates[0], temp_max=40)
    events_df = heat_event_clusters(
        make_df(spark, [*daily_rows, unregistered_row], schemas.DAILY),
        make_df(spark, stations, schemas.STATIONS),
    )
    assert collect_tuples(events_df) == sorted(expected)


@pytest.mark.parametrize("block_size", [1, 3])
def test_correlations_are_independent_of_block_size(spark, datasets, block_size):
    dataset = Dataset(spark, datasets["awkward"])
    correlations_df = station_correlation(
        dataset.daily(), dataset.stations(), block_size=block_size
    )
    expected = run_sql(sql_definition(queries.station_correlation), dataset.folder)
    assert_same_rows(correlations_df.toArrow(), expected)
    assert 0 < expected["correlation"].null_count < expected.num_rows


def test_correlations_match_numpy_and_are_null_for_constant_differences(spark):
    rng = np.random.default_rng(1)
    start_date = datetime.date(2024, 1, 1)
    temps = rng.normal(size=(6, 80)) + rng.normal(size=80)
    temps[1, ::9] = temps[2, 31:] = temps[3, 30:] = np.nan
    # Station 4's diffs are constant only where it overlaps station 2; station 5's are near-constant.
    temps[4, :31] = np.arange(31) / 10
    temps[5] = 1000 * np.arange(80) + temps[0] / 1000
    rows = [
        day_row(station, start_date + datetime.timedelta(day), temp_avg=temp)
        for (station, day), temp in np.ndenumerate(temps)
    ]
    stations_df = make_df(
        spark,
        [station_row(station_id, region=1) for station_id in range(6)],
        schemas.STATIONS,
    )
    diffs, expected = np.diff(temps), []
    for a, b in combinations([0, 1, 2, 4, 5], 2):
        paired_diffs = diffs[[a, b]][:, ~np.isnan(diffs[a] + diffs[b])]
        correlation = (
            None
            if (a, b) == (2, 4)
            else pytest.approx(np.corrcoef(paired_diffs)[0, 1], abs=1e-9)
        )
        expected += (
            [(a, b, 1, paired_diffs.shape[1], correlation)]
            if paired_diffs.shape[1] >= 30
            else []
        )
    correlations_df = station_correlation(
        make_df(spark, rows, schemas.DAILY), stations_df, block_size=3
    )
    assert collect_tuples(correlations_df) == expected
