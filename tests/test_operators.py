"""Test the skew-resistant operators against in-memory reference implementations."""

import datetime
import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components, contract_edges
from skyledger.operators.joins import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    filter_existing_keys,
    join_lookup,
    filter_new_keys,
)
from skyledger.operators.medians import describe_values
from skyledger.operators.partitioning import ROWS_PER_TASK_SETTING
from skyledger.operators.series import (
    deduplicate_by_timestamp,
    with_preceding_aggregate,
    with_lag_and_lead,
)
from skyledger.schemas import DOUBLE, LONG, TIME, struct
from tests.brute_force import find_connected_components
from tests.builders import (
    parse_datetime,
    make_df,
    reading,
    settings,
    collect_tuples,
    typed,
)

KEY_VALUE_SCHEMA = struct(key=LONG, value=LONG)


def pairs(spark, *rows):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in rows], KEY_VALUE_SCHEMA
    )


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_broadcast_and_salted_lookup_joins_match_plain_join(spark, broadcast_rows):
    skewed_df = pairs(
        spark, *[(1, value) for value in range(50)], (2, None), (3, 0), (None, 0)
    )
    lookup_df = pairs(spark, (1, 10), (2, 20), (2, 21), (4, 40)).toDF("key", "found")
    with settings(
        spark, {BROADCAST_ROWS_SETTING: broadcast_rows, HOT_KEY_ROWS_SETTING: 9}
    ):
        for how in ("inner", "left", "left_semi"):
            joined_df = join_lookup(
                skewed_df, lookup_df, ["key"], spread_by="value", how=how
            )
            assert collect_tuples(joined_df) == collect_tuples(
                skewed_df.join(lookup_df, "key", how)
            )


def test_new_and_existing_key_filters_are_complementary(spark):
    incoming_df = pairs(spark, (1, 1), (2, 2), (None, 3))
    existing_df = pairs(spark, (1, 8), (1, 9), (None, 9))
    assert collect_tuples(filter_new_keys(incoming_df, existing_df, ["key"])) == [
        (2, 2)
    ]
    assert collect_tuples(filter_existing_keys(incoming_df, existing_df, ["key"])) == [
        (None, 3),
        (1, 1),
    ]


def test_medians_are_exact_for_nearly_equal_values(spark):
    rng = random.Random(1)
    groups = [
        [7.0],
        [-0.125, 0.125],
        [1.0, 1.0, 1.0, 2.0],
        [rng.gauss(0, 10) for _ in range(2000)],
        [20 + rng.random() * 1e-9 for _ in range(501)],
        [5.0, math.nextafter(5.0, 6), math.nextafter(5.0, 6), 5.0],
        [-math.inf, -1e300, 3.0, 1e300, math.inf],
    ]
    rows = [
        {"key": key, "value": value}
        for key, group in enumerate(groups)
        for value in [*group, None]
    ]
    values_df = make_df(spark, rows, struct(key=LONG, value=DOUBLE))
    stats_df = describe_values(values_df, ["key"], "value")
    assert collect_tuples(
        stats_df, "key", "n_values", "lowest", "median", "highest"
    ) == [
        (key, len(group), min(group), median(group), max(group))
        for key, group in enumerate(groups)
    ]


def test_weighted_median_handles_counts_beyond_int32(spark):
    base, count = 2**55, 3_000_000_000
    counts_df = pairs(
        spark,
        (base, count),
        (base + 1, count - 1),
        (base + 4, 1),
        (base + 9, 2 * count),
    )
    stats_df = describe_values(
        counts_df.withColumn("all", F.lit(0)), ["all"], "key", weight="value"
    )
    assert collect_tuples(stats_df, "n_values", "middle_sum") == [
        (4 * count, 2 * base + 13)
    ]


def generate_random_times(seed: int) -> list[datetime.datetime]:
    hours = random.Random(seed).sample(range(900), 80)
    return [
        parse_datetime("2024-01-20") + datetime.timedelta(hours=hour)
        for hour in sorted(hours)
    ]


def test_lag_and_lead_span_day_boundaries_and_gaps(spark):
    times = {station: generate_random_times(station) for station in (1, 2)} | {
        3: [parse_datetime("2024-01-01")]
    }
    rows = [
        reading(ts, station, temp_c=1) for station in times for ts in times[station]
    ]
    lag_lead_df = with_lag_and_lead(
        deduplicate_by_timestamp(typed(spark, rows * 2), "temp_c")
    )
    assert collect_tuples(
        lag_lead_df, "station_id", "ts", "previous_ts", "next_ts"
    ) == [
        (station, *ts_lag_lead)
        for station, station_times in times.items()
        for ts_lag_lead in zip(
            station_times, [None, *station_times], [*station_times[1:], None]
        )
    ]


def test_running_total_carries_across_time_buckets(spark):
    times = generate_random_times(3)
    df = make_df(spark, [{"ts": ts, "n": 2} for ts in times], struct(ts=TIME, n=LONG))
    totals_df = with_preceding_aggregate(df, [], "ts", F.sum, "n")
    assert collect_tuples(totals_df, "ts", "before") == [
        (t, 2 * i or None) for i, t in enumerate(times)
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(350, leaf) for leaf in range(300, 400)],
        *[(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)],
    ]
    actual = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(pairs(spark, *edges).toDF("a", "b"))
    ):
        actual[component] |= {node, component}
    nodes = {node for edge in edges for node in edge}
    assert actual == {
        min(group): group
        for group in find_connected_components(nodes, edges)
        if len(group) > 1
    }


def test_multi_partition_contraction_reduces_edges_and_preserves_components(spark):
    rng = random.Random(4)
    nodes = {node for node in range(600) if node % 100 < 90}
    edges = [
        (a, b)
        for a in nodes
        for b in range(a - 8, a)
        if b in nodes and rng.random() < 0.7
    ]
    with settings(spark, {ROWS_PER_TASK_SETTING: 200}):
        contracted_edges = collect_tuples(
            contract_edges(pairs(spark, *edges).toDF("a", "b"))
        )
    assert len(contracted_edges) < len(edges) / 3
    actual, expected = (
        sorted(map(sorted, find_connected_components(nodes, x)))
        for x in (contracted_edges, edges)
    )
    assert actual == expected
