"""Tests that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.climate import queries as climate
from skyledger.network import queries as network
from skyledger.network.sketches import approx_network_coverage, light_summaries
from skyledger.sources.dataset import Dataset
from tests.brute_force import view
from tests.builders import settings, collect_tuples

pytestmark = pytest.mark.parametrize("dataset", ["larger_sample", "awkward"])


@pytest.fixture
def folder(datasets, dataset):
    return datasets[dataset]


def load_sorted_groups(
    folder: str, key_cols: str, value_col: str, source: str
) -> dict[tuple, np.ndarray]:
    groups = view(
        folder,
        f"SELECT {key_cols}, list_sort(list({value_col})) FROM {source} GROUP BY ALL",
    )
    return {tuple(key): values for *key, values in groups.itertuples(index=False)}


def test_monthly_quantiles_are_within_rank_error_bound(spark, folder):
    source_sql = "typed WHERE temp_c NOT NULL"
    groups = load_sorted_groups(folder, "station_id, year_month", "temp_c", source_sql)
    actual = collect_tuples(climate.approx_monthly_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(groups)
    for station, month, n_values, *estimates in actual:
        values = groups[station, month]
        assert n_values == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_merged_light_quantiles_are_within_one_percent(spark, folder):
    source_sql = (
        "typed JOIN stations USING (station_id) WHERE lux > 0 AND region_id NOT NULL"
    )
    groups = load_sorted_groups(folder, "region_id, year", "lux", source_sql)
    actual = collect_tuples(network.merged_light_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(groups)
    for region, year, n_values, *estimates in actual:
        values = groups[region, year]
        exact = [
            values[math.ceil(percentile * len(values) / 100) - 1]
            for percentile in (50, 90, 99)
        ]
        assert n_values == len(values)
        assert estimates == pytest.approx(exact, rel=0.01)


def test_light_summaries_have_bounded_bucket_count(spark, folder):
    summaries = light_summaries(Dataset(spark, folder).readings())
    assert summaries.agg(F.max(F.size("buckets"))).first()[0] < 600


def test_network_coverage_is_within_tolerance_and_ignores_duplicates_and_order(
    spark, folder
):
    exact = view(
        folder,
        """
        SELECT period, count(*), count(DISTINCT station_id),
            count(DISTINCT (station_id, obs_date, hour))
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), year::VARCHAR, 'all']) AS period FROM typed)
        GROUP BY ALL ORDER BY period
        """,
    )
    actual = collect_tuples(network.approx_network_coverage(spark, folder))
    for row, expected in zip(actual, exact.itertuples(index=False), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)

    readings = Dataset(spark, folder).readings()
    coverage_with_duplicates = approx_network_coverage(
        readings.union(readings).repartition(5)
    )
    assert [row[2:] for row in collect_tuples(coverage_with_duplicates)] == [
        row[2:] for row in actual
    ]


def test_downsampled_series_keeps_anchors_and_stays_within_half_a_degree(spark, folder):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 101}):
        downsampled = (
            climate.thin_temperature_series(spark, folder).toArrow().to_pandas()
        )
    series = view(folder, "SELECT * FROM temp_points ORDER BY station_id, ts").merge(
        downsampled, how="left", indicator=True, validate="one_to_one"
    )
    is_retained = series["_merge"] == "both"
    assert is_retained.sum() == len(downsampled) < len(series)

    daily_temps = series.groupby(["station_id", "obs_date"])["temp_c"]
    anchors = pd.concat(
        [
            daily_temps.head(1).index.to_series(),
            daily_temps.idxmin(),
            daily_temps.idxmax(),
        ]
    )
    is_anchor = series.index.isin(anchors)
    forward_filled = series["temp_c"].where(is_retained).ffill()
    assert is_retained[is_anchor].all()
    assert (series["temp_c"] - forward_filled).abs().max() <= 0.5
    assert (forward_filled.diff().abs()[is_retained & ~is_anchor] > 0.5).all()
