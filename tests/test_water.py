"""Check the drought index against numerical integration and soil water against daily iteration."""

import datetime
import math
from collections import defaultdict
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger import schemas
from skyledger.climate import gamma, queries, soil
from skyledger.climate.drought import drought_index
from skyledger.sources.dataset import Dataset
from tests.builders import (
    day_row,
    make_df,
    month_row,
    parse_date,
    station_row,
    collect_tuples,
)


def compute_index_by_integration(totals: list[float]) -> list[float | None]:
    """Compute reference SPI values by integrating a maximum-likelihood gamma fit in log space."""
    positive_totals = np.array([value for value in totals if value > 0])
    if len(set(positive_totals.round(6))) < 5:
        return [None] * len(totals)
    mean_log = np.log(positive_totals / positive_totals.mean()).mean()

    def log_likelihood(log_shape: float) -> float:
        shape = math.exp(log_shape)
        return shape * (log_shape + mean_log - 1) - math.lgamma(shape)

    low, high = -6.0, 12.0
    for _ in range(60):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    shape = math.exp(low)
    log_grid = np.linspace(
        -25 / shape - 8 / shape**0.5, min(8 / shape**0.5, 9), 100_001
    )
    density = np.exp(shape * (log_grid - np.expm1(log_grid)))
    cumulative_mass = np.append(0, np.cumsum(density[1:] + density[:-1]))
    zero_fraction = 1 - len(positive_totals) / len(totals)
    normal = NormalDist()
    with np.errstate(divide="ignore"):
        cdf = np.interp(
            np.log(totals / positive_totals.mean()),
            log_grid,
            cumulative_mass / cumulative_mass[-1],
        )
    clipped_cdf = (zero_fraction + (1 - zero_fraction) * cdf).clip(
        normal.cdf(-3.09), normal.cdf(3.09)
    )
    return [normal.inv_cdf(probability) for probability in clipped_cdf]


def compute_january_indices(
    spark, *station_totals: list[float]
) -> list[list[float | None]]:
    rows = [
        month_row(station, (1900 + year) * 100 + 1, rain_total=float(total))
        for station, totals in enumerate(station_totals)
        for year, total in enumerate(totals)
    ]
    spi_df = drought_index(make_df(spark, rows, schemas.RAIN_MONTHLY), spans=[1])
    spi_rows = collect_tuples(spi_df, "station_id", "year_month", "spi")
    return [
        [row[2] for row in spi_rows if row[0] == station]
        for station in range(len(station_totals))
    ]


def test_drought_index_on_sample_matches_numerical_integration(spark, datasets):
    rain_df = Dataset(spark, datasets["sample"]).rain_monthly()
    totals = {
        (station, year * 12 + month - 1): total
        for station, year, month, total in collect_tuples(
            rain_df, "station_id", "year", "month", "rain_total"
        )
        if total is not None and total >= 0
    }
    sums_by_group = defaultdict(dict)
    for station, month_index in totals:
        year, month = divmod(month_index, 12)
        for span in (3, 12):
            window = [totals.get((station, month_index - lag)) for lag in range(span)]
            if None not in window:
                sums_by_group[station, span, month][
                    station, year * 100 + month + 1, span
                ] = sum(window)
    expected = sorted(
        (*key, total, len(sums), spi)
        for sums in sums_by_group.values()
        for (key, total), spi in zip(
            sums.items(), compute_index_by_integration(list(sums.values()))
        )
    )
    assert any(row[-1] is not None for row in expected)
    actual = collect_tuples(queries.drought_index(spark, datasets["sample"]))
    assert actual == [pytest.approx(row, abs=2e-5) for row in expected]


def test_drought_index_handles_zeros_and_outliers_and_is_scale_invariant(spark):
    arid_totals = [0, 0, 0, 0.001, 0.25, 2, 30, 400]
    outlier_totals = [*range(60, 120), 1, 900]
    actual = compute_january_indices(
        spark, arid_totals, outlier_totals, [2 * total for total in arid_totals]
    )
    assert actual[0] == pytest.approx(
        compute_index_by_integration(arid_totals), abs=2e-5
    )
    assert actual[0][0] == pytest.approx(NormalDist().inv_cdf(3 / 8), abs=1e-6)
    assert actual[1] == pytest.approx(
        compute_index_by_integration(outlier_totals), abs=2e-5
    )
    assert actual[1][-2:] == [-3.09, 3.09]
    assert actual[2] == pytest.approx(actual[0])


def test_drought_index_matches_z_scores_for_nearly_equal_totals(spark):
    (actual,) = compute_january_indices(
        spark, [1000 + step * 1e-6 for step in range(5)]
    )
    assert actual == pytest.approx(
        [step / math.sqrt(2) for step in range(-2, 3)], abs=2e-5
    )


def test_drought_index_requires_five_distinct_finite_positive_totals(spark):
    station_totals = [0, 1, 2, 3, 4, 4 + 1e-8], [0] * 6, [1, 2, 3, 4, 5, math.inf]
    assert compute_january_indices(spark, *station_totals) == [[None] * 6] * 3


def test_rolling_window_spans_year_boundary_but_not_missing_or_invalid_months(spark):
    totals = {
        202211: 1.0,
        202212: 0.0,
        202301: 2.0,
        202302: -1.0,
        202303: 1.0,
        202304: 1.0,
    }
    totals |= {202305: math.nan, 202306: 1.0, 202307: 1.0, 202309: 1.0, 202310: None}
    rows = [month_row(1, month, rain_total=total) for month, total in totals.items()]
    spi_df = drought_index(make_df(spark, rows, schemas.RAIN_MONTHLY))
    assert collect_tuples(spi_df) == [(1, 202301, 3, 3.0, 1, None)]


def test_gamma_cdf_is_continuous_at_normal_approximation_threshold():
    ratios = 1 + np.linspace(-3, 3, 13) / math.sqrt(1e5)
    series_cdf, normal_cdf = (
        gamma.gamma_cdf(np.full(13, shape), ratios) for shape in (99_999.99, 1e5)
    )
    assert series_cdf == pytest.approx(normal_cdf, rel=2e-5)


@given(st.lists(st.floats(-150, 150) | st.sampled_from([-1e300, math.inf]), min_size=1))
def test_clipped_cumsum_matches_sequential_reference(deltas):
    expected = accumulate(
        deltas, lambda acc, delta: min(max(acc + delta, 0), 100), initial=0
    )
    assert soil._clipped_cumsum(np.array(deltas), 100) == pytest.approx(
        list(expected)[1:], abs=1e-9
    )


def test_soil_water_balance_tracks_depletion_deficit_carryover_and_runoff(spark):
    summer_dates = [
        parse_date("2022-06-01") + datetime.timedelta(days) for days in range(30)
    ]
    hot_temps = {"temp_min": 14.0, "temp_max": 30.0}
    freezing_temps = {"temp_min": -40.0, "temp_max": -30.0}
    rows = [
        day_row(station, day, rain_qty=0.0, **hot_temps)
        for day in summer_dates
        for station in range(1, 5)
    ]
    rows += [
        day_row(
            1, parse_date("2022-08-01"), rain_qty=500.0, temp_min=9.0, temp_max=8.0
        ),
        day_row(1, parse_date("2022-08-02"), rain_qty=math.nan, **hot_temps),
        day_row(1, parse_date("2022-08-03"), rain_qty=-1.0, **hot_temps),
        day_row(1, parse_date("2024-02-29"), rain_qty=30.0, **freezing_temps),
        day_row(1, parse_date("2024-03-01"), rain_qty=75.0, **freezing_temps),
    ]
    station_rows = [
        station_row(1, 0.0, 0.0),
        station_row(2, -90.0, 0.0),
        station_row(3, 10.0, 181.0),
    ]
    actual = collect_tuples(
        soil.soil_water_balance(
            make_df(spark, rows, schemas.DAILY),
            make_df(spark, station_rows, schemas.STATIONS),
        )
    )
    equator_rows, pole_rows = (
        [row[2:] for row in actual if row[0] == station] for station in (1, 2)
    )
    assert (len(equator_rows), len(actual)) == (32, 62)
    day_angle = 2 * math.pi * 152 / 365
    radiation = (
        37.586
        * (1 + 0.033 * math.cos(day_angle))
        * math.cos(0.409 * math.sin(day_angle - 1.39))
    )
    evapotranspiration = 0.0023 * 0.408 * radiation * 39.8 * 4
    assert equator_rows[0] == pytest.approx(
        (evapotranspiration, evapotranspiration, 0, 0)
    )
    assert equator_rows[29][1:] == pytest.approx((100, 0, equator_rows[29][0]))
    assert equator_rows[30:] == [(0, 70, 0, 0), (0, 0, 5, 0)]
    assert pole_rows == [(0, 0, 0, 0)] * 30
