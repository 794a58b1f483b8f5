"""Test statistical models against reference solutions and ML models on holdout or synthetic data."""

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.models import climate_types, forecasts, queries
from skyledger.models.climate_types import station_climate_clusters
from skyledger.models.homogenization import (
    NoConvergenceError,
    homogenize_monthly_series,
)
from skyledger.models.regional_series import regional_temperature_series
from skyledger.models.return_levels import rain_return_levels
from skyledger.models.seasonal_cycle import seasonal_temperature_model
from skyledger.models.sensor_faults import sensor_fault_scores
from skyledger.models.sunshine import estimate_missing_sunshine
from skyledger.sources.dataset import Dataset
from tests.brute_force import find_connected_components, view
from tests.builders import (
    parse_datetime,
    make_df,
    month_row,
    parse_date,
    collect_single_row,
    reading,
    station_row,
    collect_tuples,
    typed,
)

REGIONAL_MEANS_SQL = """
    SELECT region_id, station_id, year_month, month, temp_avg
    FROM history_temp JOIN stations USING (station_id)
    WHERE region_id NOT NULL AND temp_avg NOT NULL
    ORDER BY ALL
"""


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_close(actual: list[tuple], expected: list[tuple], tolerance: float) -> None:
    assert len(actual) == len(expected) > 0
    np.testing.assert_allclose(
        np.array(actual, float), sorted(expected), rtol=0, atol=tolerance
    )


@pytest.fixture
def sample(spark, datasets):
    return Dataset(spark, datasets["larger_sample"])


@pytest.mark.parametrize(
    ("name", "block_size"), [("larger_sample", 5000), ("awkward", 2)]
)
def test_regional_levels_match_least_squares_solution(
    spark, datasets, name, block_size
):
    dataset = Dataset(spark, datasets[name])
    expected = []
    for region, region_pdf in view(dataset.folder, REGIONAL_MEANS_SQL).groupby(
        "region_id"
    ):
        edges = [
            (station, str(month))
            for station, month in zip(region_pdf.station_id, region_pdf.year_month)
        ]
        for component in find_connected_components(region_pdf.station_id, edges):
            component_pdf = region_pdf[region_pdf.station_id.isin(component)]
            months = pd.get_dummies(component_pdf.year_month)
            stations = pd.get_dummies(component_pdf.station_id)
            zero_sum_constraint = [0] * months.shape[1] + [1] * stations.shape[1]
            design = np.vstack(
                [np.hstack([months, stations]), zero_sum_constraint]
            ).astype(float)
            levels = np.linalg.lstsq(design, [*component_pdf.temp_avg, 0])[0]
            monthly_stats = (
                component_pdf.groupby("year_month")
                .temp_avg.agg(["count", "mean"])
                .itertuples()
            )
            expected += [
                (region, *month, level) for month, level in zip(monthly_stats, levels)
            ]

    series_df = regional_temperature_series(
        dataset.temp_monthly(), dataset.stations(), block_size
    )
    assert_close(collect_tuples(series_df), expected, 1e-8)


@pytest.mark.parametrize("name", ["larger_sample", "awkward"])
def test_break_points_match_brute_force_binary_segmentation(spark, datasets, name):
    def find_breaks(series: pd.Series, depth: int) -> list[tuple]:
        size, values = len(series), series.to_numpy()
        shifts = {
            split: values[split:].mean() - values[:split].mean()
            for split in range(12, size - 11)
        }
        if not shifts:
            return []
        split = max(
            shifts, key=lambda m: round(shifts[m] ** 2 * m * (size - m) / size, 9)
        )
        if round(abs(shifts[split]), 9) <= 0.5:
            return []
        child_breaks = find_breaks(series.iloc[:split], depth + 1) + find_breaks(
            series.iloc[split:], depth + 1
        )
        return [(series.index[split], shifts[split], depth), *child_breaks]

    means_pdf = view(datasets[name], REGIONAL_MEANS_SQL)
    expected = []
    means_pdf["temp_avg"] -= means_pdf.groupby(
        ["station_id", "month"]
    ).temp_avg.transform("mean")
    for _, region_pdf in means_pdf.groupby("region_id"):
        anomalies = region_pdf.pivot(
            index="year_month", columns="station_id", values="temp_avg"
        )
        for station in anomalies:
            series = (
                anomalies[station] - anomalies.drop(columns=station).mean(axis=1)
            ).dropna()
            expected += [
                (station, *break_point) for break_point in find_breaks(series, 1)
            ]

    assert_close(
        collect_tuples(queries.temperature_break_points(spark, datasets[name])),
        expected,
        1e-9,
    )


def test_seasonal_model_matches_least_squares_solution(spark, sample):
    hourly_pdf = view(
        sample.folder,
        """
        SELECT station_id, year, month, dayofyear(ts) AS day, hour, avg(temp_c) AS mean_temp
        FROM typed WHERE abs(temp_c) <= 60 GROUP BY ALL
        """,
    )
    expected = []
    for station, station_pdf in hourly_pdf.groupby("station_id"):
        if station_pdf.month.nunique() >= 6 and station_pdf.hour.nunique() >= 4:
            year_phase = 2 * np.pi * station_pdf.day / 365.25
            day_phase = 2 * np.pi * station_pdf.hour / 24
            basis = [
                np.ones(len(station_pdf)),
                np.cos(year_phase),
                np.sin(year_phase),
                np.cos(day_phase),
                np.sin(day_phase),
            ]
            coefficients, squared_error, *_ = np.linalg.lstsq(
                np.column_stack(basis), station_pdf.mean_temp
            )
            expected.append(
                (
                    station,
                    len(station_pdf),
                    *coefficients,
                    math.sqrt(squared_error[0] / len(station_pdf)),
                )
            )
    assert_close(
        collect_tuples(queries.seasonal_temperature_model(spark, sample.folder)),
        expected,
        1e-8,
    )


def test_seasonal_model_is_null_when_harmonics_are_collinear(spark):
    # Days and hours symmetric about a centre make a linear combination of the harmonics constant.
    centre = parse_datetime("2023-07-01 12:00")
    rows = [
        reading(
            centre + datetime.timedelta(days=days * day_sign, hours=hours * hour_sign),
            temp_c=hours + day_sign,
        )
        for days, hours in ((40, 2), (100, 5))
        for day_sign in (-1, 1)
        for hour_sign in (-1, 1)
    ]
    fit = collect_single_row(
        seasonal_temperature_model(typed(spark, rows), min_months=4)
    )
    assert list(fit.values()) == [1, 8, *[None] * 6]
    assert seasonal_temperature_model(typed(spark, rows)).isEmpty()


def test_gumbel_parameters_maximise_likelihood_and_scale_with_rainfall(spark, sample):
    def log_likelihood(maxima, location, scale):
        standardized = (maxima - location) / scale
        return -(np.log(scale) + standardized + np.exp(-standardized)).sum()

    yearly_pdf = view(
        sample.folder,
        """
        SELECT station_id, year, max(rain_qty) AS wettest FROM history_days WHERE rain_qty >= 0
        GROUP BY ALL HAVING count(*) >= 300
        """,
    )
    maxima = {
        station_id: values
        for station_id, values in yearly_pdf.groupby("station_id").wettest
        if values.nunique() >= 3
    }
    fits = collect_tuples(queries.rain_return_levels(spark, sample.folder))
    assert [fit[:2] for fit in fits] == [
        (station, len(values)) for station, values in maxima.items()
    ]
    for station, _, location, scale, *levels in fits:
        max_log_likelihood = log_likelihood(maxima[station], location, scale)
        for location_delta, scale_delta in (
            (1e-4, 0),
            (-1e-4, 0),
            (0, 1e-4),
            (0, -1e-4),
        ):
            assert (
                log_likelihood(
                    maxima[station], location + location_delta, scale + scale_delta
                )
                < max_log_likelihood
            )
        exceedance_probs = [
            1 - math.exp(-math.exp((location - level) / scale)) for level in levels
        ]
        assert exceedance_probs == pytest.approx([1 / 10, 1 / 50])

    doubled_df = rain_return_levels(
        sample.daily().withColumn("rain_qty", 2 * F.col("rain_qty"))
    )
    assert_close(
        collect_tuples(doubled_df),
        [(*fit[:2], *2 * np.array(fit[2:])) for fit in fits],
        1e-9,
    )


def load_forecast_days(folder: str) -> pd.DataFrame:
    return view(
        folder,
        """
        WITH days AS (
            SELECT station_id, obs_date, min(temp_c) < 0 AS frost, max(temp_c) AS temp_max
            FROM typed WHERE abs(temp_c) <= 60 GROUP BY ALL
        )
        SELECT today.*, eve.frost AS frost_before, eve.temp_max AS temp_max_before
        FROM days AS today JOIN days AS eve USING (station_id)
        WHERE eve.obs_date = today.obs_date - 1 AND today.obs_date >= '2024-01-01'
        """,
    )


def test_frost_forecast_beats_persistence_on_holdout_days(spark, sample):
    forecast_pdf = to_pandas(queries.frost_forecast(spark, sample.folder))
    observed_pdf = load_forecast_days(sample.folder)
    assert (
        len(forecast_pdf)
        == len(observed_pdf)
        == len(forecast_pdf.merge(observed_pdf))
        >= 1000
    )
    assert forecast_pdf.probability.between(0, 1).all()
    persistence_brier = (forecast_pdf.frost != forecast_pdf.frost_before).mean()
    assert (
        (forecast_pdf.probability - forecast_pdf.frost) ** 2
    ).mean() <= 0.7 * persistence_brier


def test_max_forecast_beats_persistence_with_calibrated_interval(spark, sample):
    forecast_pdf = to_pandas(queries.next_day_max_forecast(spark, sample.folder))
    observed_pdf = load_forecast_days(sample.folder)
    assert (
        len(forecast_pdf)
        == len(observed_pdf)
        == len(forecast_pdf.merge(observed_pdf))
        >= 1000
    )
    assert forecast_pdf.forecast.between(
        forecast_pdf.forecast_low, forecast_pdf.forecast_high
    ).all()
    persistence_mae = (
        (forecast_pdf.temp_max - forecast_pdf.temp_max_before).abs().mean()
    )
    assert (
        forecast_pdf.temp_max - forecast_pdf.forecast
    ).abs().mean() <= 0.92 * persistence_mae
    assert (
        0.74
        <= forecast_pdf.temp_max.between(
            forecast_pdf.forecast_low, forecast_pdf.forecast_high
        ).mean()
        <= 0.86
    )


def test_forecast_features_do_not_leak_same_day_or_future_data(sample):
    def collect_features_through_cutoff(readings_df):
        features_df = forecasts.build_forecast_features(readings_df).where(
            "obs_date <= '2024-02-01'"
        )
        return collect_tuples(
            features_df, "station_id", "obs_date", *forecasts.FEATURES
        )

    modified_df = sample.readings().withColumn(
        "temp_c", F.expr("if(ts < '2024-02-01', temp_c, 50)")
    )
    assert collect_features_through_cutoff(
        modified_df
    ) == collect_features_through_cutoff(sample.readings())


@pytest.mark.parametrize("n_days", [1, 5])
def test_next_day_forecast_handles_empty_or_constant_history(spark, n_days):
    rows = [reading(f"2024-01-0{day + 1}", temp_c=-3) for day in range(n_days)]
    features_df = forecasts.build_forecast_features(typed(spark, rows))
    next_day_df = features_df.where("temp_max IS NULL")
    assert collect_single_row(
        forecasts.fit_frost_model(features_df)
        .transform(next_day_df)
        .select("probability")
    ) == {"probability": pytest.approx(1)}
    max_forecast_df = forecasts.fit_max_model(features_df).transform(next_day_df)
    assert collect_tuples(
        max_forecast_df, "forecast_low", "forecast", "forecast_high"
    ) == [(-3, -3, -3)]


def test_backtest_reuses_saved_model(spark, datasets, tmp_path, monkeypatch):
    first_run_df = queries.frost_forecast(
        spark, datasets["sample"], model_path=f"{tmp_path}/frost"
    )
    monkeypatch.setattr(
        forecasts, "fit_frost_model", lambda _: pytest.fail("trained again")
    )
    rerun_df = queries.frost_forecast(
        spark, datasets["sample"], model_path=f"{tmp_path}/frost"
    )
    assert_close(
        collect_tuples(rerun_df, "probability"),
        collect_tuples(first_run_df, "probability"),
        1e-12,
    )


def test_sunshine_estimates_beat_mean_baseline_without_target_leakage(spark, sample):
    daily_pdf = view(
        sample.folder,
        """
        SELECT *, coalesce(max(sunshine_hours) OVER (PARTITION BY station_id) > 0, false) AS lit
        FROM history_days QUALIFY temp_min + temp_max + rain_qty NOT NULL
        """,
    )
    labelled_pdf = daily_pdf[daily_pdf.lit].dropna(subset="sunshine_hours")
    estimates_df = queries.estimate_missing_sunshine(spark, sample.folder)
    estimates_pdf = to_pandas(estimates_df)
    test_pdf = estimates_pdf[estimates_pdf.role == "test"]
    imputed_pdf = estimates_pdf[estimates_pdf.role == "fill"]
    assert (len(test_pdf), len(imputed_pdf)) == (
        (labelled_pdf.day > 24).sum(),
        (~daily_pdf.lit).sum(),
    )
    assert estimates_pdf.estimate.between(0, 24).all()
    assert imputed_pdf.observed.isna().all()
    baseline_mae = (
        (test_pdf.observed - labelled_pdf[labelled_pdf.day <= 24].sunshine_hours.mean())
        .abs()
        .mean()
    )
    assert (test_pdf.observed - test_pdf.estimate).abs().mean() <= 0.4 * baseline_mae

    perturbed_labels = F.expr("if(day > 24, 2 * sunshine_hours, sunshine_hours)")
    rerun_df = estimate_missing_sunshine(
        sample.daily()
        .withColumn("sunshine_hours", perturbed_labels)
        .drop("solar_radiation")
    )
    assert_close(
        collect_tuples(rerun_df, "estimate"),
        collect_tuples(estimates_df, "estimate"),
        1e-8,
    )


def test_climate_clusters_are_converged_compact_and_ordered_by_temperature(
    spark, sample
):
    means_pdf = view(sample.folder, "SELECT * FROM history_temp")
    profiles = means_pdf.pivot_table(
        index="station_id", columns="month", values="temp_avg"
    ).dropna()
    clusters_pdf = to_pandas(queries.station_climate_clusters(spark, sample.folder))
    clusters_pdf = clusters_pdf.set_index("station_id").sort_index()
    assert clusters_pdf.index.equals(profiles.index)

    centroids = profiles.groupby(clusters_pdf.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.mean(axis=1).sort_values().index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).all()
    np.testing.assert_allclose(clusters_pdf.distance, distances.min(axis=1), atol=1e-9)
    np.testing.assert_allclose(clusters_pdf.annual_mean, profiles.mean(axis=1))
    assert (clusters_pdf.distance**2).sum() <= 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [
        ([9, 0, 0, 0.1, 0.2], [3, 0, 0, 1, 2]),
        ([5, 1, 5], [1, 0, 1]),
        ([2, 2], [0, 0]),
        ([1e150, 3, -1e150], [2, 1, 0]),
    ],
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, levels, clusters):
    rows = [
        month_row(station, 202000 + month, temp_avg=level)
        for station, level in enumerate(levels)
        for month in range(1, 13)
    ]
    incomplete_row = month_row(99, 202001, temp_avg=1)
    clusters_df = station_climate_clusters(
        make_df(spark, [*rows, incomplete_row], schemas.TEMP_MONTHLY)
    )
    assert collect_tuples(clusters_df, "station_id", "cluster") == list(
        enumerate(clusters)
    )


def test_clustering_raises_on_non_convergence(sample, monkeypatch):
    monkeypatch.setattr(climate_types, "_MOST_ITERATIONS", 1)
    monkeypatch.setattr(climate_types, "_MOST_STARTS", 2)
    with pytest.raises(RuntimeError, match="converged"):
        station_climate_clusters(sample.temp_monthly())


def sum_future_shifts(shifts: dict, station: int, month: int) -> float:
    return sum(
        shift for start, shift in shifts.get(station, {}).items() if month < start
    )


def homogenized(spark, shifts: dict, first_year: int, **options) -> list:
    """Homogenize seven neighbouring stations with the given shifts and one unregistered station."""
    rng = random.Random(4)
    years = range(first_year, 2020)
    regional_temps = {y * 100 + m: rng.gauss(m, 2) for y in years for m in range(1, 13)}
    rows = [
        month_row(
            station_id,
            m,
            temp_avg=rng.gauss(
                temp + station_id - sum_future_shifts(shifts, station_id, m), 0.1
            ),
        )
        for station_id in range(8)
        for m, temp in regional_temps.items()
        if rng.random() < 0.95
    ]
    stations = [
        station_row(station_id, 48 + station_id / 100, 11) for station_id in range(7)
    ]
    input_dfs = make_df(spark, rows, schemas.TEMP_MONTHLY), make_df(
        spark, stations, schemas.STATIONS
    )
    adjusted_rows = homogenize_monthly_series(*input_dfs, **options).collect()
    assert len(adjusted_rows) == len(rows)
    return adjusted_rows


def assert_shifts_corrected(adjusted_rows: list, shifts: dict) -> None:
    for row in adjusted_rows:
        expected = sum_future_shifts(shifts, row.station_id, row.year_month)
        assert row.adjustment == pytest.approx(expected, abs=0.15 if expected else 0)
        assert row.temp_adjusted == row.temp_avg + row.adjustment
        assert (row.n_neighbours, row.checked) == (
            (6, True) if row.station_id < 7 else (0, False)
        )


def test_homogenization_corrects_injected_shifts_without_adjusting_neighbours(spark):
    shifts = {0: {201307: 1.5}, 1: {201101: -2.0, 201601: 1.0}}
    assert_shifts_corrected(homogenized(spark, shifts, 2008), shifts)


def test_homogenization_converges_or_raises_at_iteration_limit(spark):
    # Each shift is masked by the larger one three years earlier until that one is corrected.
    shifts = {0: {200401: 12.0, 200701: 6.0, 201001: 3.2, 201301: 1.7, 201601: 0.9}}
    assert_shifts_corrected(homogenized(spark, shifts, 2000), shifts)
    with pytest.raises(NoConvergenceError):
        homogenized(spark, shifts, 2000, give_up_after=5)


def test_homogenization_converges_when_break_attribution_is_ambiguous(spark):
    """Two of four stations shift together, so each has a break relative to most of its neighbours."""
    months = [
        year * 100 + month for year in range(2010, 2018) for month in range(1, 13)
    ]
    rows = [
        month_row(
            station_id,
            month,
            temp_avg=float(month % 100 + 2 * (station_id < 2 and month < 201401)),
        )
        for station_id in range(4)
        for month in months
    ]
    stations = [
        station_row(station_id, 48 + station_id / 100, 11) for station_id in range(4)
    ]
    input_dfs = make_df(spark, rows, schemas.TEMP_MONTHLY), make_df(
        spark, stations, schemas.STATIONS
    )
    adjusted_df = homogenize_monthly_series(*input_dfs, give_up_after=12)
    actual = collect_tuples(adjusted_df, "year_month", "temp_adjusted")
    assert (len(actual), len(set(actual))) == (len(rows), len(months))


def compute_fault_scores(spark, faults: dict, get_logged_hours) -> dict:
    """Return scores by (station, day) for a five-station region and station 9, which has no peers."""
    rng, rows = random.Random(5), []
    for day in range(90):
        base_temp = rng.gauss(10, 3)
        clearness = rng.random()
        rain = 30.0 if day == 40 else rng.choice([0.0, 0.0, 4.0])
        for station in (0, 1, 2, 3, 4, 9):
            fault = faults.get((station, day))
            gauge_factor = rng.uniform(0.8, 1.2)
            for hour in get_logged_hours(station, day):
                solar_factor = math.sin(math.pi * hour / 24)
                temp = (
                    base_temp
                    + station
                    + rng.gauss((4 + 6 * clearness) * (solar_factor - 0.6), 0.3)
                )
                temp = {"temp_level": temp + 5, "temp_swing": base_temp + station}.get(
                    fault, temp
                )
                measures = {
                    "temp_c": temp,
                    "rain_day": 0.0 if fault == "rain" else rain * gauge_factor,
                    "lux": solar_factor
                    * (0.2 + clearness)
                    * (4000 if fault == "light" else 40000),
                }
                ts = parse_datetime("2024-01-01") + datetime.timedelta(
                    days=day, hours=hour
                )
                rows.append(reading(ts, station, **measures))

    stations_df = make_df(
        spark,
        [station_row(station_id, region=1) for station_id in range(5)],
        schemas.STATIONS,
    )
    sparse_rows = [
        reading("2024-01-01", station=8),
        reading("2024-01-02", station=8, rain_day=1),
    ]
    scores = sensor_fault_scores(
        typed(spark, rows + sparse_rows), stations_df
    ).collect()
    assert len(scores) == 6 * 90 + 2
    return {
        (row.station_id, (row.obs_date - parse_date("2024-01-01")).days): row
        for row in scores
    }


def test_fault_scores_flag_only_injected_faults(spark):
    faults = {
        (0, 20): "temp_level",
        (1, 30): "temp_swing",
        (2, 40): "rain",
        (3, 50): "light",
    }
    faults[9, 60] = "temp_swing"
    scores = compute_fault_scores(spark, faults, lambda station, day: range(0, 24, 3))
    assert {key: row.signal for key, row in scores.items() if row.suspect} == faults
    assert [key for key, row in scores.items() if row.score is None] == [(8, 0)]
    assert (scores[0, 20].baseline, scores[9, 60].baseline) == ("peers", "own_history")


def test_faults_are_detected_regardless_of_duration_or_partial_days(spark):
    partial_days = {
        (3, 10): range(8),
        (4, 11): range(8),
        (4, 12): range(11, 15),
        (4, 13): [12],
    }

    def get_logged_hours(station: int, day: int):
        return partial_days.get(
            (station, day), range(0, 24, 2 if station == 2 and day >= 60 else 1)
        )

    fault_periods = {0: range(20, 27), 1: range(45, 65), 2: range(70, 73), 3: [10]}
    faults = {
        (station, day): "temp_level"
        for station, period in fault_periods.items()
        for day in period
    }
    scores = compute_fault_scores(spark, faults, get_logged_hours)
    assert {key: row.signal for key, row in scores.items() if row.suspect} == faults
    assert [scores[key].n_hours for key in partial_days] == [8, 8, 4, 1]
