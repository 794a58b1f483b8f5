"""Test the reports with hand-computed examples and property-based tests."""

from dataclasses import replace
from statistics import median

import hypothesis
import hypothesis.strategies as st
import pytest

from skyledger import schemas
from skyledger.climate.summaries import yearly_climate_summary
from skyledger.operators import rollups
from skyledger.operators.partitioning import ROWS_PER_TASK_SETTING
from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES
from tests.builders import (
    make_station_readings,
    collect_single_row,
    reading,
    settings,
    collect_tuples,
    typed,
    written_frames,
)

LEGACY_RULES = replace(DEFAULT_RULES, legacy=True)
NAN = float("nan")

THRESHOLD_DAYS = [
    ([20, 27, 35], "desert", "tropical", True),
    ([19.9, 25, 30], "hot", "none", True),
    ([10, 15, 25], "summer", "none", True),
    ([0, 5, 24.9], "none", "none", True),
    ([-5, -2, -0.1], "ice", "frost", False),
    ([-3, -1, 0], "none", "frost", False),
    ([1, 4.9, 20], "none", "none", False),
    ([None], "none", "none", False),
]


def make_january_readings(temperatures_by_day) -> list[dict]:
    return [
        reading(f"2024-01-{day:02} {hour:02}:00", temp_c=temp)
        for day, temperatures in enumerate(temperatures_by_day, start=1)
        for hour, temp in enumerate(temperatures)
    ]


def test_day_classification_at_threshold_boundaries(spark):
    classified_df = rollups.classify_days(
        typed(spark, make_january_readings(day[0] for day in THRESHOLD_DAYS))
    )
    actual = collect_tuples(
        classified_df, "obs_date", "tmax_class", "tmin_class", "vegetation_day"
    )
    assert [day[1:] for day in actual] == [day[1:] for day in THRESHOLD_DAYS]


def test_monthly_temperature_report(spark):
    readings = typed(spark, make_january_readings(day[0] for day in THRESHOLD_DAYS))
    assert collect_single_row(reports.temp_stats_monthly(readings)) == {
        **{"station_id": 1, "year": 2024, "month": 1, "year_month": 202401},
        **{"temp_max": 35, "temp_min": -5, "temp_med": 10, "temp_avg": 12.0},
        **{"desert_days": 1, "hot_days": 1, "tropical_nights": 1, "summer_days": 1},
        **{"vegetation_days": 4, "frost_days": 2, "ice_days": 1},
    }


def test_vegetation_day_uses_middle_values_when_evenly_split_at_threshold(spark):
    readings = typed(spark, make_january_readings([[0, 4, 6, 7], [0, 3.9, 6, 30]]))
    flags = collect_tuples(
        rollups.classify_days(readings), "obs_date", "vegetation_day"
    )
    assert [flag for _, flag in flags] == [True, False]


def test_thresholds_are_configurable(spark):
    rules = replace(DEFAULT_RULES, summer_day=10.0, vegetation_day=12.0)
    report = collect_single_row(
        reports.temp_stats_monthly(typed(spark, make_january_readings([[11]])), rules)
    )
    assert (report["summer_days"], report["vegetation_days"]) == (1, 0)


def test_daily_and_monthly_sunshine_follow_different_rules(spark):
    lux_by_hour = {
        9: [8000, 8000],
        10: [15189.87],
        11: [20000, 20000],
        12: [None],
        13: [15189.86],
    }
    rows = [
        reading(f"2024-06-01 {hour:02}:00", lux=lux)
        for hour in lux_by_hour
        for lux in lux_by_hour[hour]
    ]
    daily_row = collect_single_row(reports.daily_stats(typed(spark, rows)))
    assert (daily_row["sunshine_hours"], daily_row["solar_radiation"]) == (3, 682)
    assert (
        collect_single_row(reports.sun_stats_monthly(typed(spark, rows)))[
            "sunshine_hours"
        ]
        == 1
    )


@pytest.mark.parametrize(
    ("rules", "rainy_days", "sunshine_hours", "days"),
    [(DEFAULT_RULES, 2, 1, [1, 2, 31]), (LEGACY_RULES, 1, 0, [1, 2, 3])],
)
def test_counters_gaps_and_month_length(spark, rules, rainy_days, sunshine_hours, days):
    rows = [
        reading("2024-01-01 06:00", rain_day=0.5, rain_month=0.5, lux=0),
        reading("2024-01-01 18:00", rain_day=2, rain_month=2, lux=0),
        reading("2024-01-02 12:00", rain_day=0, rain_month=2, lux=0),
        reading("2024-01-31 12:00", rain_day=3, rain_month=5, lux=20000),
        reading("2024-02-01 12:00", rain_day=0, rain_month=0, lux=0),
    ]

    def collect_january(report_fn, *columns):
        return collect_tuples(
            report_fn(typed(spark, rows), rules).filter("month = 1"), *columns
        )

    assert collect_january(reports.rain_stats_monthly, "rain_total", "rainy_days") == [
        (5, rainy_days)
    ]
    assert collect_january(reports.sun_stats_monthly, "sunshine_hours") == [
        (sunshine_hours,)
    ]
    assert collect_january(reports.daily_stats, "day") == [(day,) for day in days]


def test_missing_values_are_skipped_and_duplicates_are_counted(spark):
    rows = [
        *make_january_readings([[1, NAN], [None], [3, 9]]),
        reading("2024-01-03", temp_c=3),
        reading("junk"),
    ]
    assert collect_tuples(
        reports.daily_stats(typed(spark, rows)), *schemas.DAILY.names[4:]
    ) == [
        (1, 1, 1, 1, 1, None, 0, 0),
        (2, None, None, None, None, None, 0, 0),
        (3, 3, 9, 5, 3, None, 0, 0),
    ]


readings_strategy = st.lists(
    st.builds(
        reading,
        ts=st.sampled_from(
            ["2023-12-31 23:59:59", "2024-01-01", "2024-01-01 12:00", "2024-01-02"]
        ),
        station=st.integers(1, 2),
        temp_c=st.integers(-16, 300).map(lambda eighths: eighths / 8),
        lux=st.sampled_from([None, NAN, 0.0, 9000.0]),
    ),
    min_size=20,
    max_size=60,
)


@hypothesis.settings(max_examples=4, deadline=None, database=None, derandomize=True)
@hypothesis.given(rows=readings_strategy, partitions=st.integers(1, 7))
def test_station_stats_are_independent_of_order_partitioning_and_other_stations(
    spark, rows, partitions
):
    station_rows = [row for row in reversed(rows) if row["station_id"] == 1]
    all_stations_df = reports.daily_stats(typed(spark, rows).repartition(partitions))
    single_station_df = reports.daily_stats(typed(spark, station_rows))
    assert collect_tuples(all_stations_df.filter("station_id = 1")) == collect_tuples(
        single_station_df
    )


@hypothesis.settings(max_examples=4, deadline=None, database=None, derandomize=True)
@hypothesis.given(rows=readings_strategy)
def test_monthly_medians_are_exact_and_ice_days_are_frost_days(spark, rows):
    for monthly_row in reports.temp_stats_monthly(typed(spark, rows)).collect():
        values = [
            row["temp_c"]
            for row in rows
            if row["station_id"] == monthly_row.station_id
            and row["ts"].startswith(str(monthly_row.year))
        ]
        assert (
            monthly_row.temp_min
            <= monthly_row.temp_med
            == median(values)
            <= monthly_row.temp_max
        )
        assert monthly_row.ice_days <= monthly_row.frost_days


def test_yearly_summary_partition_count_scales_with_row_count(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: 40}), written_frames() as writes:
        yearly_df = yearly_climate_summary(typed(spark, make_station_readings()))
    assert ", 10), REPARTITION_BY_NUM" in writes[0][1]
    assert collect_tuples(yearly_df, "temp_med", "sunshine_hours") == [(26.5, 20)] * 20
