"""Edge-case tests for queries, checked against manually calculated results."""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.catalog import all_queries
from skyledger.schemas import CLIMATE_DAY_COUNTS
from tests.awkward import NAN, write_dataset
from tests.builders import (
    parse_datetime,
    day_row,
    month_row,
    parse_date,
    reading,
    station_row,
    collect_tuples,
)

CASES = {}


def case(name: str, expected: list[tuple], **tables: list[dict]) -> None:
    """Register a query's input tables and its expected rows, given in ascending order."""
    CASES[name] = tables, expected


def series(measure: str, values: dict[str, float], station: int = 1) -> list[dict]:
    return [
        reading(time, station, **{measure: value}) for time, value in values.items()
    ]


def days(measure: str, values: dict[str, float], station: int = 1) -> list[dict]:
    return [
        day_row(station, parse_date(date), **{measure: value})
        for date, value in values.items()
    ]


def make_daily_series(start: str, *values: float) -> dict[str, float]:
    return {
        str(parse_date(start) + datetime.timedelta(n)): value
        for n, value in enumerate(values)
    }


def make_hourly_series(start: str, values: dict[float, float]) -> dict[str, float]:
    return {
        str(parse_datetime(start) + datetime.timedelta(hours=n)): value
        for n, value in values.items()
    }


# Reports and jobs

case(
    "refresh_plan",
    readings=[
        *map(
            reading, ["2023-12-31 23:59:59", "2024-01-01", "2024-01-01", "2024-02-29"]
        ),
        reading("2020-05-05", station=2),
    ],
    stored_calendar=[month_row(1, 202401)],
    stored_rain_monthly=[month_row(1, 202312), month_row(1, 202402)],
    expected=[
        (1, 202312, 1, parse_datetime("2024-01-01"), "insert", "skip", "skip", "skip"),
        (
            1,
            202401,
            2,
            parse_datetime("2024-01-01"),
            "update",
            "insert",
            "insert",
            "insert",
        ),
        (
            1,
            202402,
            1,
            parse_datetime("2024-01-01"),
            "insert",
            "insert",
            "update",
            "insert",
        ),
        (2, 202005, 1, None, "insert", "insert", "insert", "insert"),
    ],
)
case(
    "year_span",
    readings=[
        reading("2022-12-31"),
        reading("2024-01-01", 2),
        reading("2023-01-01", 3),
    ],
    stored_calendar=[month_row(station, 202301) for station in (1, 2, 3, 4)],
    expected=[
        (1, 2022, 2022, 2023, 1),
        (1, 2023, 2022, 2023, 1),
        (3, 2023, 2023, 2023, 0),
    ],
)
case(
    "legacy_monthly_differences",
    readings=[
        reading("2024-01-01", temp_c=-9),
        reading("2024-01-29", temp_c=1, rain_day=1, lux=20000),
        reading("2024-01-30", rain_day=1, lux=20000),
        reading("2024-02-01"),
        reading("2024-01-01", station=2, rain_day=1),
    ],
    stored_calendar=[month_row(1, 202401), month_row(2, 202401)],
    expected=[
        (1, 202401, 29, 1, -9, 1, 2, 1, 2, 1),
        (1, 202402, 29, 0, None, None, 0, 0, 0, 0),
        (2, 202401, None, 1, None, None, 1, 0, 0, 0),
    ],
)

# Data quality

case(
    "reading_quality_report",
    readings=[
        reading("2024-01-01", temp_c=60, rain_day=0, rain_month=0, lux=NAN),
        reading("2024-01-01T00:00:00Z", temp_c=-60.125, rain_day=-1),
        reading("2023-02-29", lux=-1),
    ],
    expected=[(1, 3, 1, 1, 1, 1, 2, 2, 2, False)],
)
case(
    "dedupe_readings",
    readings=[
        reading("2024-01-01", received="2024-01-01", temp_c=9, lux=5),
        reading("2024-01-01 00:00", received="2024-01-02", temp_c=NAN, rain_day=7),
        reading(" 2024-01-01", received="2024-01-02", temp_c=-3),
    ],
    expected=[
        (
            1,
            parse_datetime("2024-01-01"),
            -3,
            None,
            None,
            None,
            parse_datetime("2024-01-02"),
            3,
        )
    ],
)
case(
    "month_completeness",
    readings=series(
        "temp_c", {"2024-01-31 23:00": 1, "2024-01-31 23:59": 1, "2024-03-01": NAN}
    ),
    expected=[
        (1, 202401, 31, 1, 1, 1, 1 / 744),
        (1, 202402, 29, 0, 0, 0, 0),
        (1, 202403, 31, 1, 1, 0, 1 / 744),
    ],
)
case(
    "reading_gaps",
    readings=[
        *series(
            "lux", make_hourly_series("2024-01-01", dict.fromkeys([0, 1, 2, 3, 6], 0))
        ),
        reading("2024-01-01 09:00:00.000001"),
    ],
    expected=[
        (
            1,
            parse_datetime("2024-01-01 06:00"),
            parse_datetime("2024-01-01 09:00:00.000001"),
            10800.000001,
            3600,
        )
    ],
)
case(
    "temperature_spikes",
    readings=[
        *series(
            "temp_c",
            make_hourly_series(
                "2024-01-31 18:00", {0: 0, 6: 10.125, 12: 0, 13: 10, 14: 0}
            ),
        ),
        *series(
            "temp_c",
            make_hourly_series("2024-01-01", {0: 0, 6.001: 20, 7: 0}),
            station=2,
        ),
    ],
    expected=[(1, parse_datetime("2024-02-01"), 10.125, 0, 0)],
)
case(
    "rain_counter_reconciliation",
    readings=[
        reading("2024-01-01", rain_day=1, rain_month=1),
        reading("2024-01-02", rain_day=1.5, rain_month=2),
        reading("2024-02-01", rain_day=1.75, rain_month=1),
        reading("2024-03-01", rain_day=-1, rain_month=0),
        reading("2024-04-01", rain_day=1),
    ],
    expected=[
        (1, 202401, 2, 2.5, 0.5, "agree"),
        (1, 202402, 1, 1.75, 0.75, "daily_higher"),
        (1, 202403, 0, -1, -1, "monthly_higher"),
        (1, 202404, None, 1, None, "unknown"),
    ],
)
case(
    "sunshine_rule_comparison",
    readings=series(
        "lux",
        make_hourly_series("2024-01-01", {9: 15189.87, 10: 8e3, 10.5: 8e3, 11: 15190}),
    ),
    expected=[(1, 202401, 3, 4 / 3, 3, 1, 2)],
)
case(
    "stored_report_audit",
    stored_calendar=[
        month_row(1, month, days_in_month=29) for month in (202302, 202402)
    ],
    stored_temp_monthly=[
        month_row(
            1, 202402, temp_min=NAN, temp_max=1, **dict.fromkeys(CLIMATE_DAY_COUNTS, 29)
        )
    ],
    stored_rain_monthly=[
        month_row(1, month, rainy_days=29) for month in (202302, 202402)
    ],
    stored_sun_monthly=[
        month_row(1, month, sunshine_hours=696) for month in (202402, 202403)
    ],
    stored_daily=[
        day_row(1, parse_date("2024-03-01"), temp_min=2, temp_max=1, rain_qty=-1)
    ],
    expected=[
        *[
            (1, 202302, x)
            for x in ("bad_count", "no_sun_row", "no_temp_row", "wrong_length")
        ],
        *[
            (1, 202403, x)
            for x in ("min_above_max", "negative_rain", "not_in_calendar")
        ],
    ],
)
case(
    "stored_monthly_drift",
    readings=[reading("2024-01-01", temp_c=5, rain_day=1)],
    stored_temp_monthly=[month_row(1, 202401, temp_max=5.0000005, temp_min=5.000002)],
    stored_rain_monthly=[month_row(1, 202401, rain_total=NAN)],
    expected=[(1, 202401, "rainy_days", None, 1), (1, 202401, "temp_min", 5.000002, 5)],
)

# Climate

case(
    "hourly_rain",
    readings=series(
        "rain_month",
        make_hourly_series("2024-01-31 23:00", {0: 5, 1: 6, 2: -1, 3: 2, 3.5: 3}),
    ),
    expected=[
        (1, parse_date("2024-01-31"), 23, 0, 0),
        (1, parse_date("2024-02-01"), 0, 1, 0),
        (1, parse_date("2024-02-01"), 2, 3, 1),
    ],
)
case(
    "peak_rain_intensity",
    readings=series(
        "rain_month", make_hourly_series("2023-12-31 22:00", {0: 0, 1: 4, 2: 5, 7: 6})
    ),
    expected=[
        *[
            (1, 2023, hours, 4, parse_datetime("2023-12-31 23:00"))
            for hours in (1, 6, 24)
        ],
        (1, 2024, 1, 1, parse_datetime("2024-01-01")),
        (1, 2024, 6, 5, parse_datetime("2024-01-01")),
        (1, 2024, 24, 6, parse_datetime("2024-01-01 05:00")),
    ],
)
case(
    "year_to_date_rain",
    stored_daily=days(
        "rain_qty",
        make_daily_series("2023-02-28", 1, 2) | make_daily_series("2024-02-28", 4, 8),
    )
    + days("rain_qty", {"2025-02-28": NAN}),
    expected=[
        (1, parse_date("2023-02-28"), 1, None),
        (1, parse_date("2023-03-01"), 3, None),
        (1, parse_date("2024-02-28"), 4, 1),
        (1, parse_date("2024-02-29"), 12, 1),
        (1, parse_date("2025-02-28"), None, 4),
    ],
)
case(
    "time_weighted_daily",
    readings=series(
        "temp_c", make_hourly_series("2024-01-01", {0: 10, 1: 20, 23.5: 40})
    )
    + series("lux", {"2024-01-01 00:30": 1000}),
    expected=[
        (1, parse_date("2024-01-01"), 4.5, 3, (10 + 3 * 20 + 40 / 2) / 4.5, 23.7)
    ],
)
case(
    "hourly_temperature_grid",
    readings=series(
        "temp_c", make_hourly_series("2024-02-29 21:00", {0: 0, 6: 12, 12.001: 0})
    ),
    expected=[
        (1, parse_datetime(time), temp, 0 < temp < 12)
        for time, temp in make_hourly_series(
            "2024-02-29 21:00", {n: 2 * n for n in range(7)}
        ).items()
    ],
)
case(
    "diurnal_profile",
    readings=[
        reading("2023-06-01 12:00", temp_c=9, lux=0),
        reading("2023-06-01 12:59", temp_c=11, lux=30000),
        reading("2024-06-30 12:30", temp_c=14, lux=16000),
        reading("2024-06-30 13:00"),
    ],
    expected=[(1, 6, 12, 2, 12, math.sqrt(8), 0.5), (1, 6, 13, 1, None, None, None)],
)
case(
    "rolling_30_day_stats",
    stored_daily=days(
        "rain_qty", {"2024-02-01": 1} | make_daily_series("2024-03-01", 2, NAN)
    ),
    expected=[
        (1, parse_date("2024-02-01"), 1, None, None, 1, None),
        (1, parse_date("2024-03-01"), 2, None, None, 3, None),
        (1, parse_date("2024-03-02"), 2, None, None, 2, None),
    ],
)
case(
    "degree_days",
    readings=series(
        "temp_c", make_daily_series("2023-12-31", 20, 5, 18, NAN) | {"2024-03-01": 6}
    ),
    expected=[
        (1, 202312, 1, 0, 2, 15, 15),
        (1, 202401, 2, 13, 0, 13, 13),
        (1, 202403, 1, 12, 0, 1, 14),
    ],
)
case(
    "yearly_climate_summary",
    readings=[
        *series(
            "temp_c", make_hourly_series("2024-01-31", {0: -2, 1: -1, 2: -1, 24: 35})
        ),
        reading("2024-01-31", rain_day=1, rain_month=3),
        reading("2024-02-01", rain_day=0, rain_month=4, lux=15190),
    ],
    expected=[(1, 2024, 2, 35, -2, -1, 7.8, 1, 0, 1, 0, 1, 1, 1, 7, 1, 1)],
)
case(
    "monthly_normals",
    stored_temp_monthly=[
        month_row(1, 202201, temp_avg=1, temp_max=9),
        month_row(1, 202301, temp_avg=NAN, temp_max=NAN, temp_min=-4),
        month_row(1, 202401, temp_avg=2),
    ],
    stored_sun_monthly=[
        month_row(1, month, sunshine_hours=50) for month in (201001, 201002)
    ],
    expected=[
        (1, 1, 1.5, None, 50, 2, 0, 1, 9, -4),
        (1, 2, None, None, 50, 0, 0, 1, None, None),
    ],
)
case(
    "monthly_anomalies",
    stored_rain_monthly=[
        month_row(1, 202101 + 100 * n, rain_total=rain)
        for n, rain in enumerate([4, 1, NAN, 4])
    ],
    expected=[
        (1, 202101, "rain_total", 4, 3, 1, 3, 1),
        (1, 202201, "rain_total", 1, 3, -2, 3, 3),
        (1, 202401, "rain_total", 4, 3, 1, 3, 1),
    ],
)
case(
    "warm_day_index",
    stored_daily=days("temp_max", make_daily_series("2023-01-01", *range(10)))
    + days("temp_max", make_daily_series("2023-02-01", *range(9)))
    + days("temp_min", make_daily_series("2024-01-01", *range(11))),
    expected=[(1, 2023, 1, 0, 1 / 19, None), (1, 2024, 0, 1, None, 1 / 11)],
)
case(
    "temperature_trend",
    stored_temp_monthly=[
        month_row(1, month, temp_avg=temp)
        for month, temp in {
            202001: 0,
            202101: 0,
            202401: 6,
            202002: 9,
            202202: 8,
        }.items()
    ],
    expected=[(1, 4, 7.5, 1)],
)
case(
    "station_records",
    stored_daily=days("temp_max", make_daily_series("2024-01-01", 7, None)),
    readings=series("temp_c", make_daily_series("2024-01-02", 99, 7, 3)),
    expected=[
        (1, "coldest_day", 3, parse_date("2024-01-04"), 1),
        (1, "highest_temp", 7, parse_date("2024-01-01"), 2),
        (1, "lowest_temp", 3, parse_date("2024-01-04"), 1),
        (1, "warmest_night", 7, parse_date("2024-01-03"), 1),
    ],
)
case(
    "record_breaking_days",
    stored_daily=days(
        "temp_max",
        make_daily_series("2023-01-30", 5, 5, 9)
        | make_daily_series("2024-01-01", NAN, 6),
    ),
    expected=[(1, parse_date("2024-01-02"), "high", 6, 5, parse_date("2023-01-30"))],
)
case(
    "weather_spells",
    readings=series(
        "temp_c", make_daily_series("2024-02-28", 30, 31, 30, NAN, 30, 30, -1, -1, 0)
    )
    + series("rain_day", make_daily_series("2023-12-30", 0, -1, 0, 0.25)),
    expected=[
        (1, "dry", parse_date("2023-12-30"), parse_date("2024-01-01"), 3, None),
        (1, "heat", parse_date("2024-02-28"), parse_date("2024-03-01"), 3, 31),
    ],
)
case(
    "frost_free_season",
    readings=series(
        "temp_c", make_daily_series("2023-06-29", -1, -1, -1, -1) | {"2024-03-01": 0}
    ),
    expected=[
        (1, 2023, 4, parse_date("2023-06-30"), parse_date("2023-07-01"), 0),
        (1, 2024, 1, None, None, None),
    ],
)
case(
    "growing_season",
    stored_daily=days("temp_med", make_daily_series("2023-12-29", *[9] * 8))
    + days(
        "temp_med",
        make_daily_series("2024-02-26", *[5] * 6)
        | make_daily_series("2024-06-29", *[4.9] * 8),
    ),
    expected=[
        (1, 2023, None, None, None),
        (1, 2024, parse_date("2024-02-26"), parse_date("2024-07-01"), 126),
    ],
)

# Station network

case(
    "regional_rollup",
    readings=[
        reading("2024-01-01", key, temp_c=t)
        for key, t in ((1, 1), (1, 1), (1, 4), (2, 10))
    ],
    stations=[station_row(1, region=7)],
    expected=[
        ("network", None, None, None, 2, 4, 1, 10, 4, 2.5),
        ("region", None, None, None, 1, 1, 10, 10, 10, 10),
        ("region", 7, None, None, 1, 3, 1, 4, 2, 1),
        ("region_month", None, 2024, 1, 1, 1, 10, 10, 10, 10),
        ("region_month", 7, 2024, 1, 1, 3, 1, 4, 2, 1),
        ("region_year", None, 2024, None, 1, 1, 10, 10, 10, 10),
        ("region_year", 7, 2024, None, 1, 3, 1, 4, 2, 1),
    ],
)
case(
    "regional_outlier_days",
    readings=[
        reading("2024-01-01", key, temp_c=t)
        for key, t in enumerate([0, 3, 5, 8.125, 50])
    ],
    stations=[station_row(key, region=7, elevation_m=1000) for key in range(4)]
    + [station_row(4, region=7)],
    expected=[(3, parse_date("2024-01-01"), 7, 4, 14.625, 10.5, 4.125)],
)
case(
    "fill_missing_days",
    stored_daily=days("temp_avg", {"2024-02-28": 3, "2024-03-01": NAN, "2024-03-02": 7})
    + days("temp_avg", make_daily_series("2024-02-28", 2, 10, NAN, 4, 4), station=2),
    stations=[station_row(1, region=7), station_row(2, region=7)],
    expected=[(1, parse_date("2024-02-29"), 12, 1)],
)
case(
    "daily_network_extremes",
    readings=[
        reading("2024-01-01", key, rain_day=mm) for key, mm in enumerate([1, 1, 2, 1])
    ]
    + [reading("2024-01-02", rain_day=0)],
    stations=[station_row(2, station_name=" Top ")],
    expected=[
        (parse_date("2024-01-01"), "wettest", 1, 2, " Top ", 2),
        (parse_date("2024-01-01"), "wettest", 2, 0, None, 1),
        (parse_date("2024-01-01"), "wettest", 3, 1, None, 1),
    ],
)
case(
    "gridded_monthly_temperature",
    stored_temp_monthly=[
        month_row(1, 202401, temp_avg=10),
        month_row(2, 202401, temp_avg=20),
    ],
    stations=[station_row(1, 0, 180), station_row(2, 0, -180)],
    expected=[
        (row, column, 202401, 2, 15) for row in (-1, 0) for column in (-720, 719)
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name: str, dataset_dir: str) -> list[tuple]:
        return collect_tuples(all_queries()[name](spark, dataset_dir))

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                run_query, name, write_dataset(tmp_path_factory.mktemp("case"), tables)
            )
            for name, (tables, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [
        tuple(
            pytest.approx(x, abs=1e-9) if isinstance(x, int | float) else x for x in row
        )
        for row in CASES[name][1]
    ]
