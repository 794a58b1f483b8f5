"""A small synthetic test dataset covering the edge cases that the table schemas allow.

Values and timestamps come from coarse grids, so ties and boundary values are frequent. One
dense station instead has unrounded values, microsecond timestamps and a third of all rows.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from skyledger import schemas
from tests.builders import (
    make_arrow_table,
    parse_datetime,
    day_row,
    month_row,
    parse_date,
    reading,
    station_row,
)

NAN = float("nan")
HOUR = datetime.timedelta(hours=1)
DAY = datetime.timedelta(days=1)
DENSE_STATION = 1

SCHEMAS = {
    "readings": schemas.RAW_READINGS,
    "stations": schemas.STATIONS,
    "station_archives": schemas.ARCHIVES,
    "stored_daily": schemas.DAILY,
    "stored_calendar": schemas.CALENDAR,
    "stored_temp_monthly": schemas.TEMP_MONTHLY,
    "stored_rain_monthly": schemas.RAIN_MONTHLY,
    "stored_sun_monthly": schemas.SUN_MONTHLY,
}

STATIONS = [
    station_row(-7, 47.0, 8.0, region=0, elevation_m=-3.0, station_name=" Höhe "),
    station_row(0, 47.0, 8.0, region=0, elevation_m=900.0),
    station_row(1, 47.125, 8.125, region=0, elevation_m=400.0, station_name="Mast"),
    station_row(2, 47.5, 8.3, region=0, elevation_m=0.0),
    station_row(3, 47.9, 8.4, region=0, elevation_m=NAN),
    station_row(4, -16.5, 179.95, region=5, elevation_m=5.0),
    station_row(5, -16.6, -179.9, region=5),
    station_row(6, -16.4, 180.0),
    station_row(7, 90.0, 0.0, region=6),
    station_row(8, 89.8, -135.0, region=7),
    station_row(9, NAN, 8.0, region=0, elevation_m=10.0),
    station_row(10, 91.0, None, region=5),
]


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet dataset; any table missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the dataset's rows, keyed by table name."""
    rng = random.Random(seed)
    readings = [
        row
        for station in (-7, 0, 2, 4, 6, 99)
        for row in _generate_grid_readings(rng, station)
    ]
    readings += (
        _generate_dense_readings(rng, len(readings) // 2) + _make_edge_case_readings()
    )
    rng.shuffle(readings)
    return {"readings": readings, "stations": STATIONS, **_generate_stored_reports(rng)}


def _maybe_missing(rng: random.Random, value, missing_values=(None, NAN)):
    return rng.choice(missing_values) if rng.random() < 0.06 else value


def _format_time_randomly(rng: random.Random, ts: datetime.datetime) -> str:
    formats = ["%F %T", "%FT%TZ", "%F %H:%M", " %F %T.000-02:00 ", "%FT%T+14:00"]
    return ts.strftime(rng.choice(formats if ts.hour else [*formats, "%F"]))


def _generate_grid_readings(rng: random.Random, station: int) -> list[dict]:
    rows, ts = [], parse_datetime("2023-11-20")
    base_temp = 0.0
    temp = 0.0
    rain_day = 0.0
    rain_month = 0.0
    while ts < parse_datetime("2024-03-14"):
        ts += (
            rng.choice([0, 1, 1, 2, 3, 3, 4, 4, 6, 6, 7] * 6 + [12, 36, 37, 60]) * HOUR
        )
        if rng.random() < 0.03:
            base_temp = rng.choice([-10.0, -5.0, 0.0, 5.0, 20.0, 25.0, 30.0])
        if rng.random() < 0.6:
            temp = base_temp + rng.choice([-5, -0.25, 0, 0, 0.25, 5, 10, 10.25])
        rain_increment = (
            rng.choice([0, 0, 0, 0, 0, 0.25, 0.5]) if base_temp != 25 else 0
        )
        rain_day = rain_increment + (rain_day if rng.random() < 0.75 else 0)
        rain_month = rain_increment + (rain_month if rng.random() < 0.99 else 0)
        measures = {
            "temp_c": temp if rng.random() < 0.98 else rng.choice([-127, -60, 60, 85]),
            "rain_day": rain_day if rng.random() < 0.99 else -1,
            "rain_month": rain_month if rng.random() < 0.99 else -1,
            "lux": rng.choice([-1, 0, 0, 8000, 15189.75, 15189.875, 40000]),
        }
        delay = rng.choice([0] * 30 + [1, 1, 2, 9, 24, 25, 48, 900, -24, -25]) * HOUR
        values = {
            name: _maybe_missing(rng, float(value)) for name, value in measures.items()
        }
        rows += [
            reading(_format_time_randomly(rng, ts), station, ts + delay, **values)
        ] * rng.choice([1] * 15 + [2])
    return rows


def _generate_dense_readings(rng: random.Random, count: int) -> list[dict]:
    """Generate three days of readings around New Year; the first day arrives in one bulk load."""
    rows = []
    for i in range(count):
        ts = (
            parse_datetime("2023-12-30 12:00")
            + (i + rng.random() / 1000) * 3 * DAY / count
        )
        received_at = (
            parse_datetime("2024-01-05")
            if ts < parse_datetime("2023-12-31 12:00")
            else ts
        )
        measures = {
            "temp_c": rng.gauss(5, 0.01 if rng.random() < 0.9 else 0.1),
            "rain_day": rng.random(),
            "rain_month": i % 1000 * 0.013,
            "lux": rng.lognormvariate(9, 1),
        }
        rows.append(reading(ts, DENSE_STATION, received_at, **measures))
    return rows


def _make_edge_case_readings() -> list[dict]:
    # These timestamps are intentionally malformed.
    invalid_timestamps = [
        None,
        "",
        "junk",
        "2023-02-29",
        "2024-01-01 24:00",
        "2024-1-1",
        "2024-01-01 10:00Z",
    ]
    return [
        *[reading(text, 50, "2024-01-01", temp_c=99.0) for text in invalid_timestamps],
        *[reading("2000-01-01", DENSE_STATION, "2024-01-02", temp_c=-0.0, lux=1000.0)]
        * 40,
        reading("1969-12-31 22:30:00.5", 51, "2024-01-03", temp_c=1.0, rain_month=1.0),
        reading("1970-01-01 01:00", 51, "2024-01-03", temp_c=-6.0, rain_month=3.0),
        reading("2023-06-30 23:59:59.999999", 2, "2023-11-20", temp_c=-1.0),
        reading("2023-07-01", 2, "2023-11-20", temp_c=-1.0),
        # DST transitions in New York: one nonexistent local time and one ambiguous one.
        reading("2024-03-10 02:30", 52, "2024-03-10 02:45", temp_c=-3.0, lux=20000.0),
        reading("2023-11-05 01:30", 9, "2023-11-05 01:45", temp_c=-3.0),
        reading("2024-03-10 02:00", 9, "2024-03-10 02:00", temp_c=-3.0),
        reading("2024-02-29 12:00", 53, "2024-02-29 12:00"),
        reading("2024-01-01", 3, "2024-01-01", temp_c=-9.0, rain_day=1.0, lux=20000.0),
        reading(
            "2024-01-01", 0, "2024-01-01", temp_c=-200.0, rain_day=1.0, lux=90000.0
        ),
    ]


def _generate_stored_reports(rng: random.Random) -> dict[str, list[dict]]:
    tables = {name: [] for name in SCHEMAS if name.startswith("stored")}
    dates = [parse_date("2020-01-01") + offset * DAY for offset in range(1500)]
    base_temps = [
        14 - 14 * math.cos(i / 58.1) + rng.randint(-4, 4) for i in range(len(dates))
    ]

    def inject_missing(**values: float) -> dict:
        return {
            name: _maybe_missing(rng, float(value)) for name, value in values.items()
        }

    def sample_count(typical: int) -> int | None:
        return rng.choice([typical] * 60 + [None, -1, 29, 31, 744, 999])

    for station in (-7, 0, 1, 2, 3, 4, 5, 7, 8, 9):
        for date, base_temp in zip(dates, base_temps):
            mean = (
                round(base_temp) + rng.randint(-1, 1)
                if station != 3
                else date.toordinal() / 10
            )
            amplitude = rng.choice([-1, 1, 2, 4])
            values = inject_missing(
                temp_min=round(base_temp) - amplitude,
                temp_max=round(base_temp) + amplitude,
                temp_avg=mean,
                temp_med=round(base_temp),
                rain_qty=rng.choice([-1, 0, 0, 0, round(rng.expovariate(0.1))]),
                solar_radiation=1000,
            )
            sunshine = _maybe_missing(
                rng, 0 if station == 5 else 3 * abs(amplitude), [None]
            )
            if rng.random() < 0.96:
                row = day_row(station, date, sunshine_hours=sunshine, **values)
                tables["stored_daily"].append(row)

        last_month = {0: 202401, 3: 202401, 2: 202312, 4: 202403, 5: 202106}.get(
            station, 202309
        )
        first_month = {4: 202107}.get(station, 202001)
        for year_month in (
            key for key in range(first_month, last_month + 1) if 1 <= key % 100 <= 12
        ):
            level_shift = 2 * (station == 2 and year_month > 202110) - 3 * (
                station == 2 and year_month > 202211
            )
            mean = (
                station
                + abs(year_month % 100 - 7) * -3
                + level_shift
                + rng.randint(-3, 3) / 10
            )
            values_by_table = {
                "stored_calendar": {"days_in_month": sample_count(30)},
                "stored_temp_monthly": {
                    **inject_missing(
                        temp_max=rng.choice([0, 20, 30]), temp_min=1, temp_avg=mean
                    ),
                    **{name: sample_count(3) for name in schemas.CLIMATE_DAY_COUNTS},
                },
                "stored_rain_monthly": {
                    **inject_missing(rain_total=rng.randint(-1, 9)),
                    "rainy_days": sample_count(9),
                },
                "stored_sun_monthly": {"sunshine_hours": sample_count(100)},
            }
            for name, values in values_by_table.items():
                if year_month == last_month or rng.random() < 0.95:
                    tables[name].append(month_row(station, year_month, **values))
    return tables
