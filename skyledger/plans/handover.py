"""Each station's reports as one SQLite file, for the tools that read a single station's tables."""

import sqlite3
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import STATION
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.binary_files import write_files

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ReportLayout:
    """A report's ``columns`` with their names in the file, and the column that counts its rows."""

    counter: str
    columns: Mapping[str, str]


# The names of the tables and columns that the stations' tools expect.
_MONTH_COLUMNS = {"year": "year", "month": "month", "year_month": "yearMonth"}
_DAILY_COLUMNS = (
    "year",
    "month",
    "day",
    "temp_min",
    "temp_max",
    "temp_avg",
    "temp_med",
    "rain_qty",
    "solar_radiation",
    "sunshine_hours",
)
_TEMPERATURE_COLUMNS = {
    "temp_max": "max_temp_m",
    "temp_min": "min_temp_m",
    "temp_med": "med_temp_m",
    "temp_avg": "avg_temp_m",
    "desert_days": "wuestentage",
    "hot_days": "heisseTage",
    "tropical_nights": "tropennaechte",
    "summer_days": "sommertage",
    "vegetation_days": "vegetationstage",
    "frost_days": "frosttage",
    "ice_days": "eistage",
}
_RAIN_COLUMNS = {"rain_total": "max_rain_m", "rainy_days": "rainy_days"}
REPORT_LAYOUTS = {
    "daily_stats": ReportLayout("n_daily", {name: name for name in _DAILY_COLUMNS}),
    "report_dates": ReportLayout(
        "n_calendar", _MONTH_COLUMNS | {"days_in_month": "daysInMonth"}
    ),
    "temp_stats_monthly": ReportLayout("n_temp", _MONTH_COLUMNS | _TEMPERATURE_COLUMNS),
    "rain_stats_monthly": ReportLayout("n_rain", _MONTH_COLUMNS | _RAIN_COLUMNS),
    "sun_stats_monthly": ReportLayout(
        "n_sun", _MONTH_COLUMNS | {"sunshine_hours": "sunshine_hours_m"}
    ),
}


def export_station_reports(reports: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the :func:`station_databases` to ``target/STATION_ID.sqlite``, and return them.

    A repeated export replaces each station's file, and leaves all other files alone.
    """
    return write_files(
        build_station_databases(reports), F.format_string("%d.sqlite", STATION), target
    )


def build_station_databases(reports: Mapping[str, DataFrame]) -> DataFrame:
    """A row for each station in any report: its file's ``content``, and each table's row count.

    ``reports`` has a DataFrame for every name in ``LAYOUTS``. A file has all five tables, even
    empty ones, in date order. Values are copied as they are, except that NaN becomes null. One
    shuffle brings a station's rows together, and the calendar bounds their number.
    """

    def packed(table: str) -> DataFrame:
        fields = [
            F.col(ours).alias(theirs)
            for ours, theirs in REPORT_LAYOUTS[table].columns.items()
        ]
        return reports[table].select(STATION, F.struct(*fields).alias(table))

    def stack(upper: DataFrame, lower: DataFrame) -> DataFrame:
        return upper.unionByName(lower, allowMissingColumns=True)

    counters = ", ".join(f"{layout.counter} long" for layout in REPORT_LAYOUTS.values())
    by_station = reduce(stack, map(packed, REPORT_LAYOUTS)).groupBy(STATION)
    return by_station.applyInArrow(
        _build_database, f"{STATION} long, content binary, {counters}"
    )


def _build_database(station: pa.Table) -> pa.Table:
    counts = {}
    with closing(sqlite3.connect(":memory:")) as database:
        for table, layout in REPORT_LAYOUTS.items():
            rows = station[table].combine_chunks().drop_null()
            _insert_rows(database, table, pa.Table.from_struct_array(rows))
            counts[layout.counter] = [len(rows)]
        database.commit()
        content = pa.array([database.serialize()], pa.binary())
    return pa.table({STATION: station[STATION][:1], "content": content, **counts})


def _insert_rows(database: sqlite3.Connection, table: str, rows: pa.Table) -> None:
    declared = ", ".join(
        f"{field.name} {'REAL' if pa.types.is_floating(field.type) else 'INTEGER'}"
        for field in rows.schema
    )
    database.execute(f"CREATE TABLE {table} ({declared})")
    in_order = rows.sort_by([(name, "ascending") for name in rows.column_names])
    values = zip(*map(_to_sqlite_values, in_order.columns))
    database.executemany(
        f"INSERT INTO {table} VALUES ({','.join('?' * rows.num_columns)})", values
    )


def _to_sqlite_values(column: pa.ChunkedArray) -> list:
    """NumPy unpacks far faster. It turns null into NaN, which SQLite stores as null again."""
    exact = pa.types.is_floating(column.type) or not column.null_count
    return column.to_numpy().tolist() if exact else column.to_pylist()
