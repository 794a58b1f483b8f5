"""Test data builders and Spark test helpers."""

import datetime
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.readings import to_typed_readings

parse_datetime = datetime.datetime.fromisoformat
parse_date = datetime.date.fromisoformat


def reading(
    ts: object, station: int = 1, received: object = "2024-06-01", **measures
) -> dict:
    """Build a raw reading; omitted measures are null."""
    ts_string = None if ts is None else str(ts)
    return {
        "station_id": station,
        "ts": ts_string,
        "received_at": parse_datetime(str(received)),
        **measures,
    }


def month_row(station: int, year_month: int, **values) -> dict:
    """Build a monthly report row."""
    year, month = divmod(year_month, 100)
    return {
        "station_id": station,
        "year": year,
        "month": month,
        "year_month": year_month,
        **values,
    }


def day_row(station: int, date: datetime.date, **values) -> dict:
    """Build a daily report row."""
    return month_row(station, date.year * 100 + date.month, day=date.day, **values)


def station_row(
    station: int, latitude=None, longitude=None, region=None, **values
) -> dict:
    """Build a row of the stations table."""
    position = {"latitude": latitude, "longitude": longitude}
    return {"station_id": station, "region_id": region, **position, **values}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Create an Arrow table from ``rows`` with exactly the columns of ``schema``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from ``rows``, preserving NaN values."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def typed(spark, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of typed readings from raw rows."""
    return to_typed_readings(make_df(spark, rows, schemas.RAW_READINGS))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_single_row(df: DataFrame) -> dict:
    """Collect the only row of ``df`` as a dict."""
    (row,) = df.toArrow().to_pylist()
    return row


@contextmanager
def settings(spark, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_frames() -> Iterator[list[tuple[list[str], str]]]:
    """Capture the columns and physical plan of every Parquet write within the context."""
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        captured.append((writer._df.columns, get_physical_plan(writer._df)))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield captured


def make_station_readings(n_stations: int = 20) -> list[dict]:
    """Build twenty raw readings per station, spread over ten days of one month."""
    return [
        reading(f"2024-01-{day} {hour}:00", station, temp_c=day + hour, lux=2000 * hour)
        for station in range(n_stations)
        for day in range(10, 20)
        for hour in (10, 14)
    ]
