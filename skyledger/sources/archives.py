"""Read logger archives (SQLite files) in memory, in parallel on the executors."""

import sqlite3
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import (
    ARCHIVES,
    LONG,
    MEASURE_COLUMNS,
    STATION,
    STRING,
    TIME,
    struct,
)
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.databases import (
    InvalidFileError,
    has_table,
    open_database,
    require_columns,
)

register_pickle_by_value(__name__)

# Table and column names in the logger databases. The measure columns map, in order, to
# temp_c, rain_day, rain_month and lux.
LOGGER_TABLE = "weather_data"
LOGGER_TIME_COLUMN = "timestamp"
LOGGER_MEASURE_COLUMNS = (
    "outdoor_temp_data",
    "rain_daily_data",
    "rain_monthly_data",
    "solar_radiation_data",
)

UNPACKED_SCHEMA = struct(
    archive_id=LONG,
    station_id=LONG,
    received_at=TIME,
    problem=STRING,
    ts=STRING,
    **MEASURE_COLUMNS,
)
_NUM_FIELDS = 1 + len(LOGGER_MEASURE_COLUMNS)


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read archives from files laid out as ``input_dir/station_id=N/<file name>``.

    A file's ``archive_id`` is a hash of its path, so it is stable across runs.
    """
    files_df = spark.read.format("binaryFile").load(input_dir)
    return files_df.select(
        F.xxhash64("path").alias("archive_id"),
        F.col(STATION).cast("long"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
    )


def unpack_archives(archives: DataFrame, table: str = LOGGER_TABLE) -> DataFrame:
    """Return all raw rows of each valid archive, and one row with a ``problem`` per invalid one.

    Timestamps not stored as text and measures not stored as numbers become null.
    """
    arrow_schema = to_arrow_schema(UNPACKED_SCHEMA)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *metadata, content in zip(*batch.columns):
                error_message, rows = _read_archive_rows(content.as_py(), table)
                if rows:
                    constants = [*metadata, pa.scalar(error_message, pa.string())]
                    constant_arrays = [
                        pa.repeat(value, len(rows)) for value in constants
                    ]
                    yield pa.record_batch(
                        [*constant_arrays, *islice(zip(*rows), _NUM_FIELDS)],
                        schema=arrow_schema,
                    )

    return archives.select(*ARCHIVES.names).mapInArrow(unpack_batches, UNPACKED_SCHEMA)


def _read_archive_rows(
    content: bytes | None, table: str
) -> tuple[str | None, list[tuple]]:
    """Return the error message, if any, and rows that start with the timestamp and measures."""
    try:
        with open_database(content) as conn:
            return None, _read_validated_rows(conn, table)
    except InvalidFileError as error:
        return str(error), [(None,) * _NUM_FIELDS]


def _read_validated_rows(conn: sqlite3.Connection, table: str) -> list[tuple]:
    """Validate and read the table. Unused columns are also read, to detect corruption in them."""
    if not has_table(conn, table):
        raise InvalidFileError(f"no table {table}")
    require_columns(conn, table, (LOGGER_TIME_COLUMN, *LOGGER_MEASURE_COLUMNS))

    select_exprs = [
        f"CASE WHEN typeof({LOGGER_TIME_COLUMN}) = 'text' THEN {LOGGER_TIME_COLUMN} END"
    ] + [
        f"CASE WHEN typeof({name}) IN ('integer', 'real') THEN CAST({name} AS REAL) END"
        for name in LOGGER_MEASURE_COLUMNS
    ]
    quoted_table = '"' + table.replace('"', '""') + '"'
    return conn.execute(
        f"SELECT {', '.join(select_exprs)}, * FROM {quoted_table} NOT INDEXED"
    ).fetchall()
