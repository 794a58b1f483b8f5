"""Import per-station report databases, so that the jobs can continue from their history.

This is the inverse of :mod:`handover <skyledger.plans.handover>` and reads files with the same
layout. Executors only extract raw values from each file: plain numbers as typed columns, and any
table containing other values as strings. Spark then casts the values and deduplicates by key, and
the rows are upserted into the store.
"""

import sqlite3
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType

from skyledger import schemas
from skyledger.concurrency import run_concurrently
from skyledger.functions.measures import nan_to_null
from skyledger.functions.periods import days_in_month
from skyledger.operators.partitioning import gathered
from skyledger.plans.handover import REPORT_LAYOUTS
from skyledger.schemas import DOUBLE, INT, LONG, STATION, STRING, struct
from skyledger.session import shuffle_partitions
from skyledger.shipping import register_pickle_by_value
from skyledger.sources import files
from skyledger.sources.databases import (
    InvalidFileError,
    has_table,
    open_database,
    require_columns,
)
from skyledger.sources.store import ReportStore
from skyledger.sources.tables import ValidatedBatch, Table
from skyledger.workspace import ScratchTables, materialize_as_parquet

register_pickle_by_value(__name__)

_MONTHLY_FIELDS = (
    *schemas.CALENDAR,
    *schemas.TEMP_MONTHLY,
    *schemas.RAIN_MONTHLY,
    *schemas.SUN_MONTHLY,
)
_NUMERIC_TYPES = {
    field.name: DOUBLE if field.dataType == DOUBLE else LONG
    for field in (*schemas.DAILY, *_MONTHLY_FIELDS)
}
_STAGING_SCHEMA = struct(
    path=STRING,
    reason=STRING,
    report=STRING,
    place=LONG,
    cells=ArrayType(STRING),
    **_NUMERIC_TYPES,
)
# Any integer with this many digits fits in a long.
_MAX_DIGITS = 18
_FILE_NAME_PATTERN = r"/(-?\d+)\.[^/]*$"


def import_station_reports(input_dir: str, store: ReportStore) -> DataFrame:
    """Upsert the reports in ``input_dir/STATION_ID.sqlite``, and return the rejected files.

    Rejected files are listed with their ``path``, ``station_id`` and a ``reason``, and none of
    their rows are imported. A file is rejected if its name is not a station id, if it is corrupt
    or has none of the five tables, if a table is missing a column, or if a row has an invalid date.
    A station's tables may be split across files, such as ``7.daily.db`` and ``7.monthly.db``.

    Numeric strings are cast to numbers; other strings, NaN and fractional counts become null.
    Duplicate keys resolve to the entire last-inserted row of the last file by name. Values are not
    otherwise validated or corrected, other stations' rows are preserved, and the import is
    idempotent. The calendar is written last, so no checkpoint advances ahead of its statistics.
    """
    scratch = ScratchTables("migration")
    staged = scratch.write(_extract_report_rows(store.spark, input_dir))
    invalid_files = materialize_as_parquet(
        _find_invalid_files(staged, input_dir), "broken-files"
    )
    valid_rows = staged.join(invalid_files, "path", "left_anti")

    def prepare_batch(report: str) -> ValidatedBatch:
        table = store.table(report)
        rows = valid_rows.where(F.col("report") == report)
        return table.counted(scratch.write(_get_latest_rows(rows, report, table)))

    def upsert(report: str) -> None:
        store.table(report).upsert(prepare_batch(report))

    upsert_tasks = [
        partial(upsert, name) for name in REPORT_LAYOUTS if name != "report_dates"
    ]
    calendar, *_ = run_concurrently(
        store.spark, [partial(prepare_batch, "report_dates"), *upsert_tasks]
    )
    store.calendar.upsert(calendar)
    scratch.drop(store.spark)
    return invalid_files


def _extract_report_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every report row of each file, or one row with a ``reason`` if the file is unreadable."""
    arrow_schema = to_arrow_schema(_STAGING_SCHEMA)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, station, content in zip(*batch.columns):
                for columns in _read_file_columns(content.as_py()):
                    num_rows = max(map(len, columns.values()))
                    columns |= {
                        "path": pa.repeat(path, num_rows),
                        STATION: pa.repeat(station, num_rows),
                    }
                    arrays = [
                        columns.get(field.name) or pa.nulls(num_rows, field.type)
                        for field in arrow_schema
                    ]
                    yield pa.record_batch(arrays, schema=arrow_schema)

    # Coalesce the small files: starting a Python task takes longer than reading a few dozen of them.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    input_files = (
        spark.read.format("binaryFile").load(input_dir).coalesce(num_partitions)
    )
    return input_files.select("path", _station_id_from_path(), "content").mapInArrow(
        extract_batches, _STAGING_SCHEMA
    )


def _station_id_from_path() -> Column:
    return (
        F.regexp_extract("path", _FILE_NAME_PATTERN, 1).try_cast("long").alias(STATION)
    )


def _read_file_columns(content: bytes) -> list[dict[str, pa.Array]]:
    try:
        with open_database(content) as connection:
            reports = [
                report for report in REPORT_LAYOUTS if has_table(connection, report)
            ]
            if not reports:
                raise InvalidFileError("no report table")
            return [
                columns
                for report in reports
                if (columns := _read_table_columns(connection, report))
            ]
    except InvalidFileError as error:
        return [{"reason": pa.array([str(error)])}]


def _read_table_columns(
    connection: sqlite3.Connection, report: str
) -> dict[str, pa.Array]:
    """Read a report table as Arrow arrays, falling back to strings if any column fails to parse.

    Without an index, SQLite scans in insertion order. Python's ``str`` round-trips doubles exactly.
    """
    spark_names, sqlite_names = zip(*REPORT_LAYOUTS[report].columns.items())
    require_columns(connection, report, sqlite_names)
    rows = connection.execute(
        f"SELECT {', '.join(sqlite_names)} FROM {report} NOT INDEXED"
    ).fetchall()
    if not rows:
        return {}
    columns = {
        name: _try_parse_numeric_column(values, _NUMERIC_TYPES[name])
        for name, values in zip(spark_names, zip(*rows))
    }
    if any(column is None for column in columns.values()):
        string_rows = [
            [None if value is None else str(value) for value in row] for row in rows
        ]
        columns = {"cells": pa.array(string_rows, pa.list_(pa.string()))}
    row_indices = pa.array(np.arange(len(rows)))
    return columns | {"report": pa.repeat(report, len(rows)), "place": row_indices}


def _try_parse_numeric_column(values: tuple, data_type: DataType) -> pa.Array | None:
    """Convert numbers of ``data_type``, or digit strings for integers, to an array; else return None."""
    value_types = set(map(type, values)) - {type(None)}
    if data_type == DOUBLE:
        return (
            pa.array(np.array(values, float)) if value_types <= {int, float} else None
        )
    if value_types <= {int}:
        return pa.array(values, pa.int64())
    if value_types == {str}:
        strings = pa.array(values, pa.string())
        fits_in_long = pc.max(pc.binary_length(strings)).as_py() <= _MAX_DIGITS
        if fits_in_long and pc.all(pc.ascii_is_decimal(strings)).as_py():
            return strings.cast(pa.int64())
    return None


def _find_invalid_files(staged: DataFrame, input_dir: str) -> DataFrame:
    """Return each invalid file with the ``reason`` it was rejected.

    Relies on every layout starting with year and month, followed by the day or the month key.
    """
    date_columns = (F.col("year"), F.col("month"), F.coalesce("day", "year_month"))
    year, month, day_or_month_key = (
        _parse_number(column, index, INT) for index, column in enumerate(date_columns)
    )
    is_daily = F.col("report") == "daily_stats"
    month_key = F.when(year.between(1, 9999) & month.between(1, 12), year * 100 + month)
    has_valid_date = F.when(
        is_daily, day_or_month_key.between(1, days_in_month(month_key))
    ).otherwise(day_or_month_key == month_key)
    has_invalid_date = ~F.coalesce(has_valid_date, F.lit(False))
    reason = F.coalesce(
        F.when(F.isnull(STATION), "name is no station"),
        "reason",
        F.when(has_invalid_date, F.concat(F.lit("no real date in "), "report")),
    )
    # Spark's file source skips zero-byte files, so list them separately.
    spark = staged.sparkSession
    non_empty_paths = {row.path for row in staged.select("path").distinct().collect()}
    empty_paths = pa.array(
        files.list_empty_files(spark, input_dir, non_empty_paths), pa.string()
    )
    empty_files = spark.createDataFrame(pa.table({"path": empty_paths}))
    return (
        staged.select("path", STATION, reason.alias("reason"))
        .where(F.isnotnull("reason"))
        .union(empty_files.select("path", _station_id_from_path(), F.lit("no content")))
        .groupBy("path", STATION)
        .agg(F.min("reason").alias("reason"))
    )


def _get_latest_rows(staged: DataFrame, report: str, table: Table) -> DataFrame:
    fields = [table.schema[name] for name in REPORT_LAYOUTS[report].columns]
    parsed_columns = {
        field.name: _parse_number(F.col(field.name), index, field.dataType)
        for index, field in enumerate(fields)
    }
    month_key = F.try_add(F.try_multiply("year", F.lit(100)), "month")
    keyed = staged.withColumns(parsed_columns).withColumn("year_month", month_key)
    window = Window.partitionBy(*table.key).orderBy(F.desc("path"), F.desc("place"))
    ranked = gathered(keyed, [STATION]).withColumn("age", F.row_number().over(window))
    return ranked.where("age = 1").select(*table.schema.names)


def _parse_number(numeric_column: Column, index: int, data_type: DataType) -> Column:
    text = F.get("cells", index)
    if data_type == DOUBLE:
        return nan_to_null(F.coalesce(numeric_column, text.try_cast(data_type)))
    return F.coalesce(
        numeric_column, F.regexp_replace(text, r"\.0*\s*$", "").try_cast(LONG)
    ).try_cast(data_type)
