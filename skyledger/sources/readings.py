"""Load typed readings, the input to most jobs.

Typed readings have a wall-clock ``ts``, derived date columns (``obs_date``, ``year``, ``month``,
``year_month``, ``day``, ``hour``), and null instead of NaN in the measure columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions import periods
from skyledger.functions.clock import parse_timestamp
from skyledger.functions.measures import nan_to_null
from skyledger.operators.joins import get_hot_key_threshold
from skyledger.sources import files

# Caps the list of skewed stations. Any station beyond the cap has under 0.1% of all readings.
_MAX_SKEWED_STATIONS = 1000
_PARTITIONED_BY_MONTH_KEY = "skyledger.storedByMonth"


def scan_readings(
    spark: SparkSession, source: str, month: Column | None = None
) -> DataFrame:
    """Load typed readings from raw Parquet files or from a table written by the ingest job.

    An ingested table needs no parsing and supports partition pruning on ``year_month``. For raw
    files, passing ``month`` avoids parsing timestamps from other months.
    """
    file_schema = files.read_parquet_schema(spark, source)
    is_ingested = file_schema is not None and has_ingested_schema(file_schema)
    expected_schema = schemas.READINGS if is_ingested else schemas.RAW_READINGS
    files.require_columns(file_schema, expected_schema, source)
    df = spark.read.schema(expected_schema).parquet(source)
    if month is not None:
        month_prefix = F.format_string(
            "%04d-%02d-", *periods.split_month_key(month).values()
        )
        has_month_prefix = F.col("ts").contains(month_prefix) & F.ltrim(
            "ts"
        ).startswith(month_prefix)
        df = df.filter(
            F.col("year_month") == month if is_ingested else has_month_prefix
        )
    if is_ingested:
        tagged_df = df.withMetadata("year_month", {_PARTITIONED_BY_MONTH_KEY: True})
        return tagged_df.withColumn("obs_date", F.col("ts").cast("date"))
    return to_typed_readings(df)


def has_ingested_schema(schema: StructType) -> bool:
    """Return whether the schema describes typed readings rather than raw ones."""
    return "ts" in schema.names and schema["ts"].dataType == schemas.TIME


def is_partitioned_by_month(readings: DataFrame) -> bool:
    """Return whether the readings come from an ingested table, even after filtering.

    On an ingested table, key scans are cheap and filters prune files, so jobs inspect the keys
    first. Raw files must be parsed to determine their months, so they are best scanned only once.
    """
    return _PARTITIONED_BY_MONTH_KEY in readings.schema["year_month"].metadata


def dense_stations(spark: SparkSession, source: str) -> list[int]:
    """Run :func:`find_skewed_stations` on an entire source, reading only the station ID column."""
    return find_skewed_stations(
        spark.read.schema(schemas.struct(station_id=schemas.LONG)).parquet(source)
    )


def find_skewed_stations(df: DataFrame, weight: str | None = None) -> list[int]:
    """Return the IDs of stations whose reading count exceeds the hot key threshold.

    Each row counts as one reading, unless ``weight`` names a column of reading counts.
    """
    reading_count = F.sum(weight or F.lit(1)).alias("count")
    station_counts = (
        df.dropna(subset=schemas.STATION).groupBy(schemas.STATION).agg(reading_count)
    )
    skewed_df = station_counts.filter(
        F.col("count") > get_hot_key_threshold(df.sparkSession)
    ).orderBy(F.desc("count"))
    return [row.station_id for row in skewed_df.take(_MAX_SKEWED_STATIONS)]


def to_typed_readings(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Convert raw batch or streaming readings to typed readings.

    Rows with an unparseable timestamp are dropped, or fail the query if ``strict`` is set.
    """
    ts = F.col("ts")
    return (
        parse_readings(raw_df, strict)
        .filter(ts.isNotNull())
        .withColumns(
            {
                "obs_date": ts.cast("date"),
                "year_month": periods.month_key(ts),
                **periods.date_parts(ts),
            }
        )
    )


def parse_readings(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``ts`` (null if unparseable) and replace NaN with null, keeping every row."""
    # The generator blocks predicate pushdown. Without it Spark would inline the parse into every
    # downstream timestamp filter, and parsing is the most expensive part of a scan.
    parsed_ts = F.explode(F.array(parse_timestamp(F.col("ts"), strict)))
    cleaned_df = raw_df.withColumns(
        {name: nan_to_null(F.col(name)) for name in schemas.MEASURES}
    )
    return cleaned_df.withColumn("ts", parsed_ts)


def get_unparseable_rows(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that :func:`to_typed_readings` drops."""
    return raw_df.filter(parse_timestamp(F.col("ts")).isNull())
