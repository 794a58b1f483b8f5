"""Schemas and key columns for the input and report tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIME = TimestampNTZType()

STATION = "station_id"
REGION = "region_id"
MEASURES = ["temp_c", "rain_day", "rain_month", "lux"]
CLIMATE_DAY_COUNTS = [
    "desert_days",
    "hot_days",
    "tropical_nights",
    "summer_days",
    "vegetation_days",
    "frost_days",
    "ice_days",
]

STATION_HOUR = [STATION, "obs_date", "hour"]
STATION_DAY = [STATION, "obs_date"]
STATION_MONTH = [STATION, "year_month"]
STATION_YEAR = [STATION, "year"]
DAILY_KEY = [STATION, "year_month", "day"]


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended."""
    return StructType([*schema, *struct(**columns)])


MEASURE_COLUMNS = dict.fromkeys(MEASURES, DOUBLE)
_MONTH_COLUMNS = {"year": INT, "month": INT, "year_month": INT}

RAW_READINGS = struct(station_id=LONG, ts=STRING, **MEASURE_COLUMNS, received_at=TIME)
READINGS = struct(
    station_id=LONG,
    ts=TIME,
    **_MONTH_COLUMNS,
    day=INT,
    hour=INT,
    **MEASURE_COLUMNS,
    received_at=TIME,
)
STATIONS = struct(
    station_id=LONG,
    station_name=STRING,
    region_id=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation_m=DOUBLE,
)
ARCHIVES = struct(
    archive_id=LONG, station_id=LONG, uploaded_at=TIME, content=BinaryType()
)

DAILY = struct(
    station_id=LONG,
    **_MONTH_COLUMNS,
    day=INT,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    temp_avg=DOUBLE,
    temp_med=DOUBLE,
    rain_qty=DOUBLE,
    solar_radiation=DOUBLE,
    sunshine_hours=LONG,
)
CALENDAR = struct(station_id=LONG, **_MONTH_COLUMNS, days_in_month=INT)
TEMP_MONTHLY = struct(
    station_id=LONG,
    **_MONTH_COLUMNS,
    temp_max=DOUBLE,
    temp_min=DOUBLE,
    temp_med=DOUBLE,
    temp_avg=DOUBLE,
    **dict.fromkeys(CLIMATE_DAY_COUNTS, LONG),
)
RAIN_MONTHLY = struct(
    station_id=LONG, **_MONTH_COLUMNS, rain_total=DOUBLE, rainy_days=LONG
)
SUN_MONTHLY = struct(station_id=LONG, **_MONTH_COLUMNS, sunshine_hours=LONG)
MONTHLY_DATA = struct(
    station_id=LONG,
    **_MONTH_COLUMNS,
    n_readings=LONG,
    observed_days=LONG,
    **{f"n_{measure}": LONG for measure in MEASURES},
    first_ts=TIME,
    last_ts=TIME,
    last_received_at=TIME,
)
CENSUS = struct(
    station_id=LONG,
    year_month=INT,
    n_readings=LONG,
    n_reported=LONG,
    rules_hash=LONG,
    files_hash=LONG,
    newest_file=LONG,
)
