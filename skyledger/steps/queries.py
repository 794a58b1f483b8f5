"""Standalone queries that run each report or job step on a dataset folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import clock, measures, periods
from skyledger.operators import joins, months, rollups
from skyledger.plans import reports
from skyledger.plans.queries import DEFAULT_RUN_DATE
from skyledger.schemas import (
    MEASURES,
    STATION,
    STATION_DAY,
    STATION_HOUR,
    STATION_MONTH,
)
from skyledger.sources.dataset import Dataset
from skyledger.sources.store import ReportStore
from skyledger.sources.tables import Table
from skyledger.workspace import new_temp_path

_READING_COLUMNS = [STATION, "ts", *MEASURES]
_TEMPERATURE_COLUMNS = ["temp_min", "temp_max", "temp_avg", "temp_med"]


# Reading and writing tables


def scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed readings, excluding those with an unparseable timestamp."""
    return _load_readings(spark, folder).select(*_READING_COLUMNS, "received_at")


def scan_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored monthly temperature report with its declared schema; empty if missing."""
    return Dataset(spark, folder).temp_monthly()


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rain report after upserting all observed months, overwriting matching rows."""
    table, updates = _prepare_rain_table_and_updates(spark, folder)
    table.upsert(updates)
    return table.read()


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rain report after inserting newly observed months, preserving existing rows."""
    table, updates = _prepare_rain_table_and_updates(spark, folder)
    table.insert_if_absent(updates)
    return table.read()


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rain report after fully overwriting it with the observed months."""
    table, updates = _prepare_rain_table_and_updates(spark, folder)
    table.replace(updates)
    return table.read()


def new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed station-months missing from the stored calendar."""
    calendar = Dataset(spark, folder).calendar()
    return joins.filter_new_keys(
        distinct_months(spark, folder), calendar, STATION_MONTH
    )


def existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed station-months already in the stored calendar."""
    calendar = Dataset(spark, folder).calendar()
    return joins.filter_existing_keys(
        distinct_months(spark, folder), calendar, STATION_MONTH
    )


# Timestamps and the calendar


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw timestamp string and its parsed wall-clock value (null if unparseable)."""
    ts_text = F.col("ts")
    raw_df = Dataset(spark, folder).raw_readings()
    return raw_df.select(
        STATION, ts_text.alias("ts_text"), clock.parse_timestamp(ts_text).alias("ts")
    )


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's year, month, day and hour as integers."""
    return _load_readings(spark, folder).select(
        STATION, "ts", "year", "month", "day", "hour"
    )


def date_parts_padded(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's year, month, day and hour as zero-padded strings."""
    timestamps = _load_readings(spark, folder).select(STATION, "ts")
    return timestamps.withColumns(periods.date_parts_padded(F.col("ts")))


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's reporting month key."""
    return _load_readings(spark, folder).select(STATION, "ts", "year_month")


def split_month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Split each month key in the stored calendar into year and month."""
    return _load_calendar_keys(spark, folder).withColumns(
        periods.split_month_key(F.col("year_month"))
    )


def days_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the actual number of days in each month of the stored calendar."""
    month_length = periods.days_in_month(F.col("year_month"))
    return _load_calendar_keys(spark, folder).withColumn("days_in_month", month_length)


def month_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start timestamp of each month in the stored calendar."""
    start_ts = periods.month_start(F.col("year_month"))
    return _load_calendar_keys(spark, folder).withColumn("month_start", start_ts)


def previous_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous month (the period to close) for each station and delivery date."""
    raw_df = Dataset(spark, folder).raw_readings()
    delivery_dates = raw_df.select(
        STATION, F.col("received_at").cast("date").alias("as_of")
    ).distinct()
    return months.with_period_columns(
        delivery_dates, periods.previous_month(F.col("as_of"))
    )


def distinct_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct station-months with at least one reading."""
    return months.distinct_station_months(_load_readings(spark, folder))


def report_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's latest reported month and its start timestamp."""
    return months.get_report_checkpoints(Dataset(spark, folder).calendar())


def lookup_month_length(spark: SparkSession, folder: str) -> DataFrame:
    """Join each observed day of a reported month to the month length stored in the calendar."""
    days = _load_readings(spark, folder).select(*schemas.DAILY_KEY).distinct()
    return months.lookup_month_length(days, Dataset(spark, folder).calendar())


def stamp_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rainfall with reporting period columns added."""
    return months.with_period_columns(
        daily_rain(spark, folder), periods.month_key(F.col("obs_date"))
    )


# Selecting and filtering readings


def select_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Select the rain report's input columns: the calendar keys and both rain counters."""
    keys = [STATION, "year", "month", "year_month", "day"]
    return _load_readings(spark, folder).select(*keys, "rain_day", "rain_month")


def filter_month(
    spark: SparkSession, folder: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the daily job's input: readings from the month before ``run_date``."""
    month = periods.last_finished_month(run_date)
    return months.filter_month(Dataset(spark, folder).readings(month), month).select(
        *_READING_COLUMNS
    )


def filter_since_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly job's input: readings at or after each station's checkpoint."""
    checkpoints = report_checkpoint(spark, folder)
    return months.filter_since_checkpoint(
        _load_readings(spark, folder), checkpoints
    ).select(*_READING_COLUMNS)


def filter_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed days that fall within the month length stored in the calendar."""
    return months.filter_day_range(
        lookup_month_length(spark, folder), F.col("days_in_month")
    )


# Light


def lux_to_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each reading's lux to irradiance in W/m²."""
    irradiance = measures.lux_to_irradiance(F.col("lux"))
    return _load_readings(spark, folder).select(
        STATION, "ts", "lux", irradiance.alias("irradiance")
    )


def hourly_solar_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of lux per clock hour, or 0 if the hour has no values."""
    return _aggregate_hourly_light(spark, folder).select(*STATION_HOUR, "lux_sum")


def hourly_solar_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean lux per clock hour, or null if the hour has no values."""
    return _aggregate_hourly_light(spark, folder).select(*STATION_HOUR, "lux_mean")


def flag_sunshine_by_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the clock hours that count as sunshine in the daily report."""
    return _aggregate_hourly_light(spark, folder).select(*STATION_HOUR, "sunny_by_sum")


def flag_sunshine_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the clock hours that count as sunshine in the monthly report."""
    return _aggregate_hourly_light(spark, folder).select(*STATION_HOUR, "sunny_by_mean")


def daily_solar(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded solar radiation and sunshine hours per day."""
    return rollups.daily_solar(_aggregate_hourly_light(spark, folder))


def monthly_sunshine_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return sunshine hours per month."""
    report = reports.sun_stats_monthly(_load_readings(spark, folder))
    return report.select(*STATION_MONTH, "sunshine_hours")


# Temperature


def daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily minimum, maximum, mean and exact median temperature, unrounded."""
    return join_daily_solar(spark, folder).select(*STATION_DAY, *_TEMPERATURE_COLUMNS)


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """Round the daily mean and median temperature half to even, as in the daily report."""
    column_names = ("temp_avg", "temp_med")
    rounded_cols = [
        measures.round_half_even(F.col(name), 1).alias(name) for name in column_names
    ]
    return daily_temperature(spark, folder).select(*STATION_DAY, *rounded_cols)


def join_daily_solar(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded daily temperature and solar metrics, combined in a single shuffle."""
    dataset = Dataset(spark, folder)
    return rollups.daily_measures_from_readings(
        dataset.readings(), dense=dataset.dense_stations()
    ).drop("rain_qty")


def classify_tmax(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each day by its maximum temperature: desert, hot, summer, ice or none."""
    label = measures.classify_tmax(F.col("temp_max"))
    return _aggregate_daily(spark, folder).select(
        *STATION_DAY, "temp_max", label.alias("tmax_class")
    )


def classify_tmin(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each day by its minimum temperature: tropical, frost or none."""
    label = measures.classify_tmin(F.col("temp_min"))
    return _aggregate_daily(spark, folder).select(
        *STATION_DAY, "temp_min", label.alias("tmin_class")
    )


def flag_vegetation_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily median temperature with a vegetation day flag."""
    flag = measures.flag_vegetation_day(F.col("temp_med")).alias("vegetation_day")
    return daily_temperature(spark, folder).select(*STATION_DAY, "temp_med", flag)


def monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min, max, rounded mean and exact median for each month with temperature data."""
    statistics = rollups.temperature_statistics(
        _load_readings(spark, folder), STATION_MONTH
    )
    rounded_df = statistics.withColumn(
        "temp_avg", measures.round_half_even(F.col("temp_avg"), 1)
    )
    return rounded_df.select(*STATION_MONTH, *_TEMPERATURE_COLUMNS)


def monthly_climate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly counts for the seven climate day categories."""
    counts = rollups.roll_up_days_to_months(_aggregate_daily(spark, folder))
    return counts.select(*STATION_MONTH, *schemas.CLIMATE_DAY_COUNTS)


# Rain


def daily_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rainfall, computed as the maximum of the daily counter."""
    return _aggregate_daily(spark, folder).select(*STATION_DAY, "rain_qty")


def flag_rainy_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rainfall with a rainy day flag."""
    flag = measures.flag_rainy_day(F.col("rain_qty"))
    return daily_rain(spark, folder).withColumn("rainy_day", flag)


def monthly_rain_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly rainfall, computed as the maximum of the monthly counter."""
    summaries = rollups.summarise(_load_readings(spark, folder), STATION_MONTH)
    return summaries.select(*STATION_MONTH, "rain_total")


def monthly_rainy_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of rainy days per month."""
    return rollups.roll_up_days_to_months(_aggregate_daily(spark, folder)).select(
        *STATION_MONTH, "rainy_days"
    )


def _load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).readings()


def _aggregate_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.summarise(_load_readings(spark, folder), STATION_DAY)


def _aggregate_hourly_light(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.hourly_light(_load_readings(spark, folder))


def _load_calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).calendar().select(*STATION_MONTH)


def _prepare_rain_table_and_updates(
    spark: SparkSession, folder: str
) -> tuple[Table, DataFrame]:
    table = ReportStore(spark, new_temp_path(spark, "reports")).rain_monthly
    table.create(Dataset(spark, folder).rain_monthly())
    return table, reports.rain_stats_monthly(_load_readings(spark, folder))
