"""Report transformations over typed readings. Nothing here reads or writes a report table.

Nulls are ignored, while duplicate and implausible values are included. For groups with no values,
counts are 0 and other statistics are null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import periods
from skyledger.functions.measures import round_half_even
from skyledger.operators import months, rollups
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import STATION_DAY, STATION_MONTH
from skyledger.workspace import materialize_as_parquet

MONTHLY_STAT_COLUMNS = list(
    dict.fromkeys(
        schemas.TEMP_MONTHLY.names
        + schemas.RAIN_MONTHLY.names
        + schemas.SUN_MONTHLY.names
    )
)


def daily_stats(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] | None = None,
) -> DataFrame:
    """Compute temperature, rain, radiation and sunshine for each station-day with a reading.

    The readings are scanned once. Passing the source's ``dense_stations`` as ``dense`` avoids a
    shuffle of the readings and does not affect the result.
    """
    return _format_daily_report(
        rollups.daily_measures_from_readings(readings, rules, dense), rules
    )


def daily_stats_from_partials(
    partials: DataFrame,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Compute :func:`daily_stats` from the partial aggregates of ``preaggregate_readings``."""
    return _format_daily_report(
        rollups.daily_measures_from_partials(partials, rules, dense, n_rows), rules
    )


def _format_daily_report(daily_measures: DataFrame, rules: Rules) -> DataFrame:
    date = F.col("obs_date")
    days = months.with_period_columns(daily_measures, periods.month_key(date))
    report = days.withColumns(
        {
            "day": F.dayofmonth(date),
            "temp_avg": round_half_even(F.col("temp_avg"), 1),
            "temp_med": round_half_even(F.col("temp_med"), 1),
            "solar_radiation": round_half_even(F.col("solar_radiation")),
        }
    )
    if rules.legacy:
        report = months.day_ordinal(report).withColumn("day", F.col("day_ordinal"))
    return report.select(*schemas.DAILY.names)


def report_dates(rows: DataFrame) -> DataFrame:
    """Build the calendar of distinct station-months in ``rows``, with their length in days."""
    month_length = periods.days_in_month(F.col("year_month"))
    station_months = months.distinct_station_months(rows).withColumn(
        "days_in_month", month_length
    )
    return _format_monthly_report(station_months, schemas.CALENDAR.names)


def temp_stats_monthly(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute monthly temperature extremes, exact median, mean and climate day counts."""
    unused_measures = {
        name: F.lit(None).cast("double")
        for name in schemas.MEASURES
        if name != "temp_c"
    }
    digest = rollups.build_monthly_digest(readings.withColumns(unused_measures), rules)
    summaries = rollups.summarise_months(
        digest.drop(*rollups.PACKED_LIGHT_AGGREGATES), rules
    )
    return _format_monthly_report(
        _with_mean(materialize_as_parquet(summaries, "months")),
        schemas.TEMP_MONTHLY.names,
    )


def rain_stats_monthly(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each month's rain total (the monthly counter's maximum) and rainy day count."""
    summaries = rollups.roll_up_days_to_months(
        rollups.summarise(readings, STATION_DAY, rules), rules
    )
    return _format_monthly_report(summaries, schemas.RAIN_MONTHLY.names)


def sun_stats_monthly(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each month's sunshine hours using the hourly mean rule."""
    return _format_monthly_report(
        month_summaries(readings, rules), schemas.SUN_MONTHLY.names
    )


def month_summaries(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute all monthly statistics except the median in a single pass over the readings."""
    return month_summaries_from_days(rollups.summarise_days(readings, rules), rules)


def month_summaries_from_days(
    days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`month_summaries` from the daily aggregates of ``summarise_days``."""
    return rollups.roll_up_days_to_months(rollups.with_sunshine(days, rules), rules)


def monthly_statistics(summaries: DataFrame) -> DataFrame:
    """Build all three monthly reports from the ``summarise_months`` rows with observed days."""
    return _format_monthly_report(
        _with_mean(summaries.filter("observed_days > 0")), MONTHLY_STAT_COLUMNS
    )


def monthly_data(readings: DataFrame) -> DataFrame:
    """Compute data coverage per station-month: reading, value and day counts and time range."""
    day_bitmask = F.bit_or(F.expr("shiftleft(1L, day)"))
    coverage = readings.groupBy(*STATION_MONTH).agg(
        F.count("*").alias("n_readings"),
        F.bit_count(day_bitmask).cast("long").alias("observed_days"),
        *[F.count(measure).alias(f"n_{measure}") for measure in schemas.MEASURES],
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("received_at").alias("last_received_at"),
    )
    return _format_monthly_report(coverage, schemas.MONTHLY_DATA.names)


def _with_mean(summaries: DataFrame) -> DataFrame:
    """Add the rounded mean; the median stays unrounded."""
    return summaries.withColumn("temp_avg", round_half_even(F.col("temp_mean"), 1))


def _format_monthly_report(rows: DataFrame, columns: list[str]) -> DataFrame:
    return months.with_period_columns(rows, F.col("year_month")).select(*columns)
