"""Rainfall aggregated over periods other than the counters' calendar days and months."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_HOUR, to_micros
from skyledger.operators.series import deduplicate_by_timestamp, with_lag_and_lead
from skyledger.schemas import STATION, STATION_DAY, STATION_YEAR
from skyledger.sources.history import prepare_daily_history


def compute_rain_increments(readings: DataFrame) -> DataFrame:
    """Convert the monthly counter to ``rain`` since the previous reading, regardless of the gap.

    Only a decrease counts as a reset (``was_reset``); the increment is then the new counter value.
    """
    counter = F.col("rain_month")
    previous = F.col("previous_rain_month")
    was_reset = F.coalesce(counter < previous, F.lit(False))
    rain = F.when(was_reset, counter).otherwise(
        F.coalesce(counter - previous, F.lit(0.0))
    )
    series = deduplicate_by_timestamp(readings.filter(counter >= 0), "rain_month")
    return with_lag_and_lead(series, "rain_month").withColumns(
        {"rain": rain, "was_reset": was_reset}
    )


def hourly_rain(readings: DataFrame) -> DataFrame:
    """Aggregate rain and counter resets per station and clock hour."""
    return (
        compute_rain_increments(readings)
        .groupBy(*STATION_DAY, F.hour("ts").alias("hour"))
        .agg(F.sum("rain").alias("rain_mm"), F.count_if("was_reset").alias("n_resets"))
    )


def peak_rain_intensity(
    readings: DataFrame, window_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Find the maximum rolling rainfall and its end time per station, year and window length.

    Each rolling sum is the difference of two running totals, so it takes linear time regardless of
    reading density. Rows are partitioned by station and day, and replicated into the later days
    whose windows can include them.
    """
    # A reading with no rain never increases the rolling sum, so only a year's first one can matter.
    is_first_of_year = ~F.year("previous_ts").eqNullSafe(F.year("ts"))
    lookback_days = math.ceil(max(window_hours) / 24)
    replicated_df = (
        compute_rain_increments(readings)
        .filter((F.col("rain") > 0) | is_first_of_year)
        .withColumn("micros", to_micros(F.col("ts")))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .withColumn("for_date", F.date_add("obs_date", F.col("days_on")))
    )

    def running_total(hours_ago: int) -> Column:
        day_window = Window.partitionBy(STATION, "for_date").orderBy("micros")
        frame = day_window.rangeBetween(
            Window.unboundedPreceding, -hours_ago * MICROS_PER_HOUR
        )
        return F.coalesce(F.sum("rain").over(frame), F.lit(0.0))

    rolling_sums = [
        F.struct(
            F.lit(hours).alias("window_hours"),
            F.round(running_total(0) - running_total(hours), 6).alias("rain_mm"),
        )
        for hours in window_hours
    ]
    return (
        replicated_df.withColumn("windows", F.array(*rolling_sums))
        .filter(F.col("days_on") == 0)
        .select(
            STATION, F.year("ts").alias("year"), "ts", "micros", F.inline("windows")
        )
        .groupBy(*STATION_YEAR, "window_hours")
        .agg(
            F.max("rain_mm").alias("rain_mm"),
            F.max_by("ts", F.struct("rain_mm", -F.col("micros"))).alias("window_end"),
        )
    )


def year_to_date_rain(daily: DataFrame) -> DataFrame:
    """Compute year-to-date rain for every stored day and for the same date in the previous year.

    Each row is replicated into the following year's partition, so one window yields both totals,
    even if the matching date is not stored or does not exist (29 February).
    """
    is_current_year = F.col("years_on") == 0
    rain = F.col("rain_qty")
    ytd_window = Window.partitionBy(STATION, "for_year").orderBy("month", "day")
    return (
        prepare_daily_history(daily)
        .withColumn("years_on", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("for_year", F.col("year") + F.col("years_on"))
        .withColumns(
            {
                "rain_to_date": F.sum(F.when(is_current_year, rain)).over(ytd_window),
                "rain_last_year": F.sum(F.when(~is_current_year, rain)).over(
                    ytd_window
                ),
            }
        )
        .filter(is_current_year)
        .select(*STATION_DAY, "rain_to_date", "rain_last_year")
    )
