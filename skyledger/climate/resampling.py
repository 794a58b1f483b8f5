"""Resampling and time-weighted aggregations that are independent of the logging rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import clock
from skyledger.functions.measures import flag_sunshine_by_mean, lux_to_irradiance
from skyledger.operators import rollups
from skyledger.operators.series import (
    deduplicate_by_timestamp,
    with_lag_and_lead,
    with_time_slice,
)
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import STATION, STATION_DAY, STATION_HOUR


def time_weighted_daily(
    readings: DataFrame, max_hold_hours: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute time-weighted daily mean temperature and solar energy.

    Each value is carried forward until the measure's next non-null value, for at most
    ``max_hold_hours`` and never past midnight.
    """
    time_of_day = F.col("now")
    measures = ("temp_c", "lux")

    def hold_hours(start: Column, next_start: Column) -> Column:
        limits = start + max_hold_hours * clock.MICROS_PER_HOUR, F.lit(
            clock.MICROS_PER_DAY
        )
        return (F.least(next_start, *limits) - start) / clock.MICROS_PER_HOUR

    def aggregate_slice(measure: str) -> Column:
        """Aggregate a time slice, deferring its last value, whose end depends on later slices."""
        value = F.col(measure)
        next_start = F.col(f"next_{measure}")
        start = F.when(value.isNotNull(), time_of_day)
        duration = F.when(next_start.isNotNull(), hold_hours(start, next_start))
        return F.struct(
            F.zeroifnull(F.sum(duration)).alias("hours"),
            F.zeroifnull(F.sum(value * duration)).alias("integral"),
            F.min(start).alias("first_start"),
            F.max(start).alias("last_start"),
            F.max_by(value, start).alias("last_value"),
        ).alias(measure)

    def aggregate_day(measure: str) -> tuple[Column, Column]:
        slice_agg = F.col(measure)
        last_duration = hold_hours(slice_agg.last_start, F.col(f"next_{measure}"))
        integral = slice_agg.integral + slice_agg.last_value * last_duration
        return F.zeroifnull(F.sum(slice_agg.hours + last_duration)), F.sum(integral)

    row_starts = {
        measure: F.when(F.isnotnull(measure), time_of_day) for measure in measures
    }
    slice_starts = {measure: F.col(measure).first_start for measure in measures}
    (temp_hours, degree_hours), (light_hours, lux_hours) = map(aggregate_day, measures)
    return (
        with_time_slice(deduplicate_by_timestamp(readings, *measures))
        .withColumn("now", clock.micros_of_day(F.col("ts")))
        .withColumns(_next_starts(row_starts, [STATION, "slice"], order="now"))
        .groupBy(*STATION_DAY, "slice")
        .agg(*map(aggregate_slice, measures))
        .withColumns(_next_starts(slice_starts, STATION_DAY, order="slice"))
        .groupBy(*STATION_DAY)
        .agg(
            temp_hours.alias("temp_hours"),
            light_hours.alias("light_hours"),
            F.try_divide(degree_hours, temp_hours).alias("temp_avg"),
            lux_to_irradiance(lux_hours, rules).alias("energy_wh_m2"),
        )
    )


def _next_starts(
    starts: dict[str, Column], keys: list[str], order: str
) -> dict[str, Column]:
    """Return each measure's earliest start in later rows, sorting descending for linear time."""
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(order))
    later_rows = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        f"next_{measure}": F.min(start).over(later_rows)
        for measure, start in starts.items()
    }


def hourly_temperature_grid(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample temperature hourly, interpolating linearly across gaps up to ``max_gap_hours``."""
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour_micros")
    temp = F.col("temp_c")
    intervals = with_lag_and_lead(
        deduplicate_by_timestamp(readings, "temp_c"), "temp_c"
    ).withColumns(
        {
            "start": clock.to_micros(F.col("ts")),
            "end": clock.to_micros(F.col("next_ts")),
        }
    )

    # Each reading generates the grid hours in the half-open interval [ts, next_ts).
    first = start + F.pmod(-start, F.lit(clock.MICROS_PER_HOUR))
    last = F.when(
        end - start <= max_gap_hours * clock.MICROS_PER_HOUR, end - 1
    ).otherwise(start)
    interpolated_temp = temp + (F.col("next_temp_c") - temp) * (hour - start) / (
        end - start
    )
    return (
        intervals.filter(first <= last)
        .withColumn(
            "hour_micros",
            F.explode(F.sequence(first, last, F.lit(clock.MICROS_PER_HOUR))),
        )
        .select(
            STATION,
            clock.from_micros(hour).alias("hour_ts"),
            F.when(hour > start, interpolated_temp).otherwise(temp).alias("temp_c"),
            (hour > start).alias("interpolated"),
        )
    )


def diurnal_profile(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Average conditions per station, calendar month and hour, weighting each date equally."""
    lux_mean = F.col("lux_mean")
    sunshine_flag = F.when(lux_mean.isNotNull(), flag_sunshine_by_mean(lux_mean, rules))
    return (
        rollups.summarise(readings, STATION_HOUR)
        .groupBy(STATION, F.month("obs_date").alias("month"), "hour")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("temp_mean").alias("temp_avg"),
            F.stddev_samp("temp_mean").alias("temp_stddev"),
            F.avg(sunshine_flag).alias("sunshine_share"),
        )
    )
