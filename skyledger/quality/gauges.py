"""Checks for rain and sunshine figures distorted by late counter resets or the logging rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import month_key
from skyledger.operators import rollups
from skyledger.operators.series import deduplicate_by_timestamp, with_time_slice
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import STATION, STATION_DAY


def rain_counter_carryover(readings: DataFrame) -> DataFrame:
    """Find days whose counter carried over the previous day's rain and compute corrected totals."""
    day_window = Window.partitionBy(*STATION_DAY).orderBy("first_ts")
    boundary_reset_ts = F.when(
        F.col("opening") < F.lag("closing").over(day_window), F.col("first_ts")
    )
    post_reset_slice_max = F.when(
        F.col("first_ts") >= F.col("reset_ts"), F.col("highest")
    )
    daily_counters = (
        _summarise_counter_slices(readings)
        .withColumn("fell_at", F.coalesce(boundary_reset_ts, "first_fall"))
        .withColumn("reset_ts", F.min("fell_at").over(Window.partitionBy(*STATION_DAY)))
        .groupBy(*STATION_DAY, "reset_ts")
        .agg(
            F.min_by("opening", "first_ts").alias("opening"),
            F.max_by("closing", "first_ts").alias("closing"),
            F.max("highest").alias("reported_rain"),
            F.max(F.coalesce(post_reset_slice_max, "highest_after_fall")).alias(
                "corrected_rain"
            ),
        )
    )
    prev_day_window = (
        Window.partitionBy(STATION)
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-1, -1)
    )
    carryover = F.col("carried_value")
    return (
        daily_counters.withColumn(
            "carried_value", F.max("closing").over(prev_day_window)
        )
        .filter(
            (carryover > 0)
            & (F.col("opening") >= carryover)
            & F.col("reset_ts").isNotNull()
        )
        .select(*STATION_DAY, carryover, "reset_ts", "reported_rain", "corrected_rain")
    )


def _summarise_counter_slices(readings: DataFrame) -> DataFrame:
    """Compute the daily counter's first, last and max values and first reset per time slice."""
    counter = F.col("rain_day")
    slice_window = Window.partitionBy(STATION, "slice").orderBy("ts")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_time_slice(deduplicate_by_timestamp(readings, "rain_day"))
        .withColumn(
            "fell_at", F.when(counter < F.lag(counter).over(slice_window), F.col("ts"))
        )
        .withColumn("first_fall", F.min("fell_at").over(running_window))
        .groupBy(*STATION_DAY, "slice")
        .agg(
            F.min("ts").alias("first_ts"),
            F.min_by(counter, "ts").alias("opening"),
            F.max_by(counter, "ts").alias("closing"),
            F.max(counter).alias("highest"),
            F.min("first_fall").alias("first_fall"),
            F.max(F.when(F.isnotnull("first_fall"), counter)).alias(
                "highest_after_fall"
            ),
        )
    )


def rain_counter_reconciliation(
    readings: DataFrame, tolerance_mm: float = 0.5
) -> DataFrame:
    """Reconcile the monthly rain counter with the sum of each month's daily totals."""
    difference = F.col("daily_sum") - F.col("rain_total")
    status = (
        F.when(difference.isNull(), "unknown")
        .when(difference > tolerance_mm, "daily_higher")
        .when(difference < -tolerance_mm, "monthly_higher")
        .otherwise("agree")
    )
    return (
        rollups.summarise(readings, STATION_DAY)
        .groupBy(STATION, month_key(F.col("obs_date")).alias("year_month"))
        .agg(
            F.max("rain_total").alias("rain_total"),
            F.sum("rain_qty").alias("daily_sum"),
        )
        .withColumns({"difference": difference, "status": status})
    )


def sunshine_rule_comparison(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare monthly sunshine hours under the daily and monthly rules, with the logging rate."""
    return (
        rollups.hourly_light(readings.filter(F.col("lux").isNotNull()), rules)
        .groupBy(STATION, month_key(F.col("obs_date")).alias("year_month"))
        .agg(
            F.count("*").alias("measured_hours"),
            F.avg("n_values").alias("values_per_hour"),
            F.sum("sunny_by_sum").alias("hours_by_sum"),
            F.sum("sunny_by_mean").alias("hours_by_mean"),
        )
        .withColumn("overcount", F.col("hours_by_sum") - F.col("hours_by_mean"))
    )
