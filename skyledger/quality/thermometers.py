"""Detect temperature sensor faults that cause false extremes, and compute cleaned daily stats."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import hours
from skyledger.functions.measures import is_plausible_temperature
from skyledger.operators.medians import mark_upper_half, median_from_marks
from skyledger.operators.series import (
    deduplicate_by_timestamp,
    with_lag_and_lead,
    with_time_slice,
)
from skyledger.schemas import STATION, STATION_DAY
from skyledger.workspace import checkpoint

# A spike is more than the threshold above or below both neighbours, each within the time window.
SPIKE_THRESHOLD_DEGREES = 10.0
SPIKE_WINDOW_HOURS = 6


def temperature_spikes(readings: DataFrame) -> DataFrame:
    """Return single-reading temperature spikes per station, with the previous and next values."""
    neighbours_df = with_lag_and_lead(
        deduplicate_by_timestamp(readings, "temp_c"), "temp_c"
    )
    return neighbours_df.filter(_is_spike()).select(
        STATION,
        "ts",
        "temp_c",
        F.col("previous_temp_c").alias("previous_temp"),
        F.col("next_temp_c").alias("next_temp"),
    )


def stuck_sensor_runs(
    readings: DataFrame, min_hours: int = 12, min_points: int = 4
) -> DataFrame:
    """Return long runs of constant temperature. Only a change in value ends a run.

    Runs are first detected within each time slice. Only those that touch a slice boundary or
    already meet the length thresholds are then merged across slices.
    """
    temp = F.col("temp_c")
    is_long_run = (F.col("run_end") >= F.col("run_start") + hours(min_hours)) & (
        F.col("n_points") >= min_points
    )

    slice_window = Window.partitionBy(STATION, "slice").orderBy("ts")
    flagged_df = with_time_slice(
        deduplicate_by_timestamp(readings, "temp_c")
    ).withColumns(
        {
            "changed": ~temp.eqNullSafe(F.lag(temp).over(slice_window)),
            "ends_slice": F.lead("ts").over(slice_window).isNull(),
        }
    )
    is_first_segment = F.col("piece") == 1
    segments_df = (
        flagged_df.withColumn("piece", F.count_if("changed").over(slice_window))
        .groupBy(STATION, "slice", "piece", temp)
        .agg(
            F.min("ts").alias("run_start"),
            F.max("ts").alias("run_end"),
            F.count("*").alias("n_points"),
            F.max("ends_slice").alias("ends_slice"),
        )
        .filter(is_first_segment | F.col("ends_slice") | is_long_run)
    )

    station_window = Window.partitionBy(STATION).orderBy("run_start")
    continues_run = is_first_segment & temp.eqNullSafe(F.lag(temp).over(station_window))
    return (
        segments_df.withColumn("starts_run", ~continues_run)
        .withColumn("run", F.count_if("starts_run").over(station_window))
        .groupBy(STATION, "run", temp)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_points").alias("n_points"),
        )
        .filter(is_long_run)
        .select(STATION, "run_start", "run_end", "n_points", temp)
    )


def checked_daily_temperature(readings: DataFrame, quarantine_path: str) -> DataFrame:
    """Compute daily temperature statistics, excluding duplicates, out-of-range values and spikes.

    Out-of-range values and spikes are counted per day and written with their ``reason`` to
    ``quarantine_path``, which must not exist yet.
    """
    temp, reason = F.col("temp_c"), F.col("reason")
    series_df = deduplicate_by_timestamp(readings, "temp_c").withColumn(
        "plausible", is_plausible_temperature(temp)
    )
    # Partition out-of-range values separately so they are never neighbours of a plausible reading.
    neighbours_df = with_lag_and_lead(series_df, "temp_c", keys=[STATION, "plausible"])
    rejection_reason = F.when(~F.col("plausible"), "out_of_range").when(
        _is_spike(), "spike"
    )
    # Aggregate valid readings to counts per value, but keep one row per rejected reading.
    counts_df = (
        neighbours_df.withColumn("reason", rejection_reason)
        .groupBy(
            *STATION_DAY,
            F.when(reason.isNull(), temp).alias("temp_c"),
            F.when(reason.isNotNull(), F.struct("ts", temp, reason)).alias("rejected"),
        )
        .agg(F.count_if(reason.isNull()).alias("n"))
    )
    aggregations = {
        "n_kept": F.sum("n"),
        "temp_min": F.min(temp),
        "temp_max": F.max(temp),
        "temp_avg": F.try_divide(F.sum(temp * F.col("n")), F.sum("n")),
        "temp_med": median_from_marks(),
    }
    aggregated_df = checkpoint(
        mark_upper_half(counts_df, STATION_DAY, "temp_c", "n")
        .groupBy(*STATION_DAY, "rejected")
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    )
    aggregated_df.filter(F.isnotnull("rejected")).select(
        STATION, "rejected.*"
    ).write.parquet(quarantine_path)
    return aggregated_df.groupBy(*STATION_DAY).agg(
        F.count_if(F.col("rejected.reason") == "out_of_range").alias("n_out_of_range"),
        F.count_if(F.col("rejected.reason") == "spike").alias("n_spikes"),
        *[F.max(name).alias(name) for name in aggregations],
    )


def _is_spike() -> Column:
    ts, temp = F.col("ts"), F.col("temp_c")
    max_gap = hours(SPIKE_WINDOW_HOURS)
    has_neighbours = (F.col("previous_ts") >= ts - max_gap) & (
        F.col("next_ts") <= ts + max_gap
    )
    degrees_above = temp - F.greatest("previous_temp_c", "next_temp_c")
    degrees_below = F.least("previous_temp_c", "next_temp_c") - temp
    return (
        (degrees_above > SPIKE_THRESHOLD_DEGREES)
        | (degrees_below > SPIKE_THRESHOLD_DEGREES)
    ) & has_neighbours
