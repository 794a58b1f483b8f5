"""Completeness, timeliness and duplicate checks for the readings feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import clock, periods
from skyledger.functions.measures import is_plausible_temperature
from skyledger.operators.joins import join_lookup
from skyledger.operators.medians import describe_values
from skyledger.operators.series import with_preceding_aggregate, with_lag_and_lead
from skyledger.schemas import MEASURES, STATION, STATION_DAY, STATION_MONTH
from skyledger.sources.readings import parse_readings
from skyledger.workspace import ScratchTables


def reading_quality_report(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Count unparseable and duplicate timestamps and missing and implausible values per station."""
    has_negative = F.least("rain_day", "rain_month", "lux") < 0
    count_exprs = {
        "n_rows": F.count("*"),
        **{
            f"missing_{name.removesuffix('_c')}": F.count_if(F.isnull(name))
            for name in MEASURES
        },
        "implausible_rows": F.count_if(
            ~is_plausible_temperature(F.col("temp_c")) | has_negative
        ),
    }
    per_timestamp = (
        parse_readings(raw)
        .groupBy(STATION, "ts")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    has_valid_ts = F.col("ts").isNotNull()
    n_rows = F.col("n_rows")
    per_station = per_timestamp.groupBy(STATION).agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(has_valid_ts, 0).otherwise(n_rows)).alias("unreadable_times"),
        F.sum(F.when(has_valid_ts, n_rows - 1).otherwise(0)).alias("repeated_times"),
        *[F.sum(name).alias(name) for name in count_exprs if name != "n_rows"],
    )
    registered_stations = stations.select(STATION, F.lit(True).alias("registered"))
    return per_station.join(registered_stations, STATION, "left").fillna(
        {"registered": False}
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest received row per station and timestamp, breaking ties by highest values."""
    latest_record = F.max(F.struct("received_at", *MEASURES)).alias("winner")
    latest_columns = [f"winner.{name}" for name in (*MEASURES, "received_at")]
    return (
        readings.groupBy(STATION, "ts")
        .agg(latest_record, F.count("*").alias("n_copies"))
        .select(STATION, "ts", *latest_columns, "n_copies")
    )


def month_completeness(readings: DataFrame) -> DataFrame:
    """Count observed days and hours per month in each station's range, including empty months."""
    daily_counts = readings.groupBy(*STATION_DAY).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"),
        F.count("temp_c").alias("n_temp"),
    )
    count_exprs = {
        "observed_days": F.count("*"),
        "observed_hours": F.sum("hours"),
        "temp_days": F.count_if(F.col("n_temp") > 0),
    }
    observed_months = daily_counts.groupBy(
        STATION, periods.month_key(F.col("obs_date")).alias("observed")
    ).agg(*[expr.alias(name) for name, expr in count_exprs.items()])

    # Fill gaps by generating the empty months between each observed month and the next.
    month_number = periods.month_number(F.col("observed"))
    next_month_number = F.lead(month_number).over(
        Window.partitionBy(STATION).orderBy("observed")
    )
    year_month = periods.month_key_from_number(F.col("number"))
    all_months = (
        observed_months.withColumn(
            "until", F.coalesce(next_month_number - 1, month_number)
        )
        .withColumn("number", F.explode(F.sequence(month_number, "until")))
        .select(
            STATION,
            year_month.alias("year_month"),
            periods.days_in_month(year_month).alias("days_in_month"),
            *[
                F.when(F.col("number") == month_number, F.col(name))
                .otherwise(0)
                .alias(name)
                for name in count_exprs
            ],
        )
    )
    coverage = F.col("observed_hours") / (24 * F.col("days_in_month"))
    return all_months.withColumn("hour_coverage", coverage)


def reading_gaps(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps between a station's readings that exceed ``factor`` times its median interval."""
    with_adjacent = with_lag_and_lead(readings.select(STATION, "ts").distinct())
    interval_micros = clock.micros_between(F.col("ts"), F.col("next_ts"))
    scratch = ScratchTables("gaps")
    intervals = scratch.write(
        with_adjacent.select(STATION, "ts", interval_micros.alias("micros"))
    )
    medians = describe_values(intervals, [STATION], "micros").select(
        STATION, "middle_sum", "median"
    )
    return scratch.supersede(
        join_lookup(intervals, medians, [STATION], spread_by="ts")
        .filter(2 * F.col("micros") > factor * F.col("middle_sum"))
        .select(
            STATION,
            F.col("ts").alias("gap_start"),
            clock.from_micros(clock.to_micros(F.col("ts")) + F.col("micros")).alias(
                "gap_end"
            ),
            (F.col("micros") / clock.MICROS_PER_SECOND).alias("gap_seconds"),
            (F.col("median") / clock.MICROS_PER_SECOND).alias("usual_seconds"),
        )
    )


def late_arrival_report(readings: DataFrame) -> DataFrame:
    """Count late-arriving and out-of-order readings per station-month."""
    event_time = F.col("ts")
    received_at = F.col("received_at")
    arrivals = readings.select(STATION, received_at, event_time)
    is_out_of_order = F.isnotnull(STATION) & (F.col("before") > event_time)
    return (
        with_preceding_aggregate(arrivals, [STATION], "received_at", F.max, "ts")
        .withColumn("year_month", periods.month_key(event_time))
        .withColumn("delay", clock.micros_between(event_time, received_at))
        .groupBy(*STATION_MONTH)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("delay") > clock.MICROS_PER_HOUR).alias("over_1_hour"),
            F.count_if(F.col("delay") > 24 * clock.MICROS_PER_HOUR).alias(
                "over_24_hours"
            ),
            F.count_if(periods.month_key(received_at) > F.col("year_month")).alias(
                "after_month_end"
            ),
            F.count_if(is_out_of_order).alias("out_of_order"),
            (F.max("delay") / clock.MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )
