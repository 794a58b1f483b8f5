"""Rolling, monthly and yearly statistics that supplement the five reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import periods
from skyledger.functions.measures import round_half_even
from skyledger.operators import months, rollups
from skyledger.plans.reports import month_summaries_from_days
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import (
    CLIMATE_DAY_COUNTS,
    STATION,
    STATION_DAY,
    STATION_MONTH,
    STATION_YEAR,
)
from skyledger.sources.history import prepare_daily_history
from skyledger.workspace import materialize_as_parquet


def rolling_stats(daily: DataFrame, days: int = 30) -> DataFrame:
    """Aggregate temperature, rain and sunshine over a trailing window of ``days`` calendar days."""
    trailing_window = (
        Window.partitionBy(STATION)
        .orderBy("day_number")
        .rangeBetween(1 - days, Window.currentRow)
    )
    history = prepare_daily_history(daily).withColumn(
        "day_number", F.unix_date("obs_date")
    )
    return history.select(
        *STATION_DAY,
        F.count("*").over(trailing_window).alias("n_days"),
        F.avg("temp_avg").over(trailing_window).alias(f"temp_avg_{days}"),
        F.max("temp_max").over(trailing_window).alias(f"temp_max_{days}"),
        F.sum("rain_qty").over(trailing_window).alias(f"rain_{days}"),
        F.sum("sunshine_hours").over(trailing_window).alias(f"sunshine_{days}"),
    )


def degree_days(
    readings: DataFrame, comfort_base: float = 18.0, growing_base: float = 5.0
) -> DataFrame:
    """Compute monthly heating, cooling and growing degree days, plus year-to-date growing total."""
    temp_mean = F.col("temp_mean")

    def sum_positive(difference: Column) -> Column:
        return F.sum(F.greatest(difference, F.lit(0.0)))

    days = rollups.summarise(readings.filter(F.col("temp_c").isNotNull()), STATION_DAY)
    ytd_window = Window.partitionBy(*STATION_YEAR).orderBy("year_month")
    return (
        months.with_period_columns(days, periods.month_key(F.col("obs_date")))
        .groupBy(*STATION_YEAR, "year_month")
        .agg(
            F.count("*").alias("n_days"),
            sum_positive(comfort_base - temp_mean).alias("heating"),
            sum_positive(temp_mean - comfort_base).alias("cooling"),
            sum_positive(temp_mean - growing_base).alias("growing"),
        )
        .withColumn("growing_to_date", F.sum("growing").over(ytd_window))
        .drop("year")
    )


def yearly_climate_summary(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the monthly report statistics by year.

    The mean and median are computed over the individual readings.
    """
    sum_columns = [*CLIMATE_DAY_COUNTS, "rain_total", "rainy_days", "sunshine_hours"]
    digest = materialize_as_parquet(
        rollups.build_final_digest(readings, rules), "digest"
    )
    year_month = F.col("year_month")
    yearly_totals = (
        months.with_period_columns(
            month_summaries_from_days(rollups.get_day_summaries(digest), rules),
            year_month,
        )
        .groupBy(*STATION_YEAR)
        .agg(*[F.sum(name).alias(name) for name in ("observed_days", *sum_columns)])
    )
    temp_counts = rollups.get_temperature_counts(
        months.with_period_columns(digest, year_month), STATION_YEAR
    )
    temp_stats = rollups.temperature_statistics(
        temp_counts, STATION_YEAR, weight="n_temp"
    )
    return yearly_totals.join(temp_stats, STATION_YEAR, "left").select(
        *STATION_YEAR,
        "observed_days",
        "temp_max",
        "temp_min",
        "temp_med",
        round_half_even(F.col("temp_avg"), 1).alias("temp_avg"),
        *sum_columns,
    )


def approx_monthly_quantiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the monthly 5th, 50th and 95th temperature percentiles with a fixed-size sketch.

    Each result is a value observed that month, with a relative rank error of at most
    ``rank_error``.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "temp_c", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        readings.filter(F.col("temp_c").isNotNull())
        .groupBy(*STATION_MONTH)
        .agg(
            F.count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
