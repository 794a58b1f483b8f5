"""Helpers for migrating report tables that were populated by single-station scripts.

These tables have three defects, which ``Rules(legacy=True)`` reproduces:

* a reading at exactly midnight on the 1st of the checkpoint month is dropped;
* rainy days and sunshine hours are counted only up to the length of the *latest* month of a run;
* the daily table's ``day`` is a sequence number, so days after a gap are mislabelled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import periods
from skyledger.operators import months, rollups
from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import DAILY_KEY, STATION, STATION_DAY, STATION_MONTH
from skyledger.workspace import checkpoint


def legacy_day_numbers(readings: DataFrame) -> DataFrame:
    """Return each observed day with the sequence number that a legacy table stores in its place."""
    numbered = months.day_ordinal(readings.select(*DAILY_KEY).distinct())
    return numbered.withColumn("mislabelled", F.col("day") != F.col("day_ordinal"))


def compare_monthly_with_legacy(
    readings: DataFrame, calendar: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the results of the next monthly refresh under the current and legacy rules."""
    recent_readings = (
        months.with_checkpoint_start(readings, months.get_report_checkpoints(calendar))
        .filter(months.is_since_checkpoint())
        .withColumn("in_legacy", months.is_since_checkpoint(inclusive=False))
    )
    partial_summaries = checkpoint(
        rollups.summarise_days(recent_readings, rules, [*STATION_DAY, "in_legacy"])
    )

    def compute_monthly_stats(legacy: bool, prefix: str) -> DataFrame:
        days = (
            partial_summaries.filter("in_legacy")
            if legacy
            else rollups.merge_day_summaries(partial_summaries)
        )
        metric_columns = ("n_readings", "temp_min", "rainy_days", "sunshine_hours")
        return reports.month_summaries_from_days(
            days, replace(rules, legacy=legacy)
        ).select(
            *STATION_MONTH,
            *[F.col(name).alias(prefix + name) for name in metric_columns],
        )

    comparison = (
        compute_monthly_stats(legacy=False, prefix="")
        .join(
            compute_monthly_stats(legacy=True, prefix="legacy_"), STATION_MONTH, "left"
        )
        .fillna(0, ["legacy_n_readings", "legacy_rainy_days", "legacy_sunshine_hours"])
    )
    legacy_month = F.when(F.col("legacy_n_readings") > 0, F.col("year_month"))
    latest_legacy_month = F.max(legacy_month).over(Window.partitionBy(STATION))
    return comparison.withColumn("newest", latest_legacy_month).select(
        *STATION_MONTH,
        periods.days_in_month(F.col("newest")).alias("day_limit"),
        (F.col("n_readings") - F.col("legacy_n_readings")).alias("dropped_readings"),
        "temp_min",
        "legacy_temp_min",
        "rainy_days",
        "legacy_rainy_days",
        "sunshine_hours",
        "legacy_sunshine_hours",
    )
