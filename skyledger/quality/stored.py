"""Checks that the stored reports are internally consistent and match the readings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.periods import days_in_month
from skyledger.functions.reshape import explode_matching_labels
from skyledger.plans.reports import month_summaries
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import CLIMATE_DAY_COUNTS, STATION_MONTH
from skyledger.sources.history import without_nan


def stored_report_audit(
    calendar: DataFrame,
    temp: DataFrame,
    rain: DataFrame,
    sun: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Return a row per station-month and problem: missing row, wrong month length or invalid value.

    Each table is mapped to station-month flags and unioned, so one aggregation replaces four joins.
    """
    month_length = days_in_month(F.col("year_month"))
    present = F.lit(True)
    min_above_max = F.col("temp_min") > F.col("temp_max")

    def select_flags(table: DataFrame, **conditions: Column) -> DataFrame:
        return (
            without_nan(table)
            .withColumns(conditions)
            .select(*STATION_MONTH, *conditions)
        )

    def has_invalid_count(columns: list[str], max_count: Column) -> Column:
        return reduce(
            or_,
            [F.isnull(name) | ~F.col(name).between(0, max_count) for name in columns],
        )

    flag_tables = [
        select_flags(
            calendar,
            listed=present,
            wrong_length=~F.col("days_in_month").eqNullSafe(month_length),
        ),
        select_flags(
            temp,
            has_temp=present,
            bad_count=has_invalid_count(CLIMATE_DAY_COUNTS, month_length),
            min_above_max=min_above_max,
        ),
        select_flags(
            rain,
            has_rain=present,
            bad_count=has_invalid_count(["rainy_days"], month_length),
            negative_rain=F.col("rain_total") < 0,
        ),
        select_flags(
            sun,
            has_sun=present,
            bad_count=has_invalid_count(["sunshine_hours"], 24 * month_length),
        ),
        select_flags(
            daily, min_above_max=min_above_max, negative_rain=F.col("rain_qty") < 0
        ),
    ]
    all_flags = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flag_tables
    )
    monthly_flags = all_flags.groupBy(*STATION_MONTH).agg(
        *[
            (F.count_if(name) > 0).alias(name)
            for name in all_flags.drop(*STATION_MONTH).columns
        ]
    )

    in_calendar = F.col("listed")
    has_row = {report: F.col(f"has_{report}") for report in ("temp", "rain", "sun")}
    problems = {
        **{
            f"no_{report}_row": in_calendar & ~exists
            for report, exists in has_row.items()
        },
        "not_in_calendar": ~in_calendar & reduce(or_, has_row.values()),
        **{
            name: F.col(name)
            for name in ("wrong_length", "bad_count", "min_above_max", "negative_rain")
        },
    }
    return monthly_flags.select(
        *STATION_MONTH, explode_matching_labels(problems).alias("problem")
    )


def stored_monthly_drift(
    readings: DataFrame,
    temp: DataFrame,
    rain: DataFrame,
    sun: DataFrame,
    tolerance: float = 1e-6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find stored monthly values that differ from those recomputed from the current readings."""

    def unpivot_measures(
        table: DataFrame, columns: list[str], value_column: str
    ) -> DataFrame:
        as_doubles = [F.col(name).cast("double").alias(name) for name in columns]
        return without_nan(table).unpivot(
            STATION_MONTH, as_doubles, "measure", value_column
        )

    table_measures = [
        (temp, ["temp_max", "temp_min"]),
        (rain, ["rain_total", "rainy_days"]),
        (sun, ["sunshine_hours"]),
    ]
    stored = reduce(
        DataFrame.unionByName,
        [
            unpivot_measures(table, columns, "stored_value")
            for table, columns in table_measures
        ],
    )
    all_measures = [name for _, columns in table_measures for name in columns]
    recomputed = unpivot_measures(
        month_summaries(readings, rules), all_measures, "fresh_value"
    )

    old = F.col("stored_value")
    new = F.col("fresh_value")
    return stored.join(recomputed, [*STATION_MONTH, "measure"]).filter(
        (old.isNull() != new.isNull()) | (F.abs(old - new) > tolerance)
    )
