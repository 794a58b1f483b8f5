"""Weather spells and seasons: runs of consecutive days that meet a condition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.reshape import explode_matching_labels
from skyledger.operators import rollups
from skyledger.operators.series import consecutive_date_group
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import STATION, STATION_DAY, STATION_YEAR
from skyledger.sources.history import prepare_daily_history

# Frost and cold days in or after this month are attributed to autumn.
FIRST_AUTUMN_MONTH = 7


def weather_spells(
    readings: DataFrame, min_days: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of consecutive heat, ice, wet or dry days, with the peak value of each run."""
    temp_max = F.col("temp_max")
    rain = F.col("rain_qty")
    kind = F.col("kind")
    conditions = {
        "heat": temp_max >= rules.hot_day,
        "ice": temp_max < rules.freezing,
        "wet": rain > rules.rainy_day,
        "dry": rain <= rules.rainy_day,
    }
    peak = (
        F.when(kind == "heat", F.max(temp_max))
        .when(kind == "ice", F.min(temp_max))
        .when(kind == "wet", F.max(rain))
    )
    return (
        rollups.summarise(readings, STATION_DAY)
        .withColumn("kind", explode_matching_labels(conditions))
        .withColumn("spell", consecutive_date_group([STATION, "kind"]))
        .groupBy(STATION, "kind", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_days"),
            peak.alias("peak"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("spell")
    )


def frost_free_season(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the last spring frost, first autumn frost and days between, per station and year."""
    date = F.col("obs_date")
    is_frost = F.col("temp_min") < rules.freezing
    is_autumn = F.month(date) >= FIRST_AUTUMN_MONTH
    return (
        rollups.summarise(readings.filter(F.col("temp_c").isNotNull()), STATION_DAY)
        .groupBy(STATION, F.year(date).alias("year"))
        .agg(
            F.count("*").alias("temp_days"),
            F.max(F.when(is_frost & ~is_autumn, date)).alias("last_spring_frost"),
            F.min(F.when(is_frost & is_autumn, date)).alias("first_autumn_frost"),
        )
        .withColumn(
            "frost_free_days", F.datediff("first_autumn_frost", "last_spring_frost") - 1
        )
    )


def growing_season(
    daily: DataFrame, run_days: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each year's growing season, from the first warm run to the first autumn cold run."""
    date = F.col("obs_date")
    is_warm = F.col("temp_med") >= rules.vegetation_day
    year_window = Window.partitionBy(*STATION_YEAR)
    run_window = year_window.orderBy("day_number").rangeBetween(
        Window.currentRow, run_days - 1
    )

    def is_run_start(condition: Column) -> Column:
        return F.count_if(condition).over(run_window) == run_days

    is_season_end = (
        F.col("begins_cold")
        & (date > F.col("season_start"))
        & (F.col("month") >= FIRST_AUTUMN_MONTH)
    )
    return (
        prepare_daily_history(daily)
        .withColumn("day_number", F.unix_date(date))
        .withColumns(
            {
                "begins_warm": is_run_start(is_warm),
                "begins_cold": is_run_start(~is_warm),
            }
        )
        .withColumn(
            "season_start", F.min(F.when(F.col("begins_warm"), date)).over(year_window)
        )
        .groupBy(*STATION_YEAR, "season_start")
        .agg(F.min(F.when(is_season_end, date)).alias("season_end"))
        .withColumn("season_days", F.datediff("season_end", "season_start"))
    )
