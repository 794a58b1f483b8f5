"""Daily weather records: all-time extremes and record-breaking days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.reshape import HIGHEST, LOWEST, unpivot_ranking_metrics
from skyledger.operators import rollups
from skyledger.schemas import STATION, STATION_DAY
from skyledger.sources.history import prepare_daily_history

ALL_TIME_RECORDS = {
    "highest_temp": ("temp_max", HIGHEST),
    "lowest_temp": ("temp_min", LOWEST),
    "warmest_night": ("temp_min", HIGHEST),
    "coldest_day": ("temp_max", LOWEST),
    "wettest_day": ("rain_qty", HIGHEST),
}
SEASONAL_RECORDS = {"high": ("temp_max", HIGHEST), "low": ("temp_min", LOWEST)}


def station_records(daily: DataFrame, readings: DataFrame) -> DataFrame:
    """Find each station's all-time records, using readings for days missing from ``daily``."""
    columns = [*STATION_DAY, "temp_max", "temp_min", "rain_qty"]
    stored_df = prepare_daily_history(daily).select(*columns)
    new_df = rollups.summarise(readings, STATION_DAY).join(
        stored_df, STATION_DAY, "left_anti"
    )
    rank_window = Window.partitionBy(STATION, "record").orderBy(F.desc("score"))
    return (
        stored_df.unionByName(new_df.select(*columns))
        .select(*STATION_DAY, unpivot_ranking_metrics("record", ALL_TIME_RECORDS))
        .filter(F.col("value").isNotNull())
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") == 1)
        .groupBy(STATION, "record", F.col("value").alias("record_value"))
        .agg(F.min("obs_date").alias("obs_date"), F.count("*").alias("n_dates"))
    )


def record_breaking_days(daily: DataFrame) -> DataFrame:
    """Find stored days that broke their station's previous record for that calendar month."""
    prior_window = (
        Window.partitionBy(STATION, "month", "kind")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_first = (-F.unix_date("obs_date")).alias("age")
    previous_record = F.max(F.struct("score", oldest_first, "value", "obs_date")).over(
        prior_window
    )
    return (
        prepare_daily_history(daily)
        .select(
            *STATION_DAY, "month", unpivot_ranking_metrics("kind", SEASONAL_RECORDS)
        )
        .filter(F.col("value").isNotNull())
        .withColumn("holder", previous_record)
        .filter(F.col("score") > F.col("holder.score"))
        .select(
            *STATION_DAY,
            "kind",
            F.col("value").alias("new_value"),
            F.col("holder.value").alias("old_value"),
            F.col("holder.obs_date").alias("old_date"),
        )
    )
