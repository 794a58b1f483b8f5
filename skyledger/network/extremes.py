"""Daily top-N station rankings across the network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import flag_rainy_day
from skyledger.functions.reshape import HIGHEST, LOWEST, unpivot_ranking_metrics
from skyledger.operators import rollups
from skyledger.schemas import STATION, STATION_DAY

CATEGORIES = {
    "hottest": ("temp_max", HIGHEST),
    "coldest": ("temp_min", LOWEST),
    "wettest": ("rain_qty", HIGHEST),
}


def daily_network_extremes(
    readings: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each date's hottest, coldest and wettest stations, breaking ties by lowest id.

    Spark also applies the row number limit before the shuffle, so a date's task receives only the
    top rows of each partition rather than the whole network.
    """
    rain = F.col("rain_qty")
    rank_window = Window.partitionBy("obs_date", "category").orderBy(
        F.desc("score"), STATION
    )
    return (
        rollups.summarise(readings, STATION_DAY)
        .withColumn("rain_qty", F.when(flag_rainy_day(rain), rain))
        .select(*STATION_DAY, unpivot_ranking_metrics("category", CATEGORIES))
        .filter(F.col("value").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(stations, STATION, "left")
        .select("obs_date", "category", "place", STATION, "station_name", "value")
        .withColumnRenamed("value", "observed")
    )
