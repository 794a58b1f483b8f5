"""Climate normals, anomalies and trends computed from each station's stored history.

Stored reports have one row per station and month or day, so group sizes are bounded by the number
of months or days on record.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import STATION, STATION_MONTH, STATION_YEAR
from skyledger.sources.history import prepare_daily_history, without_nan

_SEASON_KEYS = [STATION, "month"]


def monthly_normals(temp: DataFrame, rain: DataFrame, sun: DataFrame) -> DataFrame:
    """Compute temperature, rain and sunshine normals per station and calendar month."""
    measure_cols = {
        "temp": "temp_avg",
        "rain": "rain_total",
        "sunshine": "sunshine_hours",
    }
    return (
        _union_tables(temp, rain, sun)
        .groupBy(*_SEASON_KEYS)
        .agg(
            *[
                F.avg(column).alias(f"{prefix}_normal")
                for prefix, column in measure_cols.items()
            ],
            *[
                F.count(column).alias(f"{prefix}_years")
                for prefix, column in measure_cols.items()
            ],
            F.max("temp_max").alias("record_high"),
            F.min("temp_min").alias("record_low"),
        )
    )


def monthly_anomalies(temp: DataFrame, rain: DataFrame, sun: DataFrame) -> DataFrame:
    """Compute each stored month's departure from normal and rank (e.g. third warmest January)."""
    observed = F.col("observed")
    measures = ["temp_avg", "rain_total", "sunshine_hours"]
    rank_window = Window.partitionBy(*_SEASON_KEYS, "measure").orderBy(observed.desc())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    normal = F.avg(observed).over(full_window)
    return (
        _union_tables(temp, rain, sun)
        .unpivot([*STATION_MONTH, "month"], measures, "measure", "observed")
        .filter(observed.isNotNull())
        .select(
            *STATION_MONTH,
            "measure",
            observed,
            normal.alias("normal"),
            (observed - normal).alias("anomaly"),
            F.count("*").over(full_window).alias("n_years"),
            F.rank().over(rank_window).cast("long").alias("rank_highest"),
        )
    )


def warm_day_index(daily: DataFrame) -> DataFrame:
    """Count warm days (above the 90th percentile) and cold nights (below the 10th) per year.

    Percentiles are computed per station and calendar month.
    """
    season_window = Window.partitionBy(*_SEASON_KEYS)
    # A value is above the k-th smallest if its rank exceeds k, and below it if fewer than k
    # values are less than or equal to it.
    p90_position = F.ceil(F.count("temp_max").over(season_window) * 9 / 10)
    p10_position = F.ceil(F.count("temp_min").over(season_window) / 10)
    temp_max_rank = F.rank().over(season_window.orderBy(F.asc_nulls_last("temp_max")))
    temp_min_cum_count = F.count("temp_min").over(season_window.orderBy("temp_min"))
    flagged_df = prepare_daily_history(daily).withColumns(
        {
            "warm": F.when(F.isnotnull("temp_max"), temp_max_rank > p90_position),
            "cold": F.when(F.isnotnull("temp_min"), temp_min_cum_count < p10_position),
        }
    )
    return flagged_df.groupBy(*STATION_YEAR).agg(
        F.count_if("warm").alias("warm_days"),
        F.count_if("cold").alias("cold_nights"),
        F.avg(F.col("warm").cast("int")).alias("warm_share"),
        F.avg(F.col("cold").cast("int")).alias("cold_share"),
    )


def temperature_trend(temp: DataFrame) -> DataFrame:
    """Estimate warming per decade as the seasonal Sen slope, with the seasonal Kendall statistic.

    The Sen slope is the median slope over all pairs of years for the same calendar month. Rows are
    shuffled once by station, so its pairwise slopes (60,000 for a century) need no further shuffle.
    """
    years = F.col("years")

    def slopes_from_earlier_years(later: Column, index: Column) -> Column:
        return F.transform(
            F.slice(years, 1, index),
            lambda earlier: (later.temp_avg - earlier.temp_avg)
            / (later.year - earlier.year),
        )

    return (
        without_nan(temp)
        .filter(F.col("temp_avg").isNotNull())
        .repartition(STATION)
        .groupBy(*_SEASON_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("year", "temp_avg"))).alias("years"))
        .select(
            STATION,
            F.explode(F.flatten(F.transform(years, slopes_from_earlier_years))).alias(
                "slope"
            ),
        )
        .groupBy(STATION)
        .agg(
            F.count("*").alias("n_pairs"),
            (10 * F.median("slope")).alias("trend_per_decade"),
            F.sum(F.signum("slope").cast("int")).alias("kendall_s"),
        )
    )


def _union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, so that each is aggregated independently of the others."""
    return without_nan(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
    )
