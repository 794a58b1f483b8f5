"""Regional rollups, outlier detection and gap filling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import rollups
from skyledger.operators.joins import join_lookup
from skyledger.operators.medians import describe_values
from skyledger.schemas import REGION, STATION, STATION_DAY
from skyledger.sources.history import prepare_daily_history
from skyledger.workspace import checkpoint

# Standard atmosphere lapse rate, in degrees Celsius per metre of elevation.
LAPSE_RATE = 0.0065
REGION_DAY = [REGION, "obs_date"]
_GRAINS = {
    "region_month": (REGION, "year", "month"),
    "region_year": (REGION, "year"),
    "region": (REGION,),
    "network": (),
}


def get_region_members(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``region_id`` for stations that belong to a region."""
    return stations.filter(F.col(REGION).isNotNull()).select(STATION, REGION)


def assign_region_blocks(stations: DataFrame, block_size: int) -> DataFrame:
    """Hash :func:`get_region_members` into ``n_blocks`` per region, of about ``block_size`` each."""
    members_df = get_region_members(stations)
    block_counts_df = members_df.groupBy(REGION).agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64(STATION), F.col("n_blocks"))
    return join_lookup(
        members_df, block_counts_df, [REGION], spread_by=STATION
    ).withColumn("block", block)


def regional_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute temperature statistics by region and month, with subtotals up to the whole network.

    Stations without a region are grouped under a null id. Readings are pre-aggregated into value
    counts, so the join and all four grains operate on counts rather than raw rows.
    """
    period_cols = ["year", "month"]
    counts_df = (
        readings.filter(F.isnotnull("temp_c"))
        .groupBy(STATION, *period_cols, "temp_c")
        .count()
    )
    enriched_df = checkpoint(
        join_lookup(
            counts_df,
            get_region_members(stations),
            [STATION],
            spread_by="temp_c",
            how="left",
        )
    )
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                F.when(F.lit(name in grain_cols), F.col(name)).alias(name)
                for name in (REGION, *period_cols)
            ],
        )
        for grain, grain_cols in _GRAINS.items()
    ]
    group_key = F.explode(F.array(*grouping_sets)).alias("group")

    histogram_df = enriched_df.groupBy(REGION, *period_cols, "temp_c").agg(
        F.sum("count").alias("count")
    )
    stats_df = rollups.temperature_statistics(
        histogram_df.select("*", group_key), ["group"], "count"
    )
    station_counts_df = (
        enriched_df.select(STATION, REGION, *period_cols)
        .distinct()
        .select(STATION, group_key)
        .groupBy("group")
        .agg(F.count_distinct(STATION).alias("n_stations"))
    )
    return station_counts_df.join(stats_df, "group").select(
        "group.*", "n_stations", *stats_df.drop("group").columns
    )


def regional_outlier_days(
    readings: DataFrame,
    stations: DataFrame,
    threshold: float = 4.0,
    min_stations: int = 3,
) -> DataFrame:
    """Return station-days whose sea-level mean is over ``threshold`` from the regional median."""
    metadata_df = stations.select(STATION, REGION, "elevation_m")
    sea_level_temp = F.col("temp_mean") + LAPSE_RATE * F.col("elevation_m")
    daily_df = checkpoint(
        rollups.summarise(readings.filter(F.isnotnull("temp_c")), STATION_DAY)
        .join(metadata_df.dropna(), STATION)
        .select(*STATION_DAY, REGION, sea_level_temp.alias("sea_level_temp"))
    )
    region_stats_df = describe_values(daily_df, REGION_DAY, "sea_level_temp")
    deviation = F.col("sea_level_temp") - F.col("median")
    return (
        daily_df.join(
            region_stats_df.filter(F.col("n_values") >= min_stations), REGION_DAY
        )
        .filter(F.round(F.abs(deviation), 6) > threshold)
        .select(
            *STATION_DAY,
            REGION,
            F.col("n_values").alias("n_stations"),
            "sea_level_temp",
            F.col("median").alias("region_median"),
            deviation.alias("deviation"),
        )
    )


def fill_missing_days(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Impute gaps in the stored daily means as the peer mean plus the station's offset.

    The leave-one-out peer mean is derived from the regional total minus the station's own value,
    which avoids a station self-join.
    """
    temp = F.col("temp_avg")
    date = F.col("obs_date")
    n_peers = F.col("n_peers")
    observed_df = (
        prepare_daily_history(daily)
        .filter(temp.isNotNull())
        .join(get_region_members(stations), STATION)
        .select(*STATION_DAY, REGION, temp)
    )
    totals_df = observed_df.groupBy(*REGION_DAY).agg(
        F.sum(temp).alias("total"), F.count("*").alias("n_peers")
    )
    offsets_df = (
        observed_df.join(totals_df.filter(n_peers > 1), REGION_DAY)
        .groupBy(STATION)
        .agg(F.avg(temp - (F.col("total") - temp) / (n_peers - 1)).alias("offset"))
    )
    missing_dates = F.sequence(F.date_add(date, 1), F.date_sub("next_date", 1))
    gaps_df = (
        observed_df.withColumn(
            "next_date", F.lead(date).over(Window.partitionBy(STATION).orderBy(date))
        )
        .filter(F.datediff("next_date", date) > 1)
        .select(STATION, REGION, F.explode(missing_dates).alias("obs_date"))
    )
    estimate = F.col("total") / n_peers + F.col("offset")
    return (
        gaps_df.join(offsets_df, STATION)
        .join(totals_df, REGION_DAY)
        .select(*STATION_DAY, estimate.alias("temp_estimate"), n_peers)
    )
