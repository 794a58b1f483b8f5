"""Entry points that compute network-wide statistics from a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import (
    correlation,
    extremes,
    gridding,
    heat_events,
    regions,
    sketches,
)
from skyledger.operators import spatial
from skyledger.sources.dataset import Dataset
from skyledger.workspace import new_temp_path


def regional_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up temperature statistics, with exact medians, from region-month to network level."""
    dataset = Dataset(spark, folder)
    return regions.regional_rollup(dataset.readings(), dataset.stations())


def regional_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return station-days whose elevation-adjusted temperature is an outlier in their region."""
    dataset = Dataset(spark, folder)
    return regions.regional_outlier_days(dataset.readings(), dataset.stations())


def fill_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Impute gaps in the stored daily means from the region's other stations."""
    dataset = Dataset(spark, folder)
    return regions.fill_missing_days(dataset.daily(), dataset.stations())


def daily_network_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's three hottest, coldest and wettest stations."""
    dataset = Dataset(spark, folder)
    return extremes.daily_network_extremes(dataset.readings(), dataset.stations())


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's five nearest neighbours within 50 km."""
    return spatial.nearest_stations(Dataset(spark, folder).stations())


def gridded_monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate monthly mean temperature onto a quarter-degree grid."""
    dataset = Dataset(spark, folder)
    return gridding.gridded_monthly_temperature(
        dataset.temp_monthly(), dataset.stations()
    )


def station_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate day-to-day temperature changes between stations in the same region."""
    dataset = Dataset(spark, folder)
    return correlation.station_correlation(dataset.daily(), dataset.stations())


def heat_event_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hot days into heat events by proximity in space and time."""
    dataset = Dataset(spark, folder)
    return heat_events.heat_event_clusters(dataset.daily(), dataset.stations())


def merged_light_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daylight percentiles per region and year from stored monthly sketches."""
    dataset = Dataset(spark, folder)
    summary_table = sketches.light_summary_table(
        spark, new_temp_path(spark, "light-summaries")
    )
    summary_table.replace(sketches.light_summaries(dataset.readings()))
    return sketches.merged_light_quantiles(summary_table.read(), dataset.stations())


def approx_network_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct stations and station-hours per month, per year and overall."""
    return sketches.approx_network_coverage(Dataset(spark, folder).readings())
