"""Built-in climate queries that run on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import (
    drought,
    normals,
    rain,
    records,
    resampling,
    seasons,
    soil,
    summaries,
    thinning,
)
from skyledger.sources.dataset import Dataset
from skyledger.workspace import new_temp_path


def hourly_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly rain from the cumulative counter, handling month-end and reboot resets."""
    return rain.hourly_rain(Dataset(spark, folder).readings())


def peak_rain_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Find each year's maximum rainfall over rolling 1-, 6- and 24-hour windows."""
    return rain.peak_rain_intensity(Dataset(spark, folder).readings())


def year_to_date_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare year-to-date rain with the same period of the previous year."""
    return rain.year_to_date_rain(Dataset(spark, folder).daily())


def drought_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 3- and 12-month standardised precipitation index (SPI)."""
    return drought.drought_index(Dataset(spark, folder).rain_monthly())


def soil_water_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily soil water deficit, which indicates when irrigation is needed."""
    dataset = Dataset(spark, folder)
    return soil.soil_water_balance(dataset.daily(), dataset.stations())


def time_weighted_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-weighted daily temperature and solar energy, comparable across logging rates."""
    return resampling.time_weighted_daily(Dataset(spark, folder).readings())


def hourly_temperature_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample temperature to an hourly grid, interpolating across short gaps only."""
    return resampling.hourly_temperature_grid(Dataset(spark, folder).readings())


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's average hourly profile for every calendar month."""
    return resampling.diurnal_profile(Dataset(spark, folder).readings())


def thin_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the temperature series to within half a degree, preserving daily extremes."""
    readings = Dataset(spark, folder).readings()
    return thinning.store_thinned_series(
        readings, new_temp_path(spark, "thinned-series")
    )


def rolling_30_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing 30-day temperature, rain and sunshine for every stored day."""
    return summaries.rolling_stats(Dataset(spark, folder).daily(), days=30)


def degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly heating, cooling and growing degree days."""
    return summaries.degree_days(Dataset(spark, folder).readings())


def yearly_climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly report statistics at yearly granularity."""
    return summaries.yearly_climate_summary(Dataset(spark, folder).readings())


def approx_monthly_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly temperature percentiles with a bounded rank error."""
    return summaries.approx_monthly_quantiles(Dataset(spark, folder).readings())


def monthly_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature, rain and sunshine normals per station and calendar month."""
    return normals.monthly_normals(*Dataset(spark, folder).monthly_statistics())


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored month's departure from normal and its rank within its calendar month."""
    return normals.monthly_anomalies(*Dataset(spark, folder).monthly_statistics())


def warm_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Count unusually warm days and cold nights per year, using per-station percentiles."""
    return normals.warm_day_index(Dataset(spark, folder).daily())


def temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each station's warming per decade, robust to seasonality and outlier months."""
    return normals.temperature_trend(Dataset(spark, folder).temp_monthly())


def station_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find all-time daily records across the stored history and the current readings."""
    dataset = Dataset(spark, folder)
    return records.station_records(dataset.daily(), dataset.readings())


def record_breaking_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days that set a new record high or low for their calendar month."""
    return records.record_breaking_days(Dataset(spark, folder).daily())


def weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Detect heat waves and ice, dry and wet spells."""
    return seasons.weather_spells(Dataset(spark, folder).readings())


def frost_free_season(spark: SparkSession, folder: str) -> DataFrame:
    """Find the last spring frost, the first autumn frost and the number of days between them."""
    return seasons.frost_free_season(Dataset(spark, folder).readings())


def growing_season(spark: SparkSession, folder: str) -> DataFrame:
    """Find the start, end and length of each year's growing season."""
    return seasons.growing_season(Dataset(spark, folder).daily())
