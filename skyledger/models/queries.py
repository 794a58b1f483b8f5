"""Query entry points that fit and apply the models on a dataset folder."""

import datetime
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.models import (
    break_points,
    climate_types,
    forecasts,
    homogenization,
    regional_series,
    return_levels,
    seasonal_cycle,
    sensor_faults,
    sunshine,
)
from skyledger.rules import DEFAULT_RULES
from skyledger.schemas import STATION_DAY
from skyledger.sources import files
from skyledger.sources.dataset import Dataset
from skyledger.workspace import checkpoint, new_temp_path

DEFAULT_FORECAST_START = datetime.date(2024, 1, 1)


def frost_forecast(
    spark: SparkSession,
    folder: str,
    start: datetime.date = DEFAULT_FORECAST_START,
    model_path: str | None = None,
) -> DataFrame:
    """Backtest the day-ahead frost probability forecast from ``start`` onwards."""
    return _backtest(
        Dataset(spark, folder), forecasts.fit_frost_model, start, model_path
    ).select(
        *STATION_DAY,
        (F.col("temp_min") < DEFAULT_RULES.freezing).alias("frost"),
        (F.col("temp_min_before") < DEFAULT_RULES.freezing).alias("frost_before"),
        "probability",
    )


def next_day_max_forecast(
    spark: SparkSession,
    folder: str,
    start: datetime.date = DEFAULT_FORECAST_START,
    model_path: str | None = None,
) -> DataFrame:
    """Backtest the day-ahead maximum forecast from ``start`` onwards, with an 80% prediction interval."""
    return _backtest(
        Dataset(spark, folder), forecasts.fit_max_model, start, model_path
    ).select(
        *STATION_DAY,
        "temp_max",
        "temp_max_before",
        "forecast",
        "forecast_low",
        "forecast_high",
    )


def estimate_missing_sunshine(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sunshine hours for stations without a light sensor and for held-out days."""
    return sunshine.estimate_missing_sunshine(Dataset(spark, folder).daily())


def seasonal_temperature_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each station's annual and diurnal temperature cycles."""
    return seasonal_cycle.seasonal_temperature_model(Dataset(spark, folder).readings())


def station_climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into four climate types by their annual temperature profile."""
    return climate_types.station_climate_clusters(Dataset(spark, folder).temp_monthly())


def rain_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10-year and 50-year return levels of daily rainfall."""
    return return_levels.rain_return_levels(Dataset(spark, folder).daily())


def regional_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate regional monthly temperatures that are robust to stations being added or removed."""
    dataset = Dataset(spark, folder)
    return regional_series.regional_temperature_series(
        dataset.temp_monthly(), dataset.stations()
    )


def temperature_break_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect persistent shifts in each station's monthly temperature relative to its region."""
    dataset = Dataset(spark, folder)
    return break_points.temperature_break_points(
        dataset.temp_monthly(), dataset.stations()
    )


def homogenize_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust monthly temperature series for station relocations and sensor changes."""
    dataset = Dataset(spark, folder)
    return homogenization.homogenize_monthly_series(
        dataset.temp_monthly(), dataset.stations()
    )


def sensor_fault_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each station-day for sensor faults that rule-based checks miss."""
    dataset = Dataset(spark, folder)
    return sensor_faults.sensor_fault_scores(dataset.readings(), dataset.stations())


def _backtest(
    dataset: Dataset,
    fit_model: Callable[[DataFrame], PipelineModel],
    start: datetime.date,
    model_path: str | None,
) -> DataFrame:
    """Forecast each day from ``start`` onwards using the model at ``model_path``.

    If no model exists at that path, fit one on the days before ``start`` and save it there.
    """
    features_df = checkpoint(
        forecasts.build_forecast_features(dataset.readings()).dropna(subset="temp_max")
    )
    is_train = F.col("obs_date") < F.lit(start.isoformat()).cast("date")
    model_path = model_path or new_temp_path(dataset.spark, "forecast-model")
    if not files.exists(dataset.spark, model_path):
        fit_model(features_df.filter(is_train)).save(model_path)
    return PipelineModel.load(model_path).transform(features_df.filter(~is_train))
