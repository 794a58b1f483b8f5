"""Next-day frost and maximum temperature forecasts from a station's recent observations.

Both are linear models shared by all stations, with uncertainty estimated from the training
residuals. :func:`train_model` saves a model as a Spark ML pipeline, and
:func:`forecast_next_day` loads it for inference without retraining.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import is_plausible_temperature
from skyledger.functions.periods import year_angle
from skyledger.operators.linear import fit_linear, with_sql_outputs
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import STATION, STATION_DAY
from skyledger.workspace import checkpoint

FEATURES = (
    "temp_min_before",
    "temp_max_before",
    "temp_avg_before",
    "evening_before",
    "usual_min",
    "usual_max",
    "usual_avg",
    "season_cos",
    "season_sin",
)
_EVENING_FROM_HOUR = 18
_BASELINE_DAYS = 30
_MIN_SPREAD = 0.1


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Build features for the date after each observed day, using data up to the previous evening.

    ``temp_min`` and ``temp_max`` are the labels observed on that date. They are null if the date
    has no plausible temperature, which includes the day after each station's latest observation.
    """
    temp = F.col("temp_c")
    evening_mean = F.avg(F.when(F.col("hour") >= _EVENING_FROM_HOUR, temp))
    daily_df = (
        readings.filter(is_plausible_temperature(temp))
        .groupBy(*STATION_DAY)
        .agg(
            F.min(temp).alias("temp_min_before"),
            F.max(temp).alias("temp_max_before"),
            F.avg(temp).alias("temp_avg_before"),
            F.coalesce(evening_mean, F.avg(temp)).alias("evening_before"),
        )
        .withColumn("obs_date", F.date_add("obs_date", 1))
        .withColumn("day_number", F.unix_date("obs_date"))
    )
    window = Window.partitionBy(STATION).orderBy("day_number")
    baseline_window = window.rangeBetween(1 - _BASELINE_DAYS, 0)
    next_day_window = window.rangeBetween(1, 1)
    season_angle = year_angle(F.col("obs_date"))
    return daily_df.select(
        "*",
        *[
            F.avg(f"temp_{kind}_before").over(baseline_window).alias(f"usual_{kind}")
            for kind in ("min", "max", "avg")
        ],
        F.cos(season_angle).alias("season_cos"),
        F.sin(season_angle).alias("season_sin"),
        F.min("temp_min_before").over(next_day_window).alias("temp_min"),
        F.max("temp_max_before").over(next_day_window).alias("temp_max"),
    ).drop("day_number")


def fit_frost_model(inputs: DataFrame, rules: Rules = DEFAULT_RULES) -> PipelineModel:
    """Fit a model that outputs the ``probability`` of a frost day.

    It predicts the minimum temperature and assumes logistic residuals, with the scale estimated
    from the training data.
    """
    train_df = inputs.filter(F.isnotnull("temp_min"))
    model = fit_linear(train_df, FEATURES, "temp_min", untrained="temp_min_before")
    mae = model.transform(train_df).agg(F.avg(F.abs(_residual("temp_min")))).first()[0]
    scale = max((mae or 0.0) / (2 * math.log(2)), _MIN_SPREAD)
    margin = f"(prediction - double({rules.freezing!r})) / double({scale!r})"
    return with_sql_outputs(model, probability=f"1 / (1 + exp({margin}))")


def fit_max_model(inputs: DataFrame, coverage: float = 0.8) -> PipelineModel:
    """Fit a model that outputs a ``forecast`` of the maximum temperature and a prediction interval.

    The interval, ``forecast_low`` to ``forecast_high``, covers the ``coverage`` fraction of the
    training days.
    """
    train_df = inputs.filter(F.isnotnull("temp_max"))
    model = fit_linear(train_df, FEATURES, "temp_max", untrained="temp_max_before")
    quantiles = {
        "forecast": 0.5,
        "forecast_low": (1 - coverage) / 2,
        "forecast_high": (1 + coverage) / 2,
    }
    # Round residuals to 0.01 degrees to keep their cardinality low enough for exact percentiles.
    percentiles = F.percentile(
        F.rint(_residual("temp_max") * 100) / 100, list(quantiles.values())
    )
    offsets = model.transform(train_df).agg(percentiles).first()[0] or [0.0] * len(
        quantiles
    )
    outputs = {
        name: f"prediction + double({offset!r})"
        for name, offset in zip(quantiles, offsets)
    }
    return with_sql_outputs(model, **outputs)


MODELS = {"frost": fit_frost_model, "maximum": fit_max_model}


def train_model(kind: str, readings: DataFrame, model_path: str) -> None:
    """Fit one of the ``MODELS`` to all of ``readings``, and save it to a new folder."""
    MODELS[kind](checkpoint(build_forecast_features(readings))).save(model_path)


def forecast_next_day(readings: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to forecast the day after each station's latest observation.

    Only a station's last 30 days are used, so ``readings`` can be filtered to recent months.
    """
    features_df = build_forecast_features(readings)
    is_latest = F.col("obs_date") == F.max("obs_date").over(Window.partitionBy(STATION))
    latest_df = features_df.withColumn("newest", is_latest).filter("newest")
    columns_to_drop = {*latest_df.columns, "features", "prediction"} - set(STATION_DAY)
    return PipelineModel.load(model_path).transform(latest_df).drop(*columns_to_drop)


def _residual(label: str) -> Column:
    return F.col(label) - F.col("prediction")
