"""Impute sunshine hours for stations without a light sensor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import flag_rainy_day
from skyledger.functions.periods import year_angle
from skyledger.operators.linear import fit_linear
from skyledger.schemas import STATION, STATION_DAY
from skyledger.sources.history import prepare_daily_history
from skyledger.workspace import checkpoint

# Cap on the daily temperature range in degrees; a larger range does not imply more sunshine.
_MAX_TEMP_RANGE = 20.0


def estimate_missing_sunshine(
    daily: DataFrame, last_training_day: int = 24
) -> DataFrame:
    """Estimate sunshine hours from the daily temperature range, rainfall and season.

    Clear skies widen the temperature range, and the season determines the corresponding hours.
    The model is trained on stations that have ever recorded sunshine. Rows from other stations get
    the role ``fill``. Each month's days after ``last_training_day`` are held out with the role
    ``test``, so the accuracy of every run can be evaluated.
    """
    sunshine = F.col("sunshine_hours")
    has_light_sensor = F.col("lit")
    features = _features()
    features_df = checkpoint(
        prepare_daily_history(daily)
        .withColumn(
            "lit", F.count_if(sunshine > 0).over(Window.partitionBy(STATION)) > 0
        )
        .dropna(subset=["temp_min", "temp_max", "rain_qty"])
        .filter(~has_light_sensor | sunshine.isNotNull())
        .select(
            *STATION_DAY,
            "day",
            "temp_min",
            "temp_max",
            "rain_qty",
            sunshine,
            has_light_sensor,
        )
    ).withColumns({**features, "hours": _within(sunshine, 24.0)})

    is_training = has_light_sensor & (F.col("day") <= last_training_day)
    model = fit_linear(
        features_df.filter(is_training), list(features), "hours", untrained="double(0)"
    )
    return model.transform(features_df.filter(~is_training)).select(
        *STATION_DAY,
        F.when(has_light_sensor, "test").otherwise("fill").alias("role"),
        F.when(has_light_sensor, sunshine).alias("observed"),
        _within(F.col("prediction"), 24.0).alias("estimate"),
    )


def _features() -> dict[str, Column]:
    temp_range = _within(F.abs(F.col("temp_max") - F.col("temp_min")), _MAX_TEMP_RANGE)
    weather = {
        f"swing_{power}": F.pow(temp_range / _MAX_TEMP_RANGE - 0.5, power)
        for power in (1, 2, 3)
    }
    weather["rainy"] = flag_rainy_day(F.col("rain_qty")).cast("double")
    angle = year_angle(F.col("obs_date"))
    season = {"season_cos": F.cos(angle), "season_sin": F.sin(angle)}
    interactions = {
        f"{a}_by_{b}": weather[a] * season[b] for a in weather for b in season
    }
    return {**weather, **season, **interactions}


def _within(value: Column, upper_bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(upper_bound))
