"""Estimate return levels of extreme daily rainfall, by default for 10-year and 50-year periods."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import STATION, STATION_YEAR
from skyledger.sources.history import without_nan

# Enough iterations for the scale to converge to double precision.
_BISECTION_STEPS = 64


def rain_return_levels(
    daily_df: DataFrame,
    periods: Sequence[int] = (10, 50),
    min_days: int = 300,
    min_maxima: int = 3,
) -> DataFrame:
    """Compute return levels from a maximum-likelihood Gumbel fit to each station's annual rain maxima.

    A year needs ``min_days`` values, and a station needs ``min_maxima`` distinct maxima. With
    excesses measured from the smallest maximum, the likelihood equation for the scale has a unique
    root between 0 and the mean excess, so bisection is guaranteed to converge.
    """
    rain = F.col("rain_qty")
    excesses = F.col("excesses")
    maxima_df = (
        without_nan(daily_df)
        .filter(rain >= 0)
        .groupBy(*STATION_YEAR)
        .agg(F.max(rain).alias("maximum"), F.count("*").alias("n_days"))
        .filter(F.col("n_days") >= min_days)
        .groupBy(STATION)
        .agg(
            F.sort_array(F.collect_list("maximum")).alias("maxima"),
            F.count("*").alias("n_years"),
        )
        .filter(F.size(F.array_distinct("maxima")) >= min_maxima)
        .withColumn(
            "excesses",
            F.transform("maxima", lambda value: value - F.array_min("maxima")),
        )
    )

    def mean_of(term: Callable[[Column], Column]) -> Column:
        total = F.aggregate(excesses, F.lit(0.0), lambda acc, x: acc + term(x))
        return total / F.size(excesses)

    def mean_weight(scale: Column) -> Column:
        return mean_of(lambda x: F.exp(-x / scale))

    def bisect(bounds: Column, _step: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        weighted_excess = mean_of(lambda x: x * F.exp(-x / midpoint)) / mean_weight(
            midpoint
        )
        is_above_root = midpoint > mean_of(lambda x: x) - weighted_excess
        return F.when(is_above_root, F.array(bounds[0], midpoint)).otherwise(
            F.array(midpoint, bounds[1])
        )

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_STEPS))
    initial_bounds = F.array(F.lit(0.0), mean_of(lambda x: x))
    location = F.col("location")
    scale = F.col("scale")
    return_levels = [
        (location - scale * math.log(-math.log(1 - 1 / years))).alias(
            f"rain_{years}_years"
        )
        for years in periods
    ]
    return (
        maxima_df.withColumn("scale", F.aggregate(steps, initial_bounds, bisect)[1])
        .withColumn(
            "location", F.array_min("maxima") - scale * F.log(mean_weight(scale))
        )
        .select(STATION, "n_years", location, scale, *return_levels)
    )
