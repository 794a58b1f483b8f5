"""Day classification, sunshine rules and rounding. Flags and labels are never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.rules import DEFAULT_RULES, PLAUSIBLE_TEMPERATURE_RANGE, Rules


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Scale the binary double, round half to even and scale back. Never returns ``-0.0``.

    Spark's ``round`` and ``bround`` use the decimal representation, which resolves some ties
    differently.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0


def is_plausible_temperature(temp_c: Column) -> Column:
    """Check that the value is within the plausible outdoor range; null if it is missing."""
    return temp_c.between(*PLAUSIBLE_TEMPERATURE_RANGE)


def classify_tmax(temp_max: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a day by its maximum temperature.

    The classes are mutually exclusive, so a desert day is not also a hot day.
    """
    return (
        F.when(temp_max >= rules.desert_day, "desert")
        .when(temp_max >= rules.hot_day, "hot")
        .when(temp_max >= rules.summer_day, "summer")
        .when(temp_max < rules.freezing, "ice")
        .otherwise("none")
    )


def classify_tmin(temp_min: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a day by its minimum temperature over the full calendar day."""
    return (
        F.when(temp_min >= rules.tropical_night, "tropical")
        .when(temp_min < rules.freezing, "frost")
        .otherwise("none")
    )


def flag_vegetation_day(temp_med: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Flag days whose unrounded median temperature reaches the vegetation threshold."""
    return F.coalesce(temp_med >= rules.vegetation_day, F.lit(False))


def flag_rainy_day(rain_qty: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Flag days whose maximum rain counter value exceeds the rainy-day threshold."""
    return F.coalesce(rain_qty > rules.rainy_day, F.lit(False))


def lux_to_irradiance(lux: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert illuminance in lux to irradiance in W/m²."""
    return lux * rules.watts_per_lux


def flag_sunshine_by_sum(lux_sum: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Flag a sunshine hour as 0 or 1 for the daily report.

    A higher sampling rate makes the threshold easier to reach.
    """
    return F.when(lux_sum >= rules.sunny_lux_sum, 1).otherwise(0)


def flag_sunshine_by_mean(lux_mean: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Flag a sunshine hour as 0 or 1 for the monthly report, independent of the sampling rate."""
    return F.when(
        lux_to_irradiance(lux_mean, rules) > rules.sunny_irradiance, 1
    ).otherwise(0)
