"""Daily soil water balance from evaporation and rainfall, using a single-layer bucket model."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates
from skyledger.schemas import DOUBLE, STATION, STATION_DAY, extend
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.history import prepare_daily_history

register_pickle_by_value(__name__)

SOIL_CAPACITY_MM = 100.0


def soil_water_balance(
    daily: DataFrame, stations: DataFrame, capacity_mm: float = SOIL_CAPACITY_MM
) -> DataFrame:
    """Compute daily ``evaporation_mm`` and the end-of-day soil water ``deficit_mm``.

    ``runoff_mm`` is rain in excess of the soil's capacity, and ``shortage_mm`` is evaporation in
    excess of the available water. The soil starts at capacity. The output covers only stations with
    valid coordinates and days with non-negative rain and ``temp_min <= temp_max``; the deficit is
    carried forward over all other days. Each task loads one station at a time, so memory use is
    bounded by the number of days in its history.
    """
    valid_stations = stations.filter(
        has_valid_coordinates(F.col("latitude"), F.col("longitude"))
    )
    valid_days = (
        prepare_daily_history(daily)
        .filter("temp_min <= temp_max AND rain_qty >= 0")
        .join(valid_stations.select(STATION, "latitude"), STATION)
        .select(
            *STATION_DAY, _hargreaves_evaporation().alias("evaporation_mm"), "rain_qty"
        )
    )

    def add_previous_deficit(table: pa.Table) -> pa.Table:
        table = table.sort_by("obs_date")
        net_losses = table["evaporation_mm"].to_numpy() - table["rain_qty"].to_numpy()
        previous_deficit = np.append(0.0, _clipped_cumsum(net_losses, capacity_mm)[:-1])
        return table.append_column("carried", pa.array(previous_deficit))

    raw_deficit = F.col("carried") + F.col("evaporation_mm") - F.col("rain_qty")
    balance = valid_days.groupBy(STATION).applyInArrow(
        add_previous_deficit, extend(valid_days.schema, carried=DOUBLE)
    )
    return balance.select(
        *STATION_DAY,
        "evaporation_mm",
        F.least(_clip_non_negative(raw_deficit), F.lit(float(capacity_mm))).alias(
            "deficit_mm"
        ),
        _clip_non_negative(0 - raw_deficit).alias("runoff_mm"),
        _clip_non_negative(raw_deficit - capacity_mm).alias("shortage_mm"),
    )


def _hargreaves_evaporation() -> Column:
    """Estimate evaporation in mm with the Hargreaves equation.

    The constants are from FAO Irrigation and Drainage Paper 56.
    """
    temp_min = F.col("temp_min")
    temp_max = F.col("temp_max")
    temp_term = (temp_min + temp_max) / 2 + 17.8
    return _clip_non_negative(
        0.0023
        * 0.408
        * _extraterrestrial_radiation()
        * temp_term
        * F.sqrt(temp_max - temp_min)
    )


def _extraterrestrial_radiation() -> Column:
    """Return daily extraterrestrial radiation in MJ/m², handling polar day and night."""
    day_angle = 2 * math.pi * F.dayofyear("obs_date") / 365
    latitude = F.radians("latitude")
    declination = 0.409 * F.sin(day_angle - 1.39)
    cos_sunset_angle = -F.tan(latitude) * F.tan(declination)
    sunset_angle = F.acos(
        F.least(F.greatest(cos_sunset_angle, F.lit(-1.0)), F.lit(1.0))
    )
    sin_term = sunset_angle * F.sin(latitude) * F.sin(declination)
    cos_term = F.cos(latitude) * F.cos(declination) * F.sin(sunset_angle)
    return 37.586 * (1 + 0.033 * F.cos(day_angle)) * (sin_term + cos_term)


def _clip_non_negative(value: Column) -> Column:
    return F.greatest(F.lit(0.0), value)


def _clipped_cumsum(deltas: np.ndarray, upper_bound: float) -> np.ndarray:
    """Return the cumulative sum from 0, clipped to ``[0, upper_bound]`` after every step.

    Two add-then-clip operations compose into a single add-then-clip, which allows a vectorized
    prefix scan. Each pass doubles the number of days an entry covers, avoiding a per-day loop.
    """
    shift = deltas.clip(-upper_bound, upper_bound)
    low = np.zeros(len(deltas))
    high = np.full(len(deltas), float(upper_bound))
    for level in range((len(deltas) - 1).bit_length()):
        earlier = slice(None, -(1 << level))
        later = slice(1 << level, None)
        limits = np.array([low[earlier], high[earlier]]) + shift[later]
        low[later], high[later] = limits.clip(low[later], high[later])
        shift[later] = shift[earlier] + shift[later]
    return shift.clip(low, high)
