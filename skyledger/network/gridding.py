"""Interpolate station values onto a latitude-longitude grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.spatial import with_cartesian_coordinates
from skyledger.schemas import STATION
from skyledger.sources.history import filter_valid_monthly_means


def gridded_monthly_temperature(
    monthly_temp: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = 4,
    radius_km: float = 30.0,
) -> DataFrame:
    """Return monthly means per grid cell, using inverse squared distance weights in ``radius_km``.

    Distances are floored at 1 km so that a station at a cell's centre does not dominate the mean.
    """
    value, weight = F.col("temp_avg"), F.col("weight")
    weights_df = _explode_nearby_cells(
        stations, cells_per_degree, radius_km
    ).withColumn("weight", F.pow(F.greatest("distance_km", F.lit(1.0)), -2))
    weighted_mean = F.sum(value * weight) / F.sum(weight)
    return (
        filter_valid_monthly_means(monthly_temp)
        .join(weights_df, STATION)
        .groupBy("lat_index", "lon_index", "year_month")
        .agg(
            F.count("*").alias("n_stations"),
            F.greatest(F.min(value), F.least(F.max(value), weighted_mean)).alias(
                "temp_avg"
            ),
        )
    )


def _explode_nearby_cells(
    stations: DataFrame, cells_per_degree: int, radius_km: float
) -> DataFrame:
    """Return one row per station and cell within ``radius_km``, without building the full grid."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    n_rows = 180 * cells_per_degree
    n_cols = 360 * cells_per_degree

    lat_delta = math.degrees(angular_radius)
    south = F.greatest(
        F.floor((latitude - lat_delta) * cells_per_degree), F.lit(-n_rows // 2)
    )
    north = F.least(
        F.floor((latitude + lat_delta) * cells_per_degree), F.lit(n_rows // 2 - 1)
    )
    # A search circle that contains a pole spans all longitudes.
    cos_lat = F.cos(F.radians(latitude))
    lon_delta = F.when(
        cos_lat > math.sin(angular_radius),
        F.degrees(F.asin(math.sin(angular_radius) / cos_lat)),
    ).otherwise(180.0)
    west = F.floor((longitude - lon_delta) * cells_per_degree)
    east = F.least(
        F.floor((longitude + lon_delta) * cells_per_degree), west + n_cols - 1
    )

    wrapped_lon_index = (
        F.pmod(F.col("lon_index") + n_cols // 2, F.lit(n_cols)) - n_cols // 2
    )
    centre = [
        (F.col(index) + 0.5) / cells_per_degree for index in ("lat_index", "lon_index")
    ]
    return (
        with_cartesian_coordinates(stations)
        .withColumn(
            "lat_index", F.explode(F.sequence(south.cast("int"), north.cast("int")))
        )
        .withColumn(
            "lon_index", F.explode(F.sequence(west.cast("int"), east.cast("int")))
        )
        .withColumn("lon_index", wrapped_lon_index)
        .withColumn("distance_km", geo.distance_km(latitude, longitude, *centre))
        .filter(F.col("distance_km") <= radius_km)
    )
