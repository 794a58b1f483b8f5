"""Detect persistent shifts in a station relative to its region, e.g. from relocation or a new sensor."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.network.regions import get_region_members
from skyledger.schemas import DOUBLE, INT, LONG, REGION, STATION, struct
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.history import filter_valid_monthly_means

register_pickle_by_value(__name__)

BREAKS_SCHEMA = struct(station_id=LONG, year_month=INT, shift=DOUBLE, depth=INT)
# Round scores and shifts before comparing them so that results do not depend on summation order.
_DECIMALS = 9


def temperature_break_points(
    monthly_df: DataFrame,
    stations: DataFrame,
    min_shift: float = 0.5,
    min_months: int = 12,
) -> DataFrame:
    """Detect breaks by binary segmentation of each station's anomaly minus its peers' mean anomaly.

    ``year_month`` is the first month after the break, and ``depth`` is 1 for a station's first
    split. The peer mean is derived by subtracting the station's own anomaly from the regional total,
    which avoids a pairwise self-join. A task holds only one value per month for each station.
    """
    anomaly = F.col("anomaly")
    region_month_keys = [REGION, "year_month"]
    monthly_normal = F.avg("temp_avg").over(Window.partitionBy(STATION, "month"))
    anomalies_df = (
        filter_valid_monthly_means(monthly_df)
        .join(get_region_members(stations), STATION)
        .withColumn("anomaly", F.col("temp_avg") - monthly_normal)
    )
    region_totals_df = anomalies_df.groupBy(*region_month_keys).agg(
        F.sum(anomaly).alias("total"), (F.count("*") - 1).alias("n_peers")
    )
    series_df = (
        anomalies_df.join(
            region_totals_df.where(F.col("n_peers") > 0), region_month_keys
        )
        .withColumn(
            "difference", anomaly - (F.col("total") - anomaly) / F.col("n_peers")
        )
        .groupBy(STATION)
        .agg(
            F.sort_array(F.collect_list(F.struct("year_month", "difference"))).alias(
                "series"
            )
        )
        .where(F.size("series") >= 2 * min_months)
        .select(STATION, "series.year_month", "series.difference")
    )

    def find_breaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            break_rows = [
                (station_id, months[position], shift, depth)
                for station_id, months, values in batch.itertuples(index=False)
                for position, shift, depth in _binary_segmentation(
                    values, min_shift, min_months
                )
            ]
            yield pd.DataFrame(break_rows, columns=BREAKS_SCHEMA.names)

    return series_df.mapInPandas(find_breaks, BREAKS_SCHEMA)


def _binary_segmentation(
    values: np.ndarray, min_shift: float, min_length: int
) -> Iterator[tuple[int, float, int]]:
    """Yield the position, shift and depth of each break."""
    segments = [(0, len(values), 1)]
    while segments:
        start, stop, depth = segments.pop()
        length = stop - start
        n_left = np.arange(min_length, length - min_length + 1)
        if not len(n_left):
            continue
        n_right = length - n_left
        cumsum = np.cumsum(values[start:stop])
        shifts = (cumsum[-1] - cumsum[n_left - 1]) / n_right - cumsum[
            n_left - 1
        ] / n_left
        best_index = np.argmax(
            np.round(shifts**2 * n_left * n_right / length, _DECIMALS)
        )
        if np.round(abs(shifts[best_index]), _DECIMALS) > min_shift:
            split = start + n_left[best_index]
            yield split, shifts[best_index], depth
            segments += [(start, split, depth + 1), (split, stop, depth + 1)]
