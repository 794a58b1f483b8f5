"""Downsampling of dense temperature series for charts and long-term storage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import month_key
from skyledger.operators.series import deduplicate_by_timestamp
from skyledger.schemas import DOUBLE, INT, LONG, STATION, STATION_DAY, TIME, struct
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.tables import Table

register_pickle_by_value(__name__)

THINNED_SERIES_SCHEMA = struct(station_id=LONG, ts=TIME, temp_c=DOUBLE, year_month=INT)
_POINTS_PER_STEP = 512


def thin_temperature_series(readings: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Apply a deadband filter that drops points within ``tolerance`` of the last kept point.

    Each day's first point, minimum and maximum are always kept as anchors. Whether any other point
    is kept depends on the previously kept point, which a window function cannot express, so each
    task scans its sorted days in NumPy. Other points that repeat the previous value are never kept
    and are filtered out before the scan.
    """
    time, temp = F.col("ts"), F.col("temp_c")
    day_window = Window.partitionBy(*STATION_DAY).orderBy(time)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    anchors = [
        F.min(time),
        *[F.min_by(time, F.struct(value, time)) for value in (temp, -temp)],
    ]
    flags = {
        "anchor": time.isin(*[anchor.over(full_day_window) for anchor in anchors]),
        "changed": temp != F.lag(temp).over(day_window),
    }
    series = (
        deduplicate_by_timestamp(readings, "temp_c")
        .withColumns(flags)
        .filter("anchor OR changed")
        .sortWithinPartitions(*STATION_DAY, time)
        .select(STATION, time, temp, "anchor")
    )

    def thin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_kept = 0.0
        for batch in batches:
            values = np.append(last_kept, batch["temp_c"])
            with np.errstate(invalid="ignore"):
                keep_mask = _select_points_to_keep(
                    values, np.append(True, batch["anchor"]), tolerance
                )
            last_kept = values[keep_mask][-1]
            yield batch.filter(keep_mask[1:])

    return series.mapInArrow(thin_partition, series.schema).drop("anchor")


def _select_points_to_keep(
    values: np.ndarray, is_anchor: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep.

    Points that are guaranteed to be kept split the series into segments, which are scanned together
    in vectorized steps. The lookahead grows as fewer segments remain, so a dense day takes about
    one iteration per kept point.
    """
    keep_mask = is_anchor | (np.abs(np.diff(values, prepend=values[0])) > 2 * tolerance)
    cursors = np.flatnonzero(keep_mask)
    last_kept = values[cursors]
    ends = np.append(cursors[1:], len(values))
    while len(cursors):
        lookahead = cursors[:, None] + np.arange(
            1, _POINTS_PER_STEP // len(cursors) + 2
        )
        lookahead = np.minimum(lookahead, ends[:, None] - 1)
        exceeds_tolerance = np.abs(values[lookahead] - last_kept[:, None]) > tolerance
        found = exceeds_tolerance.any(axis=1)
        cursors = np.where(
            found, cursors + 1 + exceeds_tolerance.argmax(axis=1), lookahead[:, -1]
        )
        keep_mask[cursors[found]], last_kept[found] = True, values[cursors[found]]
        active = cursors < ends - 1
        cursors = cursors[active]
        last_kept = last_kept[active]
        ends = ends[active]
    return keep_mask


def store_thinned_series(
    readings: DataFrame, root: str, tolerance: float = 0.5
) -> DataFrame:
    """Write the thinned series to ``root/thinned_series`` and return the stored data."""
    table = Table(
        readings.sparkSession,
        f"{root}/thinned_series",
        THINNED_SERIES_SCHEMA,
        [STATION, "ts"],
    )
    thinned = thin_temperature_series(readings, tolerance)
    table.replace(thinned.withColumn("year_month", month_key(F.col("ts"))))
    return table.read().drop("year_month")
