"""Pairwise correlation of daily temperature changes between stations in the same region.

The result has one row per station pair, but pairs are never materialised per day. Each region is
split into blocks of stations, and each task computes one tile of the correlation matrix from two
blocks, so a large region produces more tasks rather than larger ones.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.network.regions import assign_region_blocks
from skyledger.schemas import DOUBLE, LONG, REGION, STATION, struct
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.history import prepare_daily_history

register_pickle_by_value(__name__)

CORRELATIONS_SCHEMA = struct(
    station_a=LONG, station_b=LONG, region_id=LONG, n_days=LONG, correlation=DOUBLE
)
# A series whose values match to this many decimals is constant, so its correlation is undefined.
_CONSTANT_DECIMALS = 6
_MIN_VARIATION = 1e-4


def station_correlation(
    daily: DataFrame, stations: DataFrame, min_days: int = 30, block_size: int = 32
) -> DataFrame:
    """Return the Pearson correlation of day-to-day mean temperature changes per station pair."""
    station_window = Window.partitionBy(STATION).orderBy("day_number")
    is_consecutive = F.lag("day_number").over(station_window) == F.col("day_number") - 1
    change = F.col("temp_avg") - F.lag("temp_avg").over(station_window)
    series_df = (
        prepare_daily_history(daily)
        .withColumn("day_number", F.unix_date("obs_date"))
        .withColumn("change", F.when(is_consecutive, change))
        .where(F.col("change").isNotNull())
        .groupBy(STATION)
        .agg(F.collect_list(F.struct("day_number", "change")).alias("series"))
        .where(F.size("series") >= min_days)
        .select(STATION, "series.day_number", "series.change")
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile, min_days)

    return (
        series_df.join(assign_region_blocks(stations, block_size), STATION)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
        .groupBy(REGION, "row", "column")
        .applyInPandas(correlate, CORRELATIONS_SCHEMA)
    )


def _correlate_tile(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    days = np.unique(np.concatenate(tile["day_number"].to_list()))
    changes = np.full((len(tile), len(days)), np.nan)
    for row, station_days, station_changes in zip(
        changes, tile["day_number"], tile["change"]
    ):
        row[np.searchsorted(days, station_days)] = station_changes

    ids = tile[STATION].to_numpy()
    blocks = tile["block"].to_numpy()
    has_value = ~np.isnan(changes)
    with np.errstate(all="ignore"):
        common_days, correlations, is_stable = _pairwise_correlations(
            changes, has_value
        )
    in_tile = (ids[:, None] < ids) & (tile["partner"].to_numpy()[:, None] == blocks)
    pair_mask = in_tile & (common_days >= min_days)
    for a, b in zip(*np.nonzero(pair_mask & ~is_stable)):
        overlap = has_value[a] & has_value[b]
        correlations[a, b] = _pearson(changes[a, overlap], changes[b, overlap])
    a, b = np.nonzero(pair_mask)
    columns = [
        ids[a],
        ids[b],
        tile[REGION].to_numpy()[a],
        common_days[a, b],
        correlations[a, b],
    ]
    return pd.DataFrame(dict(zip(CORRELATIONS_SCHEMA.names, columns)))


def _pairwise_correlations(
    changes: np.ndarray, has_value: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the overlap count, correlation and numerical stability flag for each pair of rows.

    Masked matrix products restrict each sum to the overlapping days. If a series is nearly constant
    on those days, catastrophic cancellation occurs and the pair must be recomputed from its values.
    """
    mask = has_value.astype(float)
    centred = np.where(
        has_value, changes - np.nanmedian(changes, axis=1, keepdims=True), 0
    )
    counts = mask @ mask.T
    sums = centred @ mask.T
    sum_squares = centred**2 @ mask.T
    scatter = sum_squares - sums**2 / counts
    correlations = (centred @ centred.T - sums * sums.T / counts) / np.sqrt(
        scatter * scatter.T
    )
    has_variance = scatter > _MIN_VARIATION * np.maximum(sum_squares, counts)
    return (
        counts.astype(np.int64),
        correlations.clip(-1, 1),
        has_variance & has_variance.T,
    )


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    if any(np.ptp(values.round(_CONSTANT_DECIMALS)) == 0 for values in (x, y)):
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(np.clip(x @ y / np.sqrt((x @ x) * (y @ y)), -1, 1))
