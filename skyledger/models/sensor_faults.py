"""Anomaly scores for sensor faults that pass every fixed range check.

A thermometer that reads five degrees high, a blocked rain gauge and a shaded light sensor all send
plausible values. They can only be detected by comparison with peer stations, the station's own
history and its other sensors on the same day. Each day is compared only over the clock hours it has
data for, so outages and logging rate changes neither mask faults nor cause false positives.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.network.regions import REGION_DAY, get_region_members
from skyledger.operators import rollups
from skyledger.operators.joins import join_lookup
from skyledger.operators.partitioning import gathered, estimate_row_count
from skyledger.schemas import REGION, STATION, STATION_DAY, STATION_HOUR, STATION_MONTH
from skyledger.workspace import ScratchTables


@dataclass(frozen=True)
class Signal:
    """A daily aggregate of one hourly ``measure``, with a minimum scale for each baseline.

    Without these floors, any deviation in a low-variance signal, such as rain in a dry region,
    would be flagged. A station's history is a weaker baseline than its peers, especially for rain.
    """

    measure: str
    of_day: Callable[[Column], Column]
    floor_with_peers: float
    floor_alone: float


_TWILIGHT_LUX = 300
# Amounts are log-transformed so that a fault has the same magnitude on dull and bright days.
SIGNALS = {
    "temp_level": Signal("temp", F.avg, 0.3, 0.3),
    "temp_swing": Signal(
        "temp", lambda temp: F.log1p(F.max(temp) - F.min(temp)), 0.1, 0.1
    ),
    "rain": Signal("rain", lambda rain: F.log1p(F.max(rain)), 0.4, 1.0),
    "light": Signal("lux", lambda lux: F.log1p(F.avg(lux) / _TWILIGHT_LUX), 0.15, 0.15),
}
_MEASURES = ("temp", "rain", "lux")
# With only two stations, a disagreement cannot be attributed to either one.
_MIN_PEERS = 3
_HISTORY_WINDOW_DAYS = 15
_HOURS_PER_READING = 3
# Factors relating the standard deviation to the MAD and to the 5th-95th percentile range.
_MAD_TO_SIGMA = 1.4826
_QUANTILE_RANGE_SIGMAS = 3.29
# Days with an absolute z-score above this are excluded from the covariance estimate.
_NORMAL_LIMIT = 4.0
# Added to the covariance diagonal to keep the matrix invertible.
_RIDGE_PENALTY = 0.2


def sensor_fault_scores(
    readings: DataFrame, stations: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return each station-day's ``score``, most anomalous ``signal`` and ``suspect`` flag.

    The score is the Mahalanobis distance of the day's deviations, using a covariance estimated from
    the network's inlier days, which typically score 1 or 2. A missing sensor contributes nothing,
    and the score is null only for days without any value. ``baseline`` is ``peers`` when at least
    three stations in the region reported in the same hour, otherwise ``own_history``, which is far
    less sensitive. ``n_hours`` is the number of clock hours compared.
    """
    scratch = ScratchTables("sensor-faults")
    hourly_df = scratch.write(_aggregate_hourly(readings, stations))
    deviations_df = scratch.supersede(
        _compute_deviations(_with_station_offsets(hourly_df), hourly_df.count())
    )
    z_scores_df = scratch.supersede(_standardise(deviations_df))
    precision = np.linalg.inv(_estimate_inlier_covariance(z_scores_df))

    z_scores = _signal_values()
    weighted_sums = [
        sum(z * float(weight) for z, weight in zip(z_scores, row)) for row in precision
    ]
    # A signal's conditional residual is its distance from the value predicted by the other signals.
    residuals = [
        F.when(
            F.isnotnull(name),
            F.struct(F.abs(weighted_sum) / float(scale), F.col(name).alias("of")),
        )
        for name, weighted_sum, scale in zip(
            SIGNALS, weighted_sums, np.sqrt(precision.diagonal())
        )
    ]
    distance = F.sqrt(
        F.abs(sum(z * weighted_sum for z, weighted_sum in zip(z_scores, weighted_sums)))
    )
    return (
        z_scores_df.withColumn("blamed", F.greatest(*residuals)["of"])
        .withColumn("score", F.when(F.isnotnull("blamed"), distance))
        .withColumn("suspect", F.coalesce(F.col("score") > threshold, F.lit(False)))
        .select(
            *STATION_DAY,
            "score",
            "blamed.signal",
            "suspect",
            "blamed.baseline",
            "blamed.n_hours",
        )
    )


def _aggregate_hourly(readings: DataFrame, stations: DataFrame) -> DataFrame:
    def clip_negative(name: str) -> Column:
        return F.when(F.col(name) < 0, 0.0).otherwise(F.col(name))

    partitioned_df = gathered(readings, STATION_MONTH)
    hourly_df = rollups.summarise(partitioned_df, [*STATION_HOUR, "year_month"]).select(
        *STATION_HOUR,
        F.col("temp_mean").alias("temp"),
        clip_negative("rain_qty").alias("rain"),
        clip_negative("lux_mean").alias("lux"),
    )
    return join_lookup(
        hourly_df, get_region_members(stations), [STATION], "obs_date", how="left"
    )


def _with_station_offsets(hourly_df: DataFrame) -> DataFrame:
    """Add ``offset``, the station's median temperature difference from its region."""
    daily_df = (
        hourly_df.dropna(subset=REGION)
        .groupBy(STATION, *REGION_DAY)
        .agg(F.avg("temp").alias("own"))
    )
    region_median = _approx_median(F.col("own")).over(Window.partitionBy(*REGION_DAY))
    diffs_df = daily_df.select(
        STATION, (F.col("own") - region_median).alias("excess")
    ).repartition(STATION)
    offsets_df = diffs_df.groupBy(STATION).agg(
        _approx_median(F.col("excess")).alias("offset")
    )
    return join_lookup(hourly_df, offsets_df, [STATION], "obs_date", how="left")


def _remove_station_offsets(hourly_df: DataFrame) -> DataFrame:
    """Subtract station offsets so the regional median does not depend on which stations report."""
    return hourly_df.withColumn("temp", F.col("temp") - F.zeroifnull("offset"))


def _compare_with_peers(hourly_df: DataFrame, n_rows: int) -> DataFrame:
    """Compare each station-day with its region's hourly medians."""
    peer_window = Window.partitionBy(*REGION_DAY, "hour")
    medians = {
        f"peers_{name}": F.when(
            F.count(name).over(peer_window) >= _MIN_PEERS,
            _approx_median(F.col(name)).over(peer_window),
        )
        for name in _MEASURES
    }
    adjusted_df = _remove_station_offsets(
        gathered(hourly_df.dropna(subset=REGION), REGION_DAY, n_rows)
    )
    comparisons = [
        _compare_with_baseline("peers", name, x, x.floor_with_peers)
        for name, x in SIGNALS.items()
    ]
    return (
        adjusted_df.withColumns(medians)
        .groupBy(STATION, *REGION_DAY)
        .agg(*comparisons)
        .drop(REGION)
    )


def _compare_with_history(hourly_df: DataFrame, n_rows: int) -> DataFrame:
    """Compare each station-day with the station's centred rolling mean for each hour of day."""
    rolling_window = (
        Window.partitionBy(STATION, "hour")
        .orderBy("day_number")
        .rangeBetween(-_HISTORY_WINDOW_DAYS, _HISTORY_WINDOW_DAYS)
    )
    return (
        _remove_station_offsets(gathered(hourly_df, [STATION], n_rows))
        .withColumn("day_number", F.unix_date("obs_date"))
        .withColumns(
            {
                f"own_history_{name}": F.avg(name).over(rolling_window)
                for name in _MEASURES
            }
        )
        .groupBy(*STATION_DAY)
        .agg(
            *[
                _compare_with_baseline("own_history", name, x, x.floor_alone)
                for name, x in SIGNALS.items()
            ]
        )
    )


def _compare_with_baseline(
    baseline: str, name: str, signal: Signal, min_scale: float
) -> Column:
    observed = F.col(signal.measure)
    expected = F.col(f"{baseline}_{signal.measure}")
    has_both = observed.isNotNull() & expected.isNotNull()
    deviation = signal.of_day(F.when(has_both, observed)) - signal.of_day(
        F.when(has_both, expected)
    )
    comparison = F.struct(
        deviation.alias("departure"),
        F.lit(baseline).alias("baseline"),
        F.lit(min_scale).alias("floor"),
        F.count_if(has_both).alias("n_hours"),
        (
            F.max(F.when(has_both, F.col("hour")))
            - F.min(F.when(has_both, F.col("hour")))
        ).alias("span"),
    )
    return F.when(F.count_if(has_both) > 0, comparison).alias(f"{name}_by_{baseline}")


def _compute_deviations(hourly_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the deviation from the baseline over matching hours, per station-day and signal.

    Each baseline shuffles the narrow hourly rows once and aggregates to days in the same stage.
    """

    def select_baseline(name: str) -> Column:
        comparison = F.coalesce(f"{name}_by_peers", f"{name}_by_own_history")
        return F.struct(F.lit(name).alias("signal"), comparison.alias("found"))

    peers_df = _compare_with_peers(hourly_df, n_rows).hint("merge")
    daily_df = _compare_with_history(hourly_df, n_rows).join(
        peers_df, STATION_DAY, "left"
    )
    comparisons_df = daily_df.select(
        *STATION_DAY, F.inline(F.array(*map(select_baseline, SIGNALS)))
    )
    return comparisons_df.select(*STATION_DAY, "signal", "found.*")


def _standardise(deviations_df: DataFrame) -> DataFrame:
    """Return one row per station-day with a robust z-score for each signal.

    A persistent fault must not inflate its own scale. The scale is therefore the largest of the
    signal's floor, the station's MAD-based estimate and an estimate from the median station's
    5th-95th percentile range, which allows for local showers. Partial days get a wider scale.
    """
    signal_keys = ["signal", "baseline"]
    deviation = F.col("departure")
    quantiles = F.percentile(deviation, [0.05, 0.95])
    n_rows = estimate_row_count(deviations_df)
    network_scale_df = (
        gathered(deviations_df, [STATION], n_rows)
        .groupBy(STATION, *signal_keys)
        .agg(((quantiles[1] - quantiles[0]) / _QUANTILE_RANGE_SIGMAS).alias("spread"))
        .groupBy(*signal_keys)
        .agg(_approx_median(F.col("spread")).alias("typical"))
    )
    signal_window = Window.partitionBy(STATION, *signal_keys)
    station_scale = F.median(F.abs(deviation)).over(signal_window) * _MAD_TO_SIGMA
    covered_hours = F.least(
        F.col("n_hours") * _HOURS_PER_READING, F.col("span") + _HOURS_PER_READING
    )
    scale = F.greatest(station_scale, "typical", "floor") * F.sqrt(
        F.greatest(24 / covered_hours, F.lit(1.0))
    )
    score_struct = F.struct(F.col("value"), *signal_keys, "n_hours")
    return (
        gathered(
            join_lookup(
                deviations_df, network_scale_df, signal_keys, STATION, how="left"
            ),
            [STATION],
            n_rows,
        )
        .withColumn("departure", deviation - F.median(deviation).over(signal_window))
        .withColumn("value", deviation / scale)
        .withColumn("judged", F.when(deviation.isNotNull(), score_struct))
        .groupBy(*STATION_DAY)
        .agg(
            *[
                F.max(F.when(F.col("signal") == x, F.col("judged"))).alias(x)
                for x in SIGNALS
            ]
        )
    )


def _estimate_inlier_covariance(z_scores_df: DataFrame) -> np.ndarray:
    n_signals = len(SIGNALS)
    z_scores = _signal_values()
    max_abs_z = F.greatest(*[F.abs(F.col(name)["value"]) for name in SIGNALS])
    products = [F.zeroifnull(F.avg(a * b)) for a in z_scores for b in z_scores]
    moments = z_scores_df.filter(max_abs_z <= _NORMAL_LIMIT).agg(*products).first()
    return np.reshape(moments, (n_signals, n_signals)) + _RIDGE_PENALTY * np.eye(
        n_signals
    )


def _signal_values() -> list[Column]:
    return [F.zeroifnull(F.col(name)["value"]) for name in SIGNALS]


def _approx_median(value: Column) -> Column:
    """Approximate the median in bounded memory, as a region may hold a large share of stations."""
    return F.percentile_approx(value, 0.5, 1000)
