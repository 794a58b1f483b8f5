"""Homogenize monthly temperature series to correct for station relocations and sensor changes.

The approach is pairwise, following Menne and Williams, "Homogenization of Temperature Series via
Pairwise Comparisons" (2009). Weather cancels out in the difference series of two neighbours, so a
step in that series indicates a change at one of them. The break is attributed to the station that
shows the same step against most of its neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import month_number
from skyledger.operators.joins import join_lookup
from skyledger.operators.partitioning import gathered
from skyledger.operators.spatial import nearest_stations
from skyledger.schemas import STATION, STATION_MONTH
from skyledger.sources.history import filter_valid_monthly_means
from skyledger.workspace import ScratchTables, materialize_as_parquet

_STATION_TIME = [STATION, "month_number"]
# A step is estimated from up to three years on either side and needs at least one year on each.
_SIDE_WINDOW_MONTHS = 36
_MIN_SIDE_MONTHS = 12
# A neighbour confirms a step that exceeds this many standard errors.
_MIN_STRENGTH = 4.0
_MIN_CONFIRMATIONS = 2
# A break may be an artifact (echo) of a neighbour's break with this many times its clarity score.
_ECHO_RATIO = 1.5
# After this many passes, neighbours that still have breaks are adjusted one at a time.
_JOINT_PASSES = 6
# Used only to size the partitions for the pairwise comparison.
_TYPICAL_OVERLAP_MONTHS = 120
# The variance that rounding two monthly means to tenths adds to their difference.
_ROUNDING_VARIANCE = 2 * 0.1**2 / 12


class NoConvergenceError(RuntimeError):
    """Raised when homogenization does not converge within the maximum number of passes."""


def homogenize_monthly_series(
    temp: DataFrame,
    stations: DataFrame,
    n_neighbours: int = 6,
    radius_km: float = 100.0,
    min_shift: float = 0.5,
    give_up_after: int = 100,
) -> DataFrame:
    """Return every stored monthly mean with an ``adjustment`` to the station's current siting.

    Each pass corrects the most significant breaks, which also improves the reference series for the
    next pass, until no more are confirmed. Neighbours that attribute a step to each other would
    oscillate if adjusted simultaneously, so after the first few passes they are adjusted one at a
    time. Raises :class:`NoConvergenceError` if more than ``give_up_after`` passes are needed.

    ``temp_adjusted`` is the corrected value, and ``later_breaks`` the number of breaks it is
    corrected for. A station's latest months are unchanged. The ``n_neighbours`` column is the
    maximum number of neighbours compared in any one month. With fewer than two, no break can be
    attributed to the station, so ``checked`` is false and its adjustment of 0 is not meaningful.
    """
    neighbours_df = materialize_as_parquet(
        nearest_stations(stations, n_neighbours, radius_km).select(
            STATION, "neighbour_id"
        ),
        "neighbours",
    )
    series_df = filter_valid_monthly_means(temp).withColumns(
        {
            "month_number": month_number(F.col("year_month")),
            "adjustment": F.lit(0.0),
            "later_breaks": F.lit(0).cast("long"),
        }
    )
    adjusted_temp = (F.col("temp_avg") + F.col("adjustment")).alias("temp_adjusted")
    step_tables = ScratchTables("steps")
    series_tables = ScratchTables("homogenized")
    pending_pairs_df = neighbours_df
    neighbour_counts_df = None
    for n_passes in range(give_up_after):
        steps_df = _compute_pairwise_shifts(
            series_df.select(*_STATION_TIME, adjusted_temp), pending_pairs_df
        )
        votes_df = step_tables.supersede(_aggregate_neighbour_votes(steps_df))
        if neighbour_counts_df is None:
            max_neighbours_df = votes_df.groupBy(STATION).agg(
                F.max("n_neighbours").alias("n_neighbours")
            )
            neighbour_counts_df = materialize_as_parquet(max_neighbours_df, "compared")
        confirmed_df = step_tables.write(_find_confirmed_breaks(votes_df, min_shift))
        if confirmed_df.isEmpty():
            return series_df.join(neighbour_counts_df, STATION, "left").select(
                *STATION_MONTH,
                "temp_avg",
                "adjustment",
                adjusted_temp,
                "later_breaks",
                F.zeroifnull("n_neighbours").alias("n_neighbours"),
                (F.zeroifnull("n_neighbours") >= _MIN_CONFIRMATIONS).alias("checked"),
            )
        ratio = _ECHO_RATIO if n_passes < _JOINT_PASSES else 1.0
        breaks_df = _defer_echo_breaks(confirmed_df, neighbours_df, ratio)
        series_df = series_tables.supersede(_adjust_for_breaks(series_df, breaks_df))
        pending_pairs_df = step_tables.write(
            _filter_affected_neighbours(neighbours_df, confirmed_df)
        )
    raise NoConvergenceError(
        f"Breaks were still being found after {give_up_after} passes."
    )


def _compute_pairwise_shifts(
    series_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """Compute the step and its t-statistic at each month of every pair's difference series."""

    def select_series(key: str, temp: str) -> DataFrame:
        """Return the series for the stations in column ``key``, hinted for a sort-merge join.

        The series compress so well that Spark would underestimate their size and broadcast them.
        """
        renamed_df = series_df.toDF(key, "month_number", temp)
        keys_df = neighbours_df.select(key).distinct()
        return join_lookup(
            renamed_df, keys_df, [key], "month_number", "left_semi"
        ).hint("merge")

    differences_df = (
        select_series(STATION, "temp_adjusted")
        .join(neighbours_df, STATION)
        .join(
            select_series("neighbour_id", "neighbour_temp"),
            ["neighbour_id", "month_number"],
        )
        .withColumn("difference", F.col("temp_adjusted") - F.col("neighbour_temp"))
    )
    # Derive both sides from running totals, which take linear time, unlike sliding window frames.
    pair_window = Window.partitionBy(STATION, "neighbour_id").orderBy("month_number")
    bound_offsets = {
        "start": -_SIDE_WINDOW_MONTHS - 1,
        "middle": -1,
        "end": _SIDE_WINDOW_MONTHS - 1,
    }
    difference = F.col("difference")
    running_totals = {
        f"{bound}_{power}": F.sum(term).over(
            pair_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        for bound, offset in bound_offsets.items()
        for power, term in enumerate([F.lit(1.0), difference, difference * difference])
    }

    def compute_stats(start: str, end: str) -> tuple[Column, Column, Column]:
        """Return the count, mean and squared standard error of the mean between two bounds."""
        n, total, sum_squares = (
            F.col(f"{end}_{i}") - F.zeroifnull(f"{start}_{i}") for i in range(3)
        )
        mean = total / n
        return n, mean, (sum_squares / n - mean * mean + _ROUNDING_VARIANCE) / n

    counts, means, squared_errors = zip(
        compute_stats("start", "middle"), compute_stats("middle", "end")
    )
    step = means[1] - means[0]
    return (
        gathered(
            differences_df, [STATION], neighbours_df.count() * _TYPICAL_OVERLAP_MONTHS
        )
        .withColumns(running_totals)
        .filter(F.least(*counts) >= _MIN_SIDE_MONTHS)
        .withColumns({"step": step, "strength": step / F.sqrt(sum(squared_errors))})
    )


def _aggregate_neighbour_votes(steps_df: DataFrame) -> DataFrame:
    """Compute the median step and the number of confirming neighbours per station and month."""
    strength = F.col("strength")
    n_positive = F.count_if(strength > _MIN_STRENGTH)
    n_negative = F.count_if(strength < -_MIN_STRENGTH)
    return steps_df.groupBy(*_STATION_TIME).agg(
        F.median("step").alias("shift"),
        # Use the mean to avoid biasing a break towards the month where most neighbours have data.
        F.abs(F.avg(strength)).alias("clarity"),
        F.count("*").alias("n_neighbours"),
        F.greatest(n_positive, n_negative).alias("votes"),
    )


def _find_confirmed_breaks(votes_df: DataFrame, min_shift: float) -> DataFrame:
    """Return months where most neighbours confirm a step, keeping only local maxima of ``clarity``."""
    votes = F.col("votes")
    rank_key = F.struct("clarity", "month_number")
    station_window = Window.partitionBy(STATION).orderBy("month_number")
    local_window = station_window.rangeBetween(
        -_SIDE_WINDOW_MONTHS, _SIDE_WINDOW_MONTHS
    )
    return (
        votes_df.filter(
            (votes >= _MIN_CONFIRMATIONS) & (2 * votes > F.col("n_neighbours"))
        )
        .filter(F.abs("shift") > min_shift)
        .withColumn("clearest", rank_key == F.max(rank_key).over(local_window))
        .filter("clearest")
        .select(*_STATION_TIME, "shift", "clarity")
    )


def _defer_echo_breaks(
    breaks_df: DataFrame, neighbours_df: DataFrame, ratio: float
) -> DataFrame:
    """Defer a break if a neighbour has one around the same time with ``ratio`` times its ``clarity``.

    When several neighbours shift in the same direction, an unchanged station appears to shift in
    the opposite direction.
    """
    neighbour_breaks_df = breaks_df.toDF(
        "neighbour_id", "their_month", "their_shift", "their_clarity"
    )
    neighbour_rank_key = F.struct(
        F.col("their_clarity").alias("size"), F.col("neighbour_id").alias("id")
    )
    station_rank_key = F.struct(
        (ratio * F.col("clarity")).alias("size"), F.col(STATION).alias("id")
    )
    deferred_df = (
        breaks_df.join(neighbours_df, STATION)
        .join(neighbour_breaks_df, "neighbour_id")
        .filter(
            F.abs(F.col("their_month") - F.col("month_number")) <= _SIDE_WINDOW_MONTHS
        )
        .filter(neighbour_rank_key > station_rank_key)
    )
    return breaks_df.join(deferred_df, _STATION_TIME, "left_anti").drop("clarity")


def _filter_affected_neighbours(
    neighbours_df: DataFrame, breaks_df: DataFrame
) -> DataFrame:
    """Return the neighbour pairs of stations that had a break, or whose neighbour had one."""
    shifted_df = breaks_df.select(STATION)
    adjacent_df = neighbours_df.join(
        shifted_df.toDF("neighbour_id"), "neighbour_id"
    ).select(STATION)
    return neighbours_df.join(shifted_df.union(adjacent_df), STATION, "left_semi")


def _adjust_for_breaks(series_df: DataFrame, breaks_df: DataFrame) -> DataFrame:
    """Add each break's shift to the adjustment of all earlier months."""
    later_window = (
        Window.partitionBy(STATION)
        .orderBy(F.desc("month_number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    corrections = {
        "adjustment": F.col("adjustment")
        + F.coalesce(F.sum("shift").over(later_window), F.lit(0.0)),
        "later_breaks": F.col("later_breaks") + F.count("shift").over(later_window),
    }
    return (
        series_df.join(breaks_df, _STATION_TIME, "left")
        .withColumns(corrections)
        .drop("shift")
    )
