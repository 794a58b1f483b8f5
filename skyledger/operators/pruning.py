"""Partition pruning and predicate pushdown for reading selected station-months.

Tables are partitioned by month, and their files are sorted by station. A ``year_month`` filter
therefore prunes partitions, and a ``station_id`` range filter skips Parquet row groups and pages.
Both need literal values at planning time, so they are derived up front from *monthly counts*: one
row per station-month with its ``n_readings``, computed by scanning only the key columns.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import STATION, STATION_MONTH

# Capped because the range filter is evaluated for every scanned row and every page.
MAX_RANGES = 64
# Above this many stations, collect only the min and max id of this many equal-width buckets.
_MAX_COLLECTED_RANGES = 10_000


def count_monthly_readings(readings: DataFrame) -> DataFrame:
    """Count the readings per station-month as ``n_readings``."""
    return readings.groupBy(*STATION_MONTH).agg(F.count("*").alias("n_readings"))


def build_read_plan(monthly_counts: DataFrame) -> DataFrame:
    """Return each month's totals and scan strategy, given monthly counts with a ``due`` column.

    ``access`` is ``skip`` if nothing is due, ``whole`` if at least half of the readings are, and
    otherwise ``stations``, which scans only the id ranges that contain the due stations.
    """
    due_readings = F.col("due_readings")
    access = F.when(due_readings == 0, "skip").when(
        2 * due_readings >= F.col("n_readings"), "whole"
    )
    return (
        monthly_counts.groupBy("year_month")
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("n_readings").alias("n_readings"),
            F.count_if("due").alias("due_stations"),
            F.sum(F.when(F.col("due"), F.col("n_readings")).otherwise(0)).alias(
                "due_readings"
            ),
        )
        .withColumn("access", access.otherwise("stations"))
    )


def prune_readings(readings: DataFrame, monthly_counts: DataFrame) -> DataFrame:
    """Keep all readings of the ``due`` station-months, pruning as many others as the scan allows.

    Months share a scan and station filter only if they have a similar number of due stations. One
    station lagging by years then does not force a scan of the history of many lagging by a month.
    """
    full_scan_months = []
    months_by_tier = defaultdict(list)
    for month in sorted(build_read_plan(monthly_counts).collect()):
        if month.access == "whole":
            full_scan_months.append(month.year_month)
        elif month.access == "stations":
            months_by_tier[month.due_stations.bit_length()].append(month.year_month)

    pruned = readings.filter(F.col("year_month").isin(full_scan_months))
    for months in months_by_tier.values():
        month_filter = F.col("year_month").isin(months)
        station_filter = build_station_filter(
            monthly_counts.filter(month_filter & F.col("due"))
        )
        pruned = pruned.union(readings.filter(month_filter & station_filter))
    return pruned


def build_station_filter(stations: DataFrame, max_ranges: int = MAX_RANGES) -> Column:
    """Build a bounded-size predicate that matches all ``stations``, with possible false positives.

    Adjacent id ranges are merged, smallest gap first, until at most ``max_ranges`` remain. A plain
    IN list would prune poorly, since Parquet checks a long one only by its min and max.
    """
    station = F.col(STATION)
    ids = stations.select(station).dropna().distinct()
    ranges = sorted((row[0], row[0]) for row in ids.take(_MAX_COLLECTED_RANGES + 1))
    if len(ranges) > _MAX_COLLECTED_RANGES:
        min_id, max_id = ids.agg(F.min(station), F.max(station)).first()
        bucket = F.expr(
            f"{STATION} div {(max_id - min_id) // _MAX_COLLECTED_RANGES + 1}"
        )
        bucket_bounds = ids.groupBy(bucket).agg(F.min(station), F.max(station))
        ranges = sorted((low, high) for _, low, high in bucket_bounds.collect())
    return station.isNull() | _in_any_range(station, _merge_ranges(ranges, max_ranges))


def _merge_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    if len(ranges) <= max_ranges:
        return ranges
    indices_by_gap_desc = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted(indices_by_gap_desc[: max_ranges - 1])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, 0])
    ]


def _in_any_range(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build the range predicate as a binary search, so each row needs only a few comparisons."""
    if len(ranges) < 2:
        return value.between(*ranges[0]) if ranges else F.lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower_half = value <= lower[-1][1]
    in_upper_half = value >= upper[0][0]
    return in_lower_half & _in_any_range(value, lower) | in_upper_half & _in_any_range(
        value, upper
    )
