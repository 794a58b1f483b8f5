"""Window operations on a station's time series that never sort the whole series in one task.

A window over a whole station would put a dense station's entire history on one core. These
operators split each series into time slices, process the slices in parallel, and pass only one or
two rows per slice through a per-station window, whose size is bounded by the date range.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_DAY, micros_of_day, to_micros
from skyledger.operators.joins import with_hot_key_flag
from skyledger.operators.partitioning import gathered, estimate_row_count
from skyledger.schemas import STATION
from skyledger.session import shuffle_partitions

SLICES_PER_DAY_SETTING = "spark.skyledger.slicesPerDay"


def with_time_slice(
    df: DataFrame, time_col: str = "ts", keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Add ``slice``, a bucket id that increases with time in a series and never spans two dates.

    A typical series gets one slice per day. A hot key, with too many rows for one task, gets at
    least as many slices per year as there are shuffle partitions, so even a single station uses all
    of them. Slices range from whole days on a small cluster to minutes on a very large one.
    """
    spark = df.sparkSession
    default_slices_per_day = math.ceil(shuffle_partitions(spark) / 365)
    slices_per_day = int(
        spark.conf.get(SLICES_PER_DAY_SETTING, str(default_slices_per_day))
    )
    epoch_day = F.unix_date(F.col(time_col).cast("date")).cast("long")
    if slices_per_day == 1:
        return df.withColumn("slice", epoch_day)
    flagged = with_hot_key_flag(df, keys) if keys else df.withColumn("hot", F.lit(True))
    offset = F.when(
        F.col("hot"),
        F.floor(micros_of_day(F.col(time_col)) * slices_per_day / MICROS_PER_DAY),
    )
    return flagged.withColumn(
        "slice", epoch_day * slices_per_day + F.zeroifnull(offset)
    ).drop("hot")


def deduplicate_by_timestamp(readings: DataFrame, *measures: str) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the maximum of each measure.

    Rows in which all ``measures`` are null are dropped.
    """
    return (
        readings.filter(F.coalesce(*measures).isNotNull())
        .groupBy(STATION, "ts")
        .agg(*[F.max(measure).alias(measure) for measure in measures])
        .withColumn("obs_date", F.col("ts").cast("date"))
    )


def with_lag_and_lead(
    series: DataFrame, *value_cols: str, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Add ``previous_<name>`` and ``next_<name>`` columns for ``ts`` and each of ``value_cols``.

    ``series`` must have one row per ``keys`` and ``ts``. Lag and lead work across gaps of any size:
    a slice's first and last rows take theirs from the boundary rows of the other slices.
    """

    def build_lag_lead_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{prefix}_{name}": offset_fn(name).over(window.orderBy("ts"))
            for prefix, offset_fn in (("previous", F.lag), ("next", F.lead))
            for name in ("ts", *value_cols)
        }

    within_slice_cols = build_lag_lead_cols(Window.partitionBy(*keys, "slice"))
    cross_slice_cols = build_lag_lead_cols(Window.partitionBy(*keys))
    windowed = with_time_slice(series).withColumns(within_slice_cols).drop("slice")
    is_boundary = F.col("previous_ts").isNull() | F.col("next_ts").isNull()
    boundary_rows = windowed.filter(is_boundary).withColumns(
        {
            name: F.coalesce(name, fallback)
            for name, fallback in cross_slice_cols.items()
        }
    )
    return windowed.filter(~is_boundary).unionByName(boundary_rows)


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_fn: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add ``before``: ``agg_fn`` applied to ``value_col`` over the group's strictly earlier rows.

    Rows may share a timestamp, and null timestamps sort first. ``agg_fn`` must be able to merge its
    own partial results, as ``sum`` and ``max`` can. Each slice starts with a seed row that holds
    the aggregate of all earlier slices.
    """

    def aggregate_preceding(partition_cols: Sequence[str], order_col: Column) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            order_col.asc_nulls_first()
        )
        return agg_fn(value_col).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )

    sliced = with_time_slice(df, time_col, keys)
    # Both branches read the same columns of ``df``, so Spark computes its shuffle only once.
    other_cols = [
        name for name in df.columns if name not in (*keys, time_col, value_col)
    ]
    seed_rows = (
        sliced.groupBy(*keys, "slice")
        .agg(
            agg_fn(value_col).alias(value_col),
            *[F.min(name).alias(name) for name in other_cols],
        )
        .withColumns(
            {value_col: aggregate_preceding(keys, F.col("slice")), "leads": F.lit(True)}
        )
    )
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    slice_keys = [*keys, "slice"]
    return (
        gathered(seeded, slice_keys, estimate_row_count(df))
        .withColumn(
            "before",
            F.when(
                F.isnotnull(time_col),
                aggregate_preceding(slice_keys, to_micros(F.col(time_col))),
            ),
        )
        .filter(F.isnull("leads"))
        .drop("slice", "leads")
    )


def consecutive_date_group(keys: Sequence[str]) -> Column:
    """Return a group id for each run of consecutive dates; rows must be unique by ``keys`` and date."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return F.unix_date("obs_date") - row_number
