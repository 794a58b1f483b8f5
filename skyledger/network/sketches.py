"""Approximate network-wide statistics from mergeable sketches with known error."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from skyledger.functions.clock import hour_number
from skyledger.functions.periods import split_month_key
from skyledger.network.regions import get_region_members
from skyledger.schemas import INT, LONG, REGION, STATION, STATION_MONTH, struct
from skyledger.sources.tables import Table

LIGHT_SUMMARIES_SCHEMA = struct(
    station_id=LONG, year_month=INT, buckets=MapType(LONG, LONG)
)
# Bucket boundaries grow by 2%, so a bucket's midpoint is within 1% of every value in it.
BUCKET_GROWTH = 1.02
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14


def light_summary_table(spark: SparkSession, root: str) -> Table:
    """Return the table under ``root`` that stores the output of :func:`light_summaries`."""
    return Table(
        spark, f"{root}/light_summaries", LIGHT_SUMMARIES_SCHEMA, STATION_MONTH
    )


def light_summaries(readings: DataFrame) -> DataFrame:
    """Build a log-bucketed histogram of daylight values per station-month, as in DDSketch.

    About 600 buckets cover 1 to 200,000 lux, regardless of the number of readings.
    """
    bucket = F.floor(F.log("lux") / math.log(BUCKET_GROWTH))
    entries = F.sort_array(F.collect_list(F.struct("bucket", "count")))
    return (
        readings.filter(F.col("lux") > 0)
        .groupBy(*STATION_MONTH, bucket.alias("bucket"))
        .count()
        .groupBy(*STATION_MONTH)
        .agg(F.map_from_entries(entries).alias("buckets"))
    )


def merged_light_quantiles(summaries: DataFrame, stations: DataFrame) -> DataFrame:
    """Merge :func:`light_summaries` into percentiles per region and year, accurate to 1%."""
    group_cols = [REGION, "year"]
    cumulative_window = Window.partitionBy(*group_cols).orderBy("bucket")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def estimate_percentile(percent: int) -> Column:
        reaches_rank = 100 * F.col("so_far") >= percent * F.col("n_values")
        return F.pow(BUCKET_GROWTH, F.min(F.when(reaches_rank, F.col("bucket"))) + 0.5)

    return (
        summaries.join(get_region_members(stations), STATION)
        .withColumns(split_month_key(F.col("year_month")))
        .select(*group_cols, F.explode("buckets").alias("bucket", "n"))
        .groupBy(*group_cols, "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "so_far": F.sum("n").over(cumulative_window),
                "n_values": F.sum("n").over(full_window),
            }
        )
        .groupBy(*group_cols, "n_values")
        .agg(
            *[
                estimate_percentile(percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ]
        )
    )


def approx_network_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations and station-hours by month, year and overall.

    Each task shuffles only two HyperLogLog sketches per month; longer periods are their unions.
    """
    distinct_exprs = {
        "n_stations": F.col(STATION),
        "n_station_hours": F.xxhash64(STATION, hour_number(F.col("ts"))),
    }
    monthly_df = readings.groupBy("year", "month").agg(
        F.count("*").alias("n_readings"),
        *[
            F.hll_sketch_agg(expr, REGISTER_BITS).alias(name)
            for name, expr in distinct_exprs.items()
        ],
    )
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )

    def estimate_distinct(name: str) -> Column:
        merged = F.hll_union_agg(name)
        # The estimate of a sketch that was never merged depends on insertion order. A self-union
        # forces the register-based estimator, which is unaffected by order and duplicates.
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *[estimate_distinct(name).alias(name) for name in distinct_exprs],
        )
    )
