"""Hourly, daily and monthly aggregates of typed readings.

Most statistics come from *summaries*: counts, sums, minima and maxima that merge losslessly from
any grain to a coarser one, or across micro-batches. They are combined on the map side, so a dense
station shuffles no more data than a sparse one, and Spark prunes the columns a query does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import measures, periods
from skyledger.operators.medians import (
    describe_values,
    mark_upper_half,
    median_from_marks,
)
from skyledger.operators.partitioning import gathered, estimate_row_count
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import STATION, STATION_DAY, STATION_HOUR, STATION_MONTH
from skyledger.session import shuffle_partitions

# Maps each summary column to the aggregate function that merges it.
SUMMARY_MERGE_FUNCTIONS = {
    "n_readings": F.sum,
    "n_temp": F.sum,
    "temp_sum": F.sum,
    "temp_min": F.min,
    "temp_max": F.max,
    "mild_majority": F.sum,
    "warmest_cold": F.max,
    "coldest_mild": F.min,
    "rain_qty": F.max,
    "rain_total": F.max,
    "n_lux": F.sum,
    "lux_sum": F.sum,
}
# Lux sum and count per hour of day, which a day summary also needs to derive sunshine hours.
HOURLY_LIGHT_AGGREGATES = {
    f"lux_{agg_name}_{hour}": f"{agg_name}(lux) FILTER (WHERE hour = {hour})"
    for hour in range(24)
    for agg_name in ("sum", "count")
}
# Most digest rows have no light data, so digests pack the hourly aggregates into two arrays.
PACKED_LIGHT_AGGREGATES = {
    f"lux_{agg_name}s": [
        HOURLY_LIGHT_AGGREGATES[f"lux_{agg_name}_{hour}"] for hour in range(24)
    ]
    for agg_name in ("sum", "count")
}
DIGEST_KEY = [*STATION_MONTH, "obs_date", "temp_c"]


def summarise(
    readings: DataFrame,
    keys: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate readings into one summary per group, including any ``extra_aggs``.

    Rain counters reset, so a day's ``rain_qty`` and a month's ``rain_total`` are maxima.
    ``mild_majority``, ``warmest_cold`` and ``coldest_mild`` are used by :func:`is_vegetation_day`.
    """
    return merge_summaries(
        _to_single_reading_summaries(readings, rules), keys, extra_aggs
    )


def _to_single_reading_summaries(readings: DataFrame, rules: Rules) -> DataFrame:
    temp, lux = F.col("temp_c"), F.col("lux")
    is_mild = temp >= rules.vegetation_day
    summary_cols = {
        "n_readings": F.lit(1),
        "n_temp": temp.isNotNull().cast("int"),
        "temp_sum": temp,
        "temp_min": temp,
        "temp_max": temp,
        "mild_majority": F.when(is_mild, 1).when(~is_mild, -1),
        "warmest_cold": F.when(~is_mild, temp),
        "coldest_mild": F.when(is_mild, temp),
        "rain_qty": F.col("rain_day"),
        "rain_total": F.col("rain_month"),
        "n_lux": lux.isNotNull().cast("int"),
        "lux_sum": lux,
    }
    return readings.withColumns(summary_cols)


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge summaries per group, adding ``temp_mean``, ``lux_mean`` and any ``extra_aggs``."""
    merged = summaries.groupBy(*keys).agg(
        *[
            merge_fn(name).alias(name)
            for name, merge_fn in SUMMARY_MERGE_FUNCTIONS.items()
        ],
        *extra_aggs,
    )
    return merged.withColumns(
        {
            "temp_mean": F.try_divide("temp_sum", "n_temp"),
            "lux_mean": F.try_divide("lux_sum", "n_lux"),
        }
    )


def is_vegetation_day(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a day summary's median reaches the vegetation threshold, without sorting.

    This is true if most values are mild (at or above the threshold). On a tie, the median is the
    mean of ``warmest_cold`` and ``coldest_mild``.
    """
    majority = F.col("mild_majority")
    median_on_tie = (F.col("warmest_cold") + F.col("coldest_mild")) / 2
    return F.when(majority != 0, majority > 0).otherwise(
        measures.flag_vegetation_day(median_on_tie, rules)
    )


def summarise_days(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, keys: Sequence[str] = STATION_DAY
) -> DataFrame:
    """Build day summaries that include ``HOURLY_LIGHT_AGGREGATES``.

    One wide row per day shuffles faster than one row per hour.
    """
    return summarise(readings, keys, rules, _hourly_light_aggregates())


def build_monthly_digest(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, n_rows: int | None = None
) -> DataFrame:
    """Aggregate everything the monthly reports need into a digest, in a single pass.

    Rows with an ``obs_date`` are day summaries with ``PACKED_LIGHT_AGGREGATES``. Rows with a
    ``temp_c`` hold that value's count in ``n_temp``, for the median, and are otherwise null, so a
    columnar format stores a digest best. Only readings with a temperature contribute to both row
    types. Digests can be merged with ``DIGEST_MERGE_FUNCTIONS``.

    A digest takes more memory than its readings, so map-side aggregation is avoided. Readings are
    first repartitioned by station-month, and each task holds only the digest of its own partition.
    The partition count is based on ``n_rows`` readings, which is estimated if not given.
    """
    partitioned = gathered(readings, STATION_MONTH, n_rows)
    grain_flags = F.when(F.isnull("temp_c"), F.lit([True])).otherwise(
        F.lit([True, False])
    )
    exploded = _to_single_reading_summaries(partitioned, rules).withColumn(
        "by_day", F.explode(grain_flags)
    )
    is_day_row = F.col("by_day")
    day_cols = ["obs_date", "hour", *SUMMARY_MERGE_FUNCTIONS]
    masked_cols = {
        name: F.when(is_day_row, F.col(name)) for name in day_cols if name != "n_temp"
    }
    masked = exploded.withColumns(
        {**masked_cols, "temp_c": F.when(~is_day_row, F.col("temp_c"))}
    )
    light_aggs = [
        F.expr(
            f"if(obs_date IS NULL, NULL, array({', '.join(hourly_exprs)})) AS {name}"
        )
        for name, hourly_exprs in PACKED_LIGHT_AGGREGATES.items()
    ]
    return merge_summaries(masked, DIGEST_KEY, light_aggs).select(
        *DIGEST_KEY, *DIGEST_MERGE_FUNCTIONS
    )


def _sum_by_hour(name: str) -> Column:
    sums = ", ".join(f"sum({name}[{hour}])" for hour in range(24))
    return F.expr(f"if(count({name}) = 0, NULL, array({sums}))")


DIGEST_MERGE_FUNCTIONS = SUMMARY_MERGE_FUNCTIONS | dict.fromkeys(
    PACKED_LIGHT_AGGREGATES, _sum_by_hour
)


def build_final_digest(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a digest with finalised ``sunshine_hours``, for use when no further merge is needed."""
    return finalise_sunshine_hours(build_monthly_digest(readings, rules), rules)


def finalise_sunshine_hours(
    digest: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace a digest's ``PACKED_LIGHT_AGGREGATES`` columns with each day's ``sunshine_hours``."""
    lux_means = F.zip_with(
        *PACKED_LIGHT_AGGREGATES, lambda total, count: F.try_divide(total, count)
    )
    sunshine = F.when(F.isnotnull("obs_date"), _sunshine_hours(lux_means, rules))
    return digest.withColumn("sunshine_hours", sunshine).drop(*PACKED_LIGHT_AGGREGATES)


def get_temperature_counts(digest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-temperature counts in a stored digest, repartitioned by ``keys``."""
    return gathered(digest.filter(F.col("temp_c").isNotNull()), keys)


def get_day_summaries(digest: DataFrame) -> DataFrame:
    """Return the day summaries in a digest."""
    return digest.filter(F.col("obs_date").isNotNull())


def _hourly_light_aggregates() -> list[Column]:
    return [
        F.expr(f"{agg_expr} AS {name}")
        for name, agg_expr in HOURLY_LIGHT_AGGREGATES.items()
    ]


def merge_day_summaries(days: DataFrame) -> DataFrame:
    """Merge :func:`summarise_days` output from different batches of readings."""
    return merge_summaries(
        days, STATION_DAY, [F.sum(name).alias(name) for name in HOURLY_LIGHT_AGGREGATES]
    )


def with_sunshine(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``sunshine_hours`` to :func:`summarise_days` output, using the hourly mean rule."""
    if "sunshine_hours" in days.columns:
        return days
    lux_means = [
        F.try_divide(f"lux_sum_{hour}", f"lux_count_{hour}") for hour in range(24)
    ]
    return days.withColumn(
        "sunshine_hours", _sunshine_hours(F.array(*lux_means), rules)
    )


def _sunshine_hours(lux_means: Column, rules: Rules) -> Column:
    # Inlining the rule 24 times would make the generated method too long for the JIT compiler.
    sunny_hours = F.filter(
        lux_means, lambda mean: measures.flag_sunshine_by_mean(mean, rules) == 1
    )
    return F.size(sunny_hours)


def roll_up_days_to_months(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up day summaries to month summaries, with counts of climate days and rainy days.

    ``sunshine_hours`` is also summed if the column is present.
    """
    return _roll_up_days(
        days.withColumn("year_month", periods.month_key(F.col("obs_date"))), rules
    )


def summarise_months(digest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up a digest like :func:`roll_up_days_to_months`, adding the exact median as ``temp_med``.

    The rollup runs in the tasks that built the digest, so the digest is neither written nor shuffled.
    """
    is_temp_row = F.isnotnull("temp_c")
    n_temp = F.col("n_temp")
    count_cols = {
        "weight": F.when(is_temp_row, n_temp),
        "n_temp": F.when(~is_temp_row, n_temp),
    }
    marked = mark_upper_half(
        digest.withColumns(count_cols), STATION_MONTH, "temp_c", "weight"
    )
    return _roll_up_days(marked, rules, median_from_marks().alias("temp_med"))


def _roll_up_days(days: DataFrame, rules: Rules, *extra_aggs: Column) -> DataFrame:
    """Aggregate by station-month. Rows with a null ``obs_date`` are not counted as days."""
    tmax_class = measures.classify_tmax(F.col("temp_max"), rules)
    tmin_class = measures.classify_tmin(F.col("temp_min"), rules)
    is_counted = F.col("counted")
    counts = {
        "observed_days": F.count("obs_date"),
        "desert_days": F.count_if(tmax_class == "desert"),
        "hot_days": F.count_if(tmax_class == "hot"),
        "tropical_nights": F.count_if(tmin_class == "tropical"),
        "summer_days": F.count_if(tmax_class == "summer"),
        "vegetation_days": F.count_if(is_vegetation_day(rules)),
        "frost_days": F.count_if(tmin_class == "frost"),
        "ice_days": F.count_if(tmax_class == "ice"),
        "rainy_days": F.count_if(
            is_counted & measures.flag_rainy_day(F.col("rain_qty"), rules)
        ),
    }
    if "sunshine_hours" in days.columns:
        counts["sunshine_hours"] = F.sum(
            F.when(is_counted, F.col("sunshine_hours")).otherwise(0)
        )

    flagged = days.withColumn(
        "counted", _fits_newest_month() if rules.legacy else F.lit(True)
    )
    count_aggs = [count.alias(name) for name, count in counts.items()]
    return merge_summaries(flagged, STATION_MONTH, [*count_aggs, *extra_aggs])


def _fits_newest_month() -> Column:
    latest_date = F.max("obs_date").over(Window.partitionBy(STATION))
    return F.dayofmonth("obs_date") <= F.dayofmonth(F.last_day(latest_date))


def temperature_statistics(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute count, min, max, unrounded mean and exact median of ``temp_c`` for any group size."""
    return describe_values(rows, keys, "temp_c", weight).select(
        *keys,
        "n_values",
        F.col("lowest").alias("temp_min"),
        F.col("highest").alias("temp_max"),
        F.col("mean").alias("temp_avg"),
        F.col("median").alias("temp_med"),
    )


def preaggregate_readings(readings: DataFrame) -> DataFrame:
    """Pre-aggregate the daily report's inputs to one row per station, hour and temperature."""
    return readings.groupBy(*STATION_HOUR, "temp_c").agg(
        F.count("temp_c").alias("n_temp"),
        F.max("rain_day").alias("rain_qty"),
        F.sum("lux").alias("lux_sum"),
    )


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each reading to its own partial aggregate, without a shuffle."""
    return readings.select(
        *STATION_HOUR,
        "temp_c",
        F.isnotnull("temp_c").cast("long").alias("n_temp"),
        F.col("rain_day").alias("rain_qty"),
        F.col("lux").alias("lux_sum"),
    )


def daily_measures_from_partials(
    partials: DataFrame,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Compute the daily report's seven measures, unrounded. ``partials`` may span several batches.

    The median, hourly light sums and daily totals share one shuffle by station and day. The
    ``dense`` stations are salted across all tasks and pre-aggregated in that shuffle, then merged
    per day in a second one. Both are sized for ``n_rows`` partials, which is estimated if not given.
    """
    n_rows = estimate_row_count(partials) if n_rows is None else n_rows
    if not dense:
        return _select_daily_measures(
            _merge_partial_aggregates(partials, STATION_DAY, rules, n_rows), rules
        )

    # Salt by input partition, the only thing that distinguishes duplicate readings. Cast the
    # temperature to string, or Spark would renormalise the double grouping key and shuffle again.
    salt = F.spark_partition_id() % shuffle_partitions(partials.sparkSession)
    salted_key = F.struct("hour", F.col("temp_c").cast("string"), salt)
    salted = partials.withColumn(
        "tally", F.when(F.col(STATION).isin(*dense), salted_key)
    )
    preaggregated = _merge_partial_aggregates(
        salted, [*STATION_DAY, "tally"], rules, n_rows
    ).withColumns(
        {
            "hour": F.col("tally.hour"),
            "sunshine_hours": F.when(
                F.isnull("tally"), F.col("sunshine_hours")
            ).otherwise(0),
        }
    )
    return _select_daily_measures(
        _merge_partial_aggregates(preaggregated, STATION_DAY, rules, n_rows), rules
    )


def daily_measures_from_readings(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] | None = None,
) -> DataFrame:
    """Compute :func:`daily_measures_from_partials` from a single scan of the readings.

    Pre-aggregation costs a shuffle and barely reduces a typical station's rows, so it is skipped
    if the ``dense`` stations are known.
    """
    partials = (
        preaggregate_readings(readings)
        if dense is None
        else to_partial_aggregates(readings).drop("n_temp")
    )
    return daily_measures_from_partials(
        partials, rules, dense or (), estimate_row_count(readings)
    )


def _merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], rules: Rules, n_rows: int
) -> DataFrame:
    """Merge partial aggregates per group, returning the median as ``temp_c``.

    An output row can be merged again if it covers a single hour and temperature, or is the only row
    in its group. Partials without ``n_temp`` are single readings, counted only after the shuffle.
    """
    temp = F.col("temp_c")
    default_cols = {
        "temp_min": temp,
        "temp_max": temp,
        "temp_sum": temp * F.col("n_temp"),
        "sunshine_hours": F.lit(0),
    }
    hourly_sums = [
        F.expr(f"sum(lux_sum) FILTER (WHERE hour = {hour})") for hour in range(24)
    ]
    sunshine = sum(measures.flag_sunshine_by_sum(total, rules) for total in hourly_sums)
    partitioned = gathered(partials, keys, n_rows)
    if "n_temp" not in partials.columns:
        partitioned = partitioned.withColumn("n_temp", temp.isNotNull().cast("long"))
    summary_cols = ("n_temp", "temp_min", "temp_max", "temp_sum", "rain_qty", "lux_sum")
    return (
        mark_upper_half(partitioned, keys, "temp_c", "n_temp")
        .withColumns(
            {
                name: expr
                for name, expr in default_cols.items()
                if name not in partials.columns
            }
        )
        .groupBy(*keys)
        .agg(
            *[SUMMARY_MERGE_FUNCTIONS[name](name).alias(name) for name in summary_cols],
            median_from_marks().alias("temp_c"),
            (F.sum("sunshine_hours") + sunshine).alias("sunshine_hours"),
        )
    )


def _select_daily_measures(totals: DataFrame, rules: Rules) -> DataFrame:
    return totals.select(
        *STATION_DAY,
        "temp_min",
        "temp_max",
        F.try_divide("temp_sum", "n_temp").alias("temp_avg"),
        F.col("temp_c").alias("temp_med"),
        "rain_qty",
        measures.lux_to_irradiance(F.zeroifnull("lux_sum"), rules).alias(
            "solar_radiation"
        ),
        "sunshine_hours",
    )


def hourly_light(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate light per station and hour, with a flag for each of the two sunshine rules."""
    lux_sum = F.coalesce("lux_sum", F.lit(0.0))
    lux_mean = F.col("lux_mean")
    return summarise(readings, STATION_HOUR).select(
        *STATION_HOUR,
        F.col("n_lux").alias("n_values"),
        lux_sum.alias("lux_sum"),
        lux_mean,
        measures.lux_to_irradiance(lux_mean, rules).alias("irradiance"),
        measures.flag_sunshine_by_sum(lux_sum, rules).alias("sunny_by_sum"),
        measures.flag_sunshine_by_mean(lux_mean, rules).alias("sunny_by_mean"),
    )


def daily_solar(light: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up :func:`hourly_light` to daily radiation and sunshine hours (hourly sum rule)."""
    return light.groupBy(*STATION_DAY).agg(
        measures.lux_to_irradiance(F.sum("lux_sum"), rules).alias("solar_radiation"),
        F.sum("sunny_by_sum").alias("sunshine_hours"),
    )


def classify_days(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label each station-day with the climate classes that the monthly reports count."""
    return summarise(readings, STATION_DAY, rules).select(
        *STATION_DAY,
        measures.classify_tmax(F.col("temp_max"), rules).alias("tmax_class"),
        measures.classify_tmin(F.col("temp_min"), rules).alias("tmin_class"),
        is_vegetation_day(rules).alias("vegetation_day"),
        measures.flag_rainy_day(F.col("rain_qty"), rules).alias("rainy_day"),
    )
