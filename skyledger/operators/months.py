"""Calendar operators: month filters, report checkpoints and day numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import periods
from skyledger.operators import pruning
from skyledger.operators.joins import join_lookup
from skyledger.schemas import STATION, STATION_MONTH
from skyledger.sources.readings import is_partitioned_by_month
from skyledger.workspace import checkpoint


def filter_month(df: DataFrame, year_month: Column) -> DataFrame:
    """Keep one calendar month; on a partitioned table only that month is read."""
    return df.filter(F.col("year_month") == year_month)


def filter_day_range(df: DataFrame, n_days: Column) -> DataFrame:
    """Keep days 1 to ``n_days`` of each month."""
    return df.filter(F.col("day").between(1, n_days))


def with_period_columns(df: DataFrame, year_month: Column) -> DataFrame:
    """Add the ``year``, ``month`` and ``year_month`` columns that every report row starts with."""
    return df.withColumns(
        {**periods.split_month_key(year_month), "year_month": year_month}
    )


def distinct_station_months(df: DataFrame) -> DataFrame:
    """Return the distinct station-months in ``df``."""
    return df.select(*STATION_MONTH).distinct()


def list_months(df: DataFrame) -> list[int]:
    """Collect the sorted distinct ``year_month`` values: at most twelve a year at any data size."""
    return sorted(
        row.year_month for row in df.select("year_month").distinct().collect()
    )


def filter_by_keys(
    readings: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the readings whose station-month or station-day appears in ``keys_df``.

    On an ingested table, the scan prunes other months' partitions and unneeded station id ranges.
    """
    keys_df = checkpoint(keys_df.select(*join_keys))
    pruned = readings.filter(F.col("year_month").isin(list_months(keys_df)))
    if is_partitioned_by_month(readings):
        pruned = pruned.filter(pruning.build_station_filter(keys_df))
    return join_lookup(pruned, keys_df, join_keys, spread_by="ts", how="left_semi")


def with_month_flag(
    readings: DataFrame, station_months: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if a reading's station-month is in ``station_months``.

    Each lookup row encodes 64 months of a station as a bitmask. The lookup can therefore still be
    broadcast, avoiding a shuffle of the readings, when one row per station-month would be too large.
    """
    month_number = periods.month_number(F.col("year_month"))
    join_keys = [STATION, "_era"]
    bucket = F.shiftright(month_number, 6)
    bit = F.call_function("shiftleft", F.expr("1L"), month_number % 64)
    lookup = (
        station_months.withColumn("_era", bucket)
        .groupBy(*join_keys)
        .agg(F.bit_or(bit).alias("_months"))
    )
    joined = join_lookup(
        readings.withColumn("_era", bucket),
        lookup,
        join_keys,
        spread_by="ts",
        how="left",
    )
    is_listed = F.zeroifnull("_months").bitwiseAND(bit) != 0
    return joined.select(*readings.columns, is_listed.alias(flag_col))


def get_report_checkpoints(calendar: DataFrame) -> DataFrame:
    """Return each station's latest calendar month, where the monthly job resumes, and its start.

    Checkpoints are per station because a global checkpoint would skip a lagging station's months.
    """
    latest_months = calendar.groupBy(STATION).agg(
        F.max("year_month").alias("checkpoint_month")
    )
    return latest_months.withColumn(
        "checkpoint_start", periods.month_start(F.col("checkpoint_month"))
    )


def is_due() -> Column:
    """Return whether a month joined to :func:`get_report_checkpoints` is due for the monthly job."""
    return F.coalesce(F.col("year_month") >= F.col("checkpoint_month"), F.lit(True))


def count_readings_with_due_flag(
    readings: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return ``n_readings`` and a ``due`` flag for each observed station-month.

    The checkpoints alone cannot bound a scan: they do not cover a new station's historical
    readings, and a station that stopped reporting years ago would pin the lower bound permanently.
    """
    joined = pruning.count_monthly_readings(readings).join(checkpoints, STATION, "left")
    return joined.select(*STATION_MONTH, "n_readings", is_due().alias("due"))


def filter_since_checkpoint(
    readings: DataFrame, checkpoints: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Keep each station's readings since its checkpoint, or all of them if it has no checkpoint.

    Unless ``inclusive``, readings exactly at ``checkpoint_start`` are excluded. On an ingested
    table, finalised months are pruned, and months with few lagging stations are scanned only for
    those stations.
    """
    if is_partitioned_by_month(readings):
        readings = pruning.prune_readings(
            readings, checkpoint(count_readings_with_due_flag(readings, checkpoints))
        )
    joined = with_checkpoint_start(readings, checkpoints)
    return joined.filter(is_since_checkpoint(inclusive)).drop("checkpoint_start")


def with_checkpoint_start(readings: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add the station's ``checkpoint_start``, which is null if it has no checkpoint."""
    checkpoint_starts = checkpoints.select(STATION, "checkpoint_start")
    return join_lookup(
        readings, checkpoint_starts, [STATION], spread_by="ts", how="left"
    )


def is_since_checkpoint(inclusive: bool = True) -> Column:
    """Return the :func:`filter_since_checkpoint` predicate; use after :func:`with_checkpoint_start`."""
    ts, start = F.col("ts"), F.col("checkpoint_start")
    return start.isNull() | (ts >= start if inclusive else ts > start)


def lookup_month_length(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join ``days_in_month`` to daily or monthly rows, dropping months missing from the calendar."""
    return df.join(calendar.select(*STATION_MONTH, "days_in_month"), STATION_MONTH)


def day_ordinal(days: DataFrame) -> DataFrame:
    """Add ``day_ordinal``, which numbers the observed days of each station-month from 1."""
    month_window = Window.partitionBy(*STATION_MONTH).orderBy("day")
    return days.withColumn("day_ordinal", F.row_number().over(month_window))


def year_span(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per station and year, from its first reading to its last reported year."""
    first_year = F.col("first_year")
    last_year = F.col("last_year")
    first_years = readings.groupBy(STATION).agg(F.min("year").alias("first_year"))
    last_years = calendar.groupBy(STATION).agg(F.max("year").alias("last_year"))
    return (
        first_years.join(last_years, STATION)
        .filter(first_year <= last_year)
        .select(
            STATION,
            F.explode(F.sequence(first_year, last_year)).alias("year"),
            first_year,
            last_year,
            (last_year - first_year).alias("span"),
        )
    )
