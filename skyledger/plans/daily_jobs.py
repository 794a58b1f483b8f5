"""Jobs that keep the daily table current. Each is idempotent and can be restarted at any point.

``dense`` lists the source's skewed stations, if known, which avoids a shuffle in the daily report.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import periods
from skyledger.operators import months
from skyledger.operators.joins import filter_existing_keys, filter_new_keys
from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import DAILY_KEY, STATION_MONTH
from skyledger.sources.files import staging_table
from skyledger.sources.readings import find_skewed_stations, is_partitioned_by_month
from skyledger.sources.store import ReportStore
from skyledger.workspace import ScratchTables, checkpoint


def close_previous_month(
    readings: DataFrame,
    store: ReportStore,
    run_date: datetime.date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert the missing days of the month before ``run_date``, and return the daily table.

    Existing days are never updated. Pass an earlier ``run_date`` to backfill a missed close.

    For an ingested table, only that month is read and skewed stations are detected from its keys.
    Raw files would need a second scan, so every station is pre-aggregated instead.
    """
    month_readings = months.filter_month(
        readings, periods.last_finished_month(run_date)
    )
    skewed_stations = (
        find_skewed_stations(month_readings)
        if is_partitioned_by_month(readings)
        else None
    )
    days = reports.daily_stats(month_readings, rules, skewed_stations)
    with staging_table(days, store.root, "daily_stats") as staged:
        store.daily.insert_if_absent(staged)
    return store.daily.read()


def backfill_daily_stats(
    readings: DataFrame,
    store: ReportStore,
    run_date: datetime.date,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] | None = None,
) -> DataFrame:
    """Insert the missing days of every month finished by ``run_date``, and return those rows.

    Missing days are found from key columns alone. Measures are read only for incomplete months.
    """
    stored_days = store.daily.read()
    eligible_readings = readings.filter(
        F.col("year_month") <= periods.last_finished_month(run_date)
    )
    missing_keys = filter_new_keys(
        eligible_readings.select(*DAILY_KEY).distinct(), stored_days, DAILY_KEY
    )
    backfill_readings = months.filter_by_keys(
        readings, months.distinct_station_months(missing_keys), STATION_MONTH
    )
    new_days = checkpoint(
        filter_new_keys(
            reports.daily_stats(backfill_readings, rules, dense), stored_days, DAILY_KEY
        )
    )
    store.daily.append(new_days)
    return new_days


def update_daily_stats(
    readings: DataFrame,
    store: ReportStore,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] | None = None,
) -> DataFrame:
    """Recompute and upsert every day that has a reading, and return the daily table.

    Unlike a rebuild, this keeps the stored days that the readings do not cover.
    """
    scratch = ScratchTables("days")
    days = scratch.write(reports.daily_stats(readings, rules, dense))
    store.daily.upsert(store.daily.counted(days))
    scratch.drop(store.spark)
    return store.daily.read()


def repair_late_days(
    readings: DataFrame,
    store: ReportStore,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] | None = None,
) -> DataFrame:
    """Recompute and upsert each day with a reading that arrived after its month had ended.

    The monthly close never reprocesses these days. Returns their rows, with an ``action`` column
    indicating whether the day was updated or inserted.
    """
    if rules.legacy:
        raise ValueError("Single days cannot be recomputed under legacy day numbering.")
    late_readings = readings.filter(
        periods.month_key(F.col("received_at")) > F.col("year_month")
    )
    affected_readings = months.filter_by_keys(
        readings, late_readings.select(*DAILY_KEY).distinct(), DAILY_KEY
    )
    repaired = checkpoint(reports.daily_stats(affected_readings, rules, dense))

    stored_days = store.daily.read(months.list_months(repaired))
    updates = filter_existing_keys(repaired, stored_days, DAILY_KEY).withColumn(
        "action", F.lit("update")
    )
    inserts = filter_new_keys(repaired, stored_days, DAILY_KEY).withColumn(
        "action", F.lit("insert")
    )
    # The actions depend on the table's current state, so materialise them before the upsert.
    changes = checkpoint(updates.unionByName(inserts))
    store.daily.upsert(repaired)
    return changes
