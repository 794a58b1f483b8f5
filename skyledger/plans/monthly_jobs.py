"""The monthly job, its individual stages, and a dry-run preview.

A station's latest calendar month is its checkpoint. The job recomputes that month, which may have
been incomplete, and all later ones. Earlier months are finalised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import periods
from skyledger.operators import months, pruning, rollups
from skyledger.operators.joins import filter_changed_rows
from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import MEASURES, STATION, STATION_MONTH
from skyledger.sources.readings import is_partitioned_by_month
from skyledger.sources.store import ReportStore
from skyledger.workspace import ScratchTables, checkpoint


def refresh_monthly(
    readings: DataFrame, store: ReportStore, rules: Rules = DEFAULT_RULES
) -> None:
    """Upsert the monthly statistics from each station's checkpoint onwards, and then the calendar.

    For an ingested table, a key-only scan determines the calendar and the due station-months, and
    measures are read only for those. Raw files are scanned once. Their finalised months are needed
    only for the calendar: those already in it are filtered out during the scan, and the rest are
    reduced to their keys.
    """
    stored_calendar = checkpoint(store.calendar.read())
    scratch = ScratchTables("months")
    checkpoints = months.get_report_checkpoints(stored_calendar)
    if is_partitioned_by_month(readings):
        observed_months = scratch.write(
            months.count_readings_with_due_flag(readings, checkpoints)
        )
        pruned = pruning.prune_readings(readings, observed_months)
        summaries = scratch.write(_summarise_due_months(pruned, checkpoints, rules))
    else:
        flagged = months.with_month_flag(
            readings, _get_finalised_months(stored_calendar, checkpoints), "settled"
        )
        pending_readings = flagged.filter(~F.col("settled"))
        observed_months = summaries = scratch.write(
            _summarise_due_months(pending_readings, checkpoints, rules)
        )
    calendar_changes = filter_changed_rows(
        reports.report_dates(observed_months), stored_calendar
    )
    store.upsert_months(reports.monthly_statistics(summaries), calendar_changes)
    scratch.drop(store.spark)


def refresh_reads(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the read plan for an ingested table: how much of each month is due and how it is read."""
    return pruning.build_read_plan(
        months.count_readings_with_due_flag(
            readings, months.get_report_checkpoints(calendar)
        )
    )


def update_calendar(readings: DataFrame, store: ReportStore) -> DataFrame:
    """Insert newly observed months, correct stored month lengths, and return the calendar.

    This advances the checkpoints, so use :func:`refresh_monthly` if the store has statistics.
    """
    observed_months = checkpoint(reports.report_dates(readings))
    stored_calendar = store.calendar.read(months.list_months(observed_months))
    store.calendar.upsert(filter_changed_rows(observed_months, stored_calendar))
    return store.calendar.read()


def update_monthly_data(
    readings: DataFrame, store: ReportStore, census: DataFrame | None = None
) -> DataFrame:
    """Create or update the table of data coverage per station-month, and return it.

    Unlike the statistics, it includes late-arriving data, so it shows which finalised months have
    gained readings. Only months whose reading count has changed are read in full. Pass precomputed
    reading counts as ``census`` to skip the counting scan.
    """
    census = pruning.count_monthly_readings(readings) if census is None else census
    changed_months = filter_changed_rows(
        census.select(*STATION_MONTH, "n_readings"), store.monthly_data.read()
    )
    affected_readings = months.filter_by_keys(readings, changed_months, STATION_MONTH)
    store.monthly_data.upsert(reports.monthly_data(affected_readings))
    return store.monthly_data.read()


def refresh_plan(
    readings: DataFrame,
    calendar: DataFrame,
    temp_stats: DataFrame,
    rain_stats: DataFrame,
    sun_stats: DataFrame,
) -> DataFrame:
    """Return whether a refresh would insert, update or skip each observed month in each table."""
    plan = pruning.count_monthly_readings(readings)
    statistics = {"temp": temp_stats, "rain": rain_stats, "sun": sun_stats}
    for name, table in {"calendar": calendar, **statistics}.items():
        existing_keys = table.select(*STATION_MONTH, F.lit(True).alias(f"in_{name}"))
        # Force a sort-merge join: the keys compress so well that Spark would broadcast millions.
        plan = plan.join(existing_keys.hint("merge"), STATION_MONTH, "left")

    def get_upsert_action(name: str) -> Column:
        return F.when(F.col(f"in_{name}"), "update").otherwise("insert")

    return plan.join(months.get_report_checkpoints(calendar), STATION, "left").select(
        *STATION_MONTH,
        "n_readings",
        "checkpoint_start",
        get_upsert_action("calendar").alias("calendar_action"),
        *[
            F.when(months.is_due(), get_upsert_action(name))
            .otherwise("skip")
            .alias(f"{name}_action")
            for name in statistics
        ],
    )


def _get_finalised_months(calendar: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the finalised months whose calendar rows are valid."""
    year = F.col("year")
    month = F.col("month")
    month_key = F.col("year_month")
    is_valid_month = (
        year.between(1, 9999)
        & month.between(1, 12)
        & (year.cast("long") * 100 + month == month_key)
    )
    valid_rows = calendar.filter(
        F.when(is_valid_month, periods.days_in_month(month_key))
        == F.col("days_in_month")
    )
    return valid_rows.join(checkpoints, STATION).filter(~months.is_due())


def _summarise_due_months(
    readings: DataFrame, checkpoints: DataFrame, rules: Rules
) -> DataFrame:
    is_due = months.is_since_checkpoint(inclusive=not rules.legacy)
    masked_columns = [
        F.when(is_due, F.col(name)).alias(name)
        for name in ("obs_date", "hour", *MEASURES)
    ]
    readings_with_checkpoint = months.with_checkpoint_start(readings, checkpoints)
    digest = rollups.build_final_digest(
        readings_with_checkpoint.select(*STATION_MONTH, *masked_columns), rules
    )
    return rollups.summarise_months(digest, rules)
