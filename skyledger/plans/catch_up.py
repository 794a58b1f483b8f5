"""Incremental monthly and daily jobs for an append-only table. Cost scales with the new data.

The standard refresh keeps no state except its checkpoints, so each run scans all historical keys
and recomputes the last month of every inactive station. The standard monthly close recomputes the
whole previous month on every daily run, and never backfills earlier ones. Each job here instead
stores its own :mod:`reading counts <skyledger.sources.census>`, with the number of readings
processed per station-month (``n_reported``) and a hash of the rules used.
"""

import datetime
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.periods import last_finished_month
from skyledger.operators import months, pruning, rollups
from skyledger.operators.joins import filter_changed_rows
from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import DAILY_KEY, STATION, STATION_MONTH
from skyledger.sources import files
from skyledger.sources.census import update_reading_counts
from skyledger.sources.readings import (
    find_skewed_stations,
    has_ingested_schema,
    scan_readings,
)
from skyledger.sources.store import ReportStore
from skyledger.sources.tables import Table
from skyledger.workspace import ScratchTables, checkpoint

# Sentinel rules hash: every day is stored, but some may be stale relative to the readings.
_COMPLETE = -1


def catch_up_monthly(
    source: str,
    store: ReportStore,
    rules: Rules = DEFAULT_RULES,
    repair_late: bool = False,
) -> DataFrame:
    """Incrementally update the monthly tables from the ingested table ``source``.

    The tables end up the same as with ``refresh_monthly``. Keys are read from new files only, and
    measures only for the station-months being computed. With ``repair_late``, these include
    finalised months with late-arriving readings. This job must be the only writer of the store's
    monthly statistics. It is safe to rerun after a failure at any point.

    Returns each observed station-month with its ``n_readings``, how many of them were unprocessed
    before this run (``n_unreported``), and the ``action`` taken:

    - ``computed``: open, and new, changed or last computed with different rules;
    - ``unchanged``: open, but unchanged since the last run;
    - ``final``: before the checkpoint and complete. The first run assumes all months before the
      checkpoint are complete;
    - ``late``: finalised, but has unprocessed readings. It stays ``late`` until it is ``repaired``.
    """
    _validate_inputs(source, store, rules)
    stored_counts = checkpoint(store.census.read())
    calendar = checkpoint(store.calendar.read())
    reading_counts = update_reading_counts(stored_counts, source).join(
        months.get_report_checkpoints(calendar), STATION, "left"
    )
    plan = checkpoint(
        _with_action(
            reading_counts, rules, repair_late, first_run=stored_counts.isEmpty()
        )
    )

    if not plan.filter("due").isEmpty():
        scratch = ScratchTables("months")
        digest = rollups.build_final_digest(_read_due_readings(source, plan), rules)
        summaries = scratch.write(rollups.summarise_months(digest, rules))
        store.upsert_statistics(reports.monthly_statistics(summaries))
        scratch.drop(store.spark)
    # Write order matters: the counts mark the statistics as done, then the calendar finalises months.
    _save_reading_counts(plan, stored_counts, store.census, _hash_rules(rules))
    store.calendar.upsert(filter_changed_rows(reports.report_dates(plan), calendar))

    n_unreported = (F.col("n_readings") - F.col("n_reported")).alias("n_unreported")
    return plan.select(*STATION_MONTH, "n_readings", n_unreported, "action")


def catch_up_daily(
    source: str,
    store: ReportStore,
    run_date: datetime.date,
    rules: Rules = DEFAULT_RULES,
    repair_late: bool = False,
) -> DataFrame:
    """Backfill missing days for all months finished by ``run_date``, from the ingested ``source``.

    Only station-months that have ended or changed since the last run are computed, and skewed
    stations are identified from the reading counts. Existing days are updated only with
    ``repair_late``; the first such run also rechecks the output of earlier runs without it or with
    different rules. No other job may delete days from the table. This job is safe to rerun after a
    failure at any point.

    Returns the computed days that are new or differ from the stored rows, with the ``action`` taken:

    - ``added``: the day was missing and is appended without rewriting any file;
    - ``late``: the stored day has different values and is left unchanged;
    - ``repaired``: the stored day had different values and is overwritten.
    """
    _validate_inputs(source, store, rules)
    stored_counts = checkpoint(store.daily_census.read())
    stored_hash = F.col("rules_hash")
    current_hash = _hash_rules(rules) if repair_late else F.lit(_COMPLETE).cast("long")
    is_processed = (
        stored_hash.eqNullSafe(current_hash) if repair_late else stored_hash.isNotNull()
    )
    is_unchanged = is_processed & F.col("n_readings").eqNullSafe(F.col("n_reported"))
    is_finished = F.col("year_month") <= last_finished_month(run_date)
    plan = checkpoint(
        update_reading_counts(stored_counts, source).withColumn(
            "due", is_finished & ~is_unchanged
        )
    )

    changes = files.empty(
        store.spark, schemas.extend(schemas.DAILY, action=schemas.STRING)
    )
    if due_months := months.list_months(due := plan.filter("due")):
        skewed_stations = find_skewed_stations(due, weight="n_readings")
        days = reports.daily_stats(
            _read_due_readings(source, plan), rules, skewed_stations
        )
        stored_days = store.daily.read(due_months).filter(
            pruning.build_station_filter(due)
        )
        changes = checkpoint(
            _find_changed_days(days, stored_days, "repaired" if repair_late else "late")
        )
        store.daily.append(changes.filter("action = 'added'"))
        if repair_late:
            store.daily.upsert(changes.filter("action = 'repaired'"))
    _save_reading_counts(plan, stored_counts, store.daily_census, current_hash)
    return changes


def _validate_inputs(source: str, store: ReportStore, rules: Rules) -> None:
    if rules.legacy:
        raise ValueError(
            "Legacy figures depend on which readings are computed together."
        )
    if (
        schema := files.read_parquet_schema(store.spark, source)
    ) and not has_ingested_schema(schema):
        raise ValueError(f"{source} is not an ingested table")


def _read_due_readings(source: str, plan: DataFrame) -> DataFrame:
    """Read the due station-months, listing files after counting so no counted file is missed."""
    # Filtering out nulls keeps the station range predicate small enough for the JIT compiler.
    readings = scan_readings(plan.sparkSession, source).filter(F.isnotnull(STATION))
    pruned = pruning.prune_readings(readings, plan)
    return (
        months.with_month_flag(pruned, plan.filter("due"), "due")
        .filter("due")
        .drop("due")
    )


def _find_changed_days(
    days: DataFrame, stored_days: DataFrame, action_if_stored: str
) -> DataFrame:
    values = F.struct(*days.drop(*DAILY_KEY).columns)
    stored_values = F.col("before")
    action = F.when(stored_values.isNull(), "added").otherwise(action_if_stored)
    return (
        days.join(
            stored_days.select(*DAILY_KEY, values.alias("before")), DAILY_KEY, "left"
        )
        .filter(~values.eqNullSafe(stored_values))
        .select(*days.columns, action.alias("action"))
    )


def _with_action(
    reading_counts: DataFrame, rules: Rules, repair_late: bool, first_run: bool
) -> DataFrame:
    """Add the ``action`` column, and a ``due`` flag for the station-months to compute."""
    is_open = months.is_due()
    n_readings = F.col("n_readings")
    n_reported = F.col("n_reported")
    default_n_reported = F.when(~is_open & F.lit(first_run), n_readings).otherwise(0)
    is_unchanged = (
        (F.col("year_month") == F.col("checkpoint_month"))
        & (n_readings == n_reported)
        & (F.col("rules_hash") == _hash_rules(rules))
    )
    action = (
        F.when(is_unchanged, "unchanged")
        .when(is_open, "computed")
        .when(n_readings > n_reported, "repaired" if repair_late else "late")
        .otherwise("final")
    )
    return (
        reading_counts.withColumn(
            "n_reported",
            F.least(F.coalesce(n_reported, default_n_reported), n_readings),
        )
        .withColumn("action", action)
        .withColumn("due", F.col("action").isin("computed", "repaired"))
    )


def _save_reading_counts(
    plan: DataFrame, stored_counts: DataFrame, table: Table, rules_hash: Column
) -> None:
    """Mark the due station-months as processed, overwriting only the partitions that changed."""
    updates = {"n_reported": F.col("n_readings"), "rules_hash": rules_hash}
    updated_counts = plan.withColumns(
        {
            name: F.when(F.col("due"), value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    ).select(*schemas.CENSUS.names)
    if changed_months := months.list_months(
        filter_changed_rows(updated_counts, stored_counts)
    ):
        # Create the directory up front so that even the first write is atomic.
        files.create_directory(table.spark, table.path)
        table.replace_partitions(
            updated_counts.filter(F.col("year_month").isin(changed_months))
        )


def _hash_rules(rules: Rules) -> Column:
    return F.lit(zlib.crc32(repr(rules).encode())).cast("long")
