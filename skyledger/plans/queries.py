"""Entry points that run the reports and batch jobs on a dataset folder.

The dataset is read-only. Each job gets a new store in the session's shared folder, seeded with
the dataset's stored reports if the job depends on them.
"""

import datetime
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions import periods
from skyledger.operators import months, rollups
from skyledger.plans import daily_jobs, drills, handover, legacy, monthly_jobs, transfer
from skyledger.plans.rebuild import rebuild_report
from skyledger.schemas import MEASURES, STATION
from skyledger.sources.dataset import Dataset
from skyledger.sources.readings import scan_readings
from skyledger.sources.store import ReportStore
from skyledger.workspace import new_temp_path

DEFAULT_RUN_DATE = datetime.date(2024, 3, 15)
DEFAULT_FIRST_RUN_DATE = datetime.date(2023, 12, 16)


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily report over all history."""
    dataset = Dataset(spark, folder)
    store = _create_temp_store(spark)
    return rebuild_report(
        "daily_stats", dataset.readings(), store, dense=dataset.dense_stations()
    )


def temp_stats_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly temperature report over all history."""
    readings = Dataset(spark, folder).readings()
    return rebuild_report("temp_stats_monthly", readings, _create_temp_store(spark))


def rain_stats_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly rain report over all history."""
    readings = Dataset(spark, folder).readings()
    return rebuild_report("rain_stats_monthly", readings, _create_temp_store(spark))


def sun_stats_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly sunshine report over all history."""
    readings = Dataset(spark, folder).readings()
    return rebuild_report("sun_stats_monthly", readings, _create_temp_store(spark))


def report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored calendar after adding newly observed months and fixing month lengths."""
    dataset = Dataset(spark, folder)
    store = _create_temp_store(spark)
    store.calendar.create(dataset.calendar())
    return monthly_jobs.update_calendar(dataset.readings(), store)


def monthly_data_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of reading, value and day counts per station-month."""
    return monthly_jobs.update_monthly_data(
        Dataset(spark, folder).readings(), _create_temp_store(spark)
    )


def close_previous_month(
    spark: SparkSession, folder: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the stored daily table after inserting the previous month's missing days."""
    dataset = Dataset(spark, folder)
    store = _create_temp_store(spark)
    store.daily.create(dataset.daily())
    readings = dataset.readings(periods.last_finished_month(run_date))
    return daily_jobs.close_previous_month(readings, store, run_date)


def ingest_and_close(
    spark: SparkSession, folder: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily close as in production, scanning one month of an ingested table."""
    dataset = Dataset(spark, folder)
    store = _create_temp_store(spark)
    store.daily.create(dataset.daily())
    return daily_jobs.close_previous_month(_ingest_and_scan(dataset), store, run_date)


def backfill_daily_stats(
    spark: SparkSession, folder: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill the stored daily table for all completed months and return the inserted rows."""
    dataset = Dataset(spark, folder)
    store, dense_stations = _prepare_daily_job(dataset)
    return daily_jobs.backfill_daily_stats(
        dataset.readings(), store, run_date, dense=dense_stations
    )


def repair_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Correct stored days whose readings arrived after month end and return the corrected rows."""
    dataset = Dataset(spark, folder)
    store, dense_stations = _prepare_daily_job(dataset)
    return daily_jobs.repair_late_days(dataset.readings(), store, dense=dense_stations)


def recover_failed_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery: return the daily table after a failed replace and after a resumed upsert."""
    dataset = Dataset(spark, folder)
    store, dense_stations = _prepare_daily_job(dataset)
    return drills.recover_failed_writes(dataset.readings(), store, dense_stations)


def refresh_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the calendar and monthly tables from each station's checkpoint and return them."""
    dataset = Dataset(spark, folder)
    store = _create_temp_store(spark)
    store.load_monthly_history(dataset.calendar(), *dataset.monthly_statistics())
    monthly_jobs.refresh_monthly(dataset.readings(), store)
    return store.monthly_overview()


def ingest_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly refresh as in production, reading an ingested table incrementally."""
    dataset = Dataset(spark, folder)
    store = _create_temp_store(spark)
    store.load_monthly_history(dataset.calendar(), *dataset.monthly_statistics())
    monthly_jobs.refresh_monthly(_ingest_and_scan(dataset), store)
    return store.monthly_overview()


def ingest_and_list_due(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings since each station's checkpoint, using a pruned scan of an ingested table."""
    dataset = Dataset(spark, folder)
    checkpoints = months.get_report_checkpoints(dataset.calendar())
    pending_readings = months.filter_since_checkpoint(
        _ingest_and_scan(dataset), checkpoints
    )
    return pending_readings.select(STATION, "ts", *MEASURES)


def refresh_reads(spark: SparkSession, folder: str) -> DataFrame:
    """List the months the next monthly refresh would read fully, read for some stations or skip."""
    dataset = Dataset(spark, folder)
    return monthly_jobs.refresh_reads(dataset.readings(), dataset.calendar())


def refresh_monthly_restart(
    spark: SparkSession,
    folder: str,
    first_run_date: datetime.date = DEFAULT_FIRST_RUN_DATE,
) -> DataFrame:
    """Test recovery: run an initial refresh, fail the next after one table write, then retry it."""
    readings = Dataset(spark, folder).readings()
    store = _create_temp_store(spark)
    before_first_run = F.col("received_at") < F.lit(first_run_date.isoformat()).cast(
        "timestamp_ntz"
    )
    monthly_jobs.refresh_monthly(readings.filter(before_first_run), store)

    with suppress(drills.InjectedFailure):
        monthly_jobs.refresh_monthly(
            readings, drills.FaultInjectingStore(spark, store.root, writes=1)
        )

    monthly_jobs.refresh_monthly(readings, store)
    return store.monthly_overview()


def refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the months the next monthly refresh would insert, update or skip."""
    dataset = Dataset(spark, folder)
    return monthly_jobs.refresh_plan(
        dataset.readings(), dataset.calendar(), *dataset.monthly_statistics()
    )


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw readings into a typed, month-partitioned table; quarantine invalid timestamps."""
    raw = Dataset(spark, folder).raw_readings()
    return transfer.ingest_readings(raw, new_temp_path(spark, "ingest"))


def import_station_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Import readings from the uploaded logger databases; quarantine corrupt files."""
    archives = Dataset(spark, folder).archives()
    imported = transfer.import_station_archives(
        archives, new_temp_path(spark, "import")
    )
    return imported.select("archive_id", STATION, "ts", *MEASURES)


def export_station_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five stored reports to one SQLite file per station."""
    dataset = Dataset(spark, folder)
    stored_reports = {
        "daily_stats": dataset.daily(),
        "report_dates": dataset.calendar(),
        "temp_stats_monthly": dataset.temp_monthly(),
        "rain_stats_monthly": dataset.rain_monthly(),
        "sun_stats_monthly": dataset.sun_monthly(),
    }
    return handover.export_station_reports(
        stored_reports, new_temp_path(spark, "station-reports")
    )


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings of all stations, globally sorted by ascending timestamp."""
    return transfer.export_by_time(
        Dataset(spark, folder).readings(), new_temp_path(spark, "export")
    )


def scan_projected(spark: SparkSession, folder: str) -> DataFrame:
    """Select the daily job's input columns: station, zero-padded date parts and three measures."""
    date_parts = periods.date_parts_padded(F.col("ts"))
    readings = Dataset(spark, folder).readings()
    return readings.withColumns(date_parts).select(
        STATION, *date_parts, "temp_c", "rain_day", "lux"
    )


def hourly_light(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate light readings by hour and apply both the daily and monthly sunshine rules."""
    return rollups.hourly_light(Dataset(spark, folder).readings())


def classify_days(spark: SparkSession, folder: str) -> DataFrame:
    """Assign climate classes to each station-day."""
    return rollups.classify_days(Dataset(spark, folder).readings())


def year_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's report years, from its first reading to its last reported year."""
    dataset = Dataset(spark, folder)
    return months.year_span(dataset.readings(), dataset.calendar())


def day_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Map calendar days to the ordinals that legacy daily tables store as the day."""
    return legacy.legacy_day_numbers(Dataset(spark, folder).readings())


def legacy_monthly_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the legacy rules would change the results of the next monthly refresh."""
    dataset = Dataset(spark, folder)
    return legacy.compare_monthly_with_legacy(dataset.readings(), dataset.calendar())


def _create_temp_store(spark: SparkSession) -> ReportStore:
    return ReportStore(spark, new_temp_path(spark, "reports"))


def _ingest_and_scan(dataset: Dataset) -> DataFrame:
    target = new_temp_path(dataset.spark, "ingest")
    transfer.ingest_readings(dataset.raw_readings(), target)
    return scan_readings(dataset.spark, f"{target}/readings")


def _prepare_daily_job(dataset: Dataset) -> tuple[ReportStore, list[int]]:
    """Return a store seeded with the stored daily report, and the dense station IDs."""
    store = _create_temp_store(dataset.spark)
    tasks = [dataset.dense_stations, lambda: store.daily.create(dataset.daily())]
    return store, run_concurrently(dataset.spark, tasks)[0]
