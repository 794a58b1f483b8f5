"""The command line: ``skyledger COMMAND``, or ``spark-submit skyledger/__main__.py COMMAND``."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.catalog import all_queries
from skyledger.functions.periods import last_finished_month
from skyledger.models import forecasts
from skyledger.plans import daily_jobs, handover, migration, monthly_jobs, transfer
from skyledger.plans.catch_up import catch_up_daily, catch_up_monthly
from skyledger.plans.rebuild import REPORTS, rebuild_report
from skyledger.rules import Rules
from skyledger.session import build_session
from skyledger.sources import files, leftovers
from skyledger.sources.archives import LOGGER_TABLE, read_archive_files
from skyledger.sources.dataset import Dataset
from skyledger.sources.readings import dense_stations, scan_readings
from skyledger.sources.store import ReportStore
from skyledger.streaming.current_conditions import CurrentConditions
from skyledger.streaming.daily_close import DailyClose
from skyledger.streaming.frost_episodes import FrostEpisodes
from skyledger.streaming.ingest import AllReadings, DistinctReadings
from skyledger.streaming.job import read_raw_stream
from skyledger.streaming.monthly_refresh import MonthlyRefresh
from skyledger.streaming.regional_window import RegionalWindow
from skyledger.streaming.silent_stations import SilentStations
from skyledger.streaming.threshold_alerts import ThresholdAlerts

# Each streaming job, with the schema of the static table that it needs, if any.
STREAMS = {
    "monthly-refresh": (MonthlyRefresh, None),
    "daily-close": (DailyClose, None),
    "ingest": (AllReadings, None),
    "distinct-readings": (DistinctReadings, None),
    "current-conditions": (CurrentConditions, None),
    "threshold-alerts": (ThresholdAlerts, schemas.TEMP_MONTHLY),
    "frost-episodes": (FrostEpisodes, None),
    "regional-window": (RegionalWindow, schemas.STATIONS),
    "silent-stations": (SilentStations, None),
}

OPTIONS = {
    "--source": {"required": True, "help": "the Parquet table or folder to read"},
    "--store": {"required": True, "help": "the folder of the report tables"},
    "--target": {"required": True, "help": "the folder to write"},
    "--dataset": {
        "required": True,
        "help": "a folder of input tables, each NAME.parquet",
    },
    "--run-date": {
        "type": datetime.date.fromisoformat,
        "help": "YYYY-MM-DD; today by default",
    },
    "--legacy": {
        "action": "store_true",
        "help": "reproduce the defects of legacy tables",
    },
    "--repair-late": {
        "action": "store_true",
        "help": "also revise final figures that changed",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable time"},
    "--files": {
        "action": "store_true",
        "help": "the source holds station_id=N/*.sqlite files",
    },
    "--logger-table": {
        "default": LOGGER_TABLE,
        "help": "the table inside each archive",
    },
    "--inbox": {"required": True, "help": "the folder in which reading files arrive"},
    "--static-table": {
        "help": "the register, or for alerts the monthly temperature report"
    },
    "--interval": {
        "help": 'such as "5 minutes"; by default the job stops once caught up'
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--by-table": {
        "action": "store_true",
        "help": "give totals instead of single files",
    },
    "--model": {"required": True, "help": "the folder of a forecast model"},
    "--output": {
        "help": "a new folder for the result as Parquet; by default its start is shown"
    },
}


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn raw readings into a typed table that later jobs can prune by month."""
    raw = files.read_with_schema(spark, options.source, schemas.RAW_READINGS)
    transfer.ingest_readings(raw, options.target, options.strict)


def import_archives(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import the readings in loggers' SQLite files."""
    if options.files:
        archives = read_archive_files(spark, options.source)
    else:
        archives = files.read_with_schema(spark, options.source, schemas.ARCHIVES)
    transfer.import_station_archives(archives, options.target, options.logger_table)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all readings to a new folder, in one ascending time order."""
    transfer.export_by_time(scan_readings(spark, options.source), options.target)


def export_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each station's five reports as one SQLite file."""
    store = ReportStore(spark, options.store)
    stored = {name: store.table(name).read() for name in handover.REPORT_LAYOUTS}
    handover.export_station_reports(stored, options.target)


def import_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the reports in stations' SQLite files, and list the broken files."""
    store = ReportStore(spark, options.store)
    _write_or_show(migration.import_station_reports(options.source, store), options)


def list_leftovers(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files that killed writes have left in a store."""
    inspect_store = (
        leftovers.summarise_leftovers if options.by_table else leftovers.list_leftovers
    )
    _write_or_show(inspect_store(ReportStore(spark, options.store)), options)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold a stream's amendments into the report tables, for tools that read plain Parquet."""
    ReportStore(spark, options.store).compact()


def load_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a store from a dataset's stored reports."""
    dataset = Dataset(spark, options.dataset)
    store = ReportStore(spark, options.store)
    store.daily.create(dataset.daily())
    store.load_monthly_history(dataset.calendar(), *dataset.monthly_statistics())


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one report over all history, replacing the stored table."""
    readings = scan_readings(spark, options.source)
    store = ReportStore(spark, options.store)
    dense = (
        dense_stations(spark, options.source)
        if options.report == "daily_stats"
        else None
    )
    rebuild_report(options.report, readings, store, dense=dense)


def close_month(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add last month's missing days to the daily table."""
    run_date = _resolve_run_date(options)
    store = ReportStore(spark, options.store)
    readings = scan_readings(spark, options.source, last_finished_month(run_date))
    daily_jobs.close_previous_month(
        readings, store, run_date, Rules(legacy=options.legacy)
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the missing days of all finished months to the daily table."""
    readings = scan_readings(spark, options.source)
    store = ReportStore(spark, options.store)
    dense = dense_stations(spark, options.source)
    daily_jobs.backfill_daily_stats(
        readings, store, _resolve_run_date(options), dense=dense
    )


def update_days(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute every day that has a reading, and keep all other stored days."""
    readings = scan_readings(spark, options.source)
    store = ReportStore(spark, options.store)
    daily_jobs.update_daily_stats(
        readings, store, dense=dense_stations(spark, options.source)
    )


def repair_late_days(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct the days whose readings came after the end of their month."""
    readings = scan_readings(spark, options.source)
    store = ReportStore(spark, options.store)
    daily_jobs.repair_late_days(
        readings, store, dense=dense_stations(spark, options.source)
    )


def refresh_monthly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the monthly data table, the three monthly reports and the calendar."""
    readings = scan_readings(spark, options.source)
    store = ReportStore(spark, options.store)
    monthly_jobs.update_monthly_data(readings, store)
    monthly_jobs.refresh_monthly(readings, store, Rules(legacy=options.legacy))


def catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the monthly tables from a typed table's new files, and list what was done or left."""
    store = ReportStore(spark, options.store)
    actions = catch_up_monthly(options.source, store, repair_late=options.repair_late)
    monthly_jobs.update_monthly_data(
        scan_readings(spark, options.source), store, census=actions
    )
    _write_or_show(actions.filter("action NOT IN ('final', 'unchanged')"), options)


def catch_up_days(spark: SparkSession, options: argparse.Namespace) -> None:
    """Close the finished months from a typed table's new files, and list the days that differed."""
    store = ReportStore(spark, options.store)
    run_date = _resolve_run_date(options)
    days = catch_up_daily(
        options.source, store, run_date, repair_late=options.repair_late
    )
    _write_or_show(days, options)


def train_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a forecast model to all readings, and save it to a new folder."""
    forecasts.train_model(
        options.kind, scan_readings(spark, options.source), options.model
    )


def forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast each station's next day with a saved model."""
    readings = scan_readings(spark, options.source)
    _write_or_show(forecasts.forecast_next_day(readings, options.model), options)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job, schema = STREAMS[options.job]
    if schema and not options.static_table:
        raise SystemExit(f"{options.job} needs --static-table")
    static_tables = (
        [files.read_with_schema(spark, options.static_table, schema)] if schema else []
    )
    feed = read_raw_stream(spark, options.inbox, options.files_per_batch)
    job(spark, options.store, *static_tables).start(
        feed, options.interval
    ).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a dataset."""
    _write_or_show(all_queries()[options.name](spark, options.dataset), options)


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per job, named after its function."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather-station reports."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **OPTIONS[option])
        return added

    command(ingest, "--source", "--target", "--strict")
    command(import_archives, "--source", "--target", "--files", "--logger-table")
    command(export, "--source", "--target")
    command(export_reports, "--store", "--target")
    command(import_reports, "--source", "--store", "--output")
    command(list_leftovers, "--store", "--by-table", "--output")
    command(compact, "--store")
    command(load_history, "--dataset", "--store")
    command(rebuild, "--source", "--store").add_argument("report", choices=REPORTS)
    command(close_month, "--source", "--store", "--run-date", "--legacy")
    command(backfill, "--source", "--store", "--run-date")
    command(update_days, "--source", "--store")
    command(repair_late_days, "--source", "--store")
    command(refresh_monthly, "--source", "--store", "--legacy")
    command(catch_up, "--source", "--store", "--repair-late", "--output")
    command(
        catch_up_days, "--source", "--store", "--run-date", "--repair-late", "--output"
    )
    command(train_forecast, "--source", "--model").add_argument(
        "kind", choices=forecasts.MODELS
    )
    command(forecast, "--source", "--model", "--output")
    stream_options = (
        "--inbox",
        "--store",
        "--static-table",
        "--interval",
        "--files-per-batch",
    )
    command(stream, *stream_options).add_argument("job", choices=STREAMS)
    command(query, "--dataset", "--output").add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in all_queries().items():
            print(f"{name:30}{inspect.getdoc(function)}")
    else:
        options.run(build_session(), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _resolve_run_date(options: argparse.Namespace) -> datetime.date:
    return options.run_date or datetime.date.today()
