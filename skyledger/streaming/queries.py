"""Entry points that run each streaming job by replaying a dataset's readings into a new folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.dataset import Dataset
from skyledger.streaming.current_conditions import CurrentConditions
from skyledger.streaming.daily_close import DailyClose
from skyledger.streaming.frost_episodes import FrostEpisodes
from skyledger.streaming.ingest import AllReadings, DistinctReadings
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.monthly_refresh import MonthlyRefresh
from skyledger.streaming.regional_window import RegionalWindow
from skyledger.streaming.replay import replay
from skyledger.streaming.silent_stations import SilentStations
from skyledger.streaming.threshold_alerts import ThresholdAlerts
from skyledger.workspace import new_temp_path


def stream_monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the calendar and monthly reports, however late readings arrive."""
    return _replay_dataset(Dataset(spark, folder), MonthlyRefresh)


def stream_monthly_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the calendar and monthly reports in one batch, then apply two hourly batches."""
    return _replay_dataset(
        Dataset(spark, folder), MonthlyRefresh, deliveries=1, live_hours=2
    )


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's statistics once, 24 hours after the day ends."""
    return _replay_dataset(Dataset(spark, folder), DailyClose)


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest the feed into a typed table for the batch jobs."""
    return _replay_dataset(Dataset(spark, folder), AllReadings)


def stream_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed into a typed, deduplicated table."""
    return _replay_dataset(Dataset(spark, folder), DistinctReadings)


def stream_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Track each station's latest temperature and running daily statistics."""
    return _replay_dataset(Dataset(spark, folder), CurrentConditions)


def stream_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit frost, heat, rain and record-high alerts, each at most once per station and day."""
    dataset = Dataset(spark, folder)
    return _replay_dataset(dataset, ThresholdAlerts, dataset.temp_monthly())


def stream_frost_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group sub-zero readings into episodes that may span midnight."""
    return _replay_dataset(Dataset(spark, folder), FrostEpisodes)


def stream_regional_window(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each region's temperature over a 24-hour window that slides every 6 hours."""
    dataset = Dataset(spark, folder)
    return _replay_dataset(dataset, RegionalWindow, dataset.stations())


def stream_silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect station outages longer than 36 hours and record when they ended."""
    return _replay_dataset(Dataset(spark, folder), SilentStations)


def _replay_dataset(
    dataset: Dataset,
    job_class: type[StreamingJob],
    *static_tables: DataFrame,
    **replay_options: int,
) -> DataFrame:
    job = job_class(
        dataset.spark, new_temp_path(dataset.spark, "stream"), *static_tables
    )
    return replay(dataset.raw_readings(), job, f"{job.root}/inbox", **replay_options)
