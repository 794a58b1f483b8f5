"""Entry points that run the data quality checks on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import clipping, feed, gauges, stored, thermometers
from skyledger.sources.dataset import Dataset
from skyledger.workspace import new_temp_path


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count unparseable and duplicate timestamps and missing and implausible values per station."""
    dataset = Dataset(spark, folder)
    return feed.reading_quality_report(dataset.raw_readings(), dataset.stations())


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate re-sent readings, keeping the latest received per station and timestamp."""
    return feed.dedupe_readings(Dataset(spark, folder).readings())


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data coverage per station-month, including months that the reports omit."""
    return feed.month_completeness(Dataset(spark, folder).readings())


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages that are long relative to each station's logging interval."""
    return feed.reading_gaps(Dataset(spark, folder).readings())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report late and out-of-order arrivals to help choose the delay before closing a period."""
    return feed.late_arrival_report(Dataset(spark, folder).readings())


def temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated temperature spikes that would produce false extremes."""
    return thermometers.temperature_spikes(Dataset(spark, folder).readings())


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs where a thermometer reported a constant value for at least half a day."""
    return thermometers.stuck_sensor_runs(Dataset(spark, folder).readings())


def checked_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily temperatures after quality control; quarantine rejected points."""
    readings = Dataset(spark, folder).readings()
    return thermometers.checked_daily_temperature(
        readings, new_temp_path(spark, "rejected-points")
    )


def clipped_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly mean temperatures, removing outliers by iterative sigma clipping."""
    return clipping.clipped_monthly_mean(Dataset(spark, folder).readings())


def rain_counter_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose reported rain may be the previous day's because the counter reset late."""
    return gauges.rain_counter_carryover(Dataset(spark, folder).readings())


def rain_counter_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the monthly rain counter with the sum of the daily totals."""
    return gauges.rain_counter_reconciliation(Dataset(spark, folder).readings())


def sunshine_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sunshine rules to explain why daily hours do not sum to the monthly total."""
    return gauges.sunshine_rule_comparison(Dataset(spark, folder).readings())


def stored_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored reports for missing months, wrong month lengths and invalid values."""
    dataset = Dataset(spark, folder)
    return stored.stored_report_audit(
        dataset.calendar(), *dataset.monthly_statistics(), dataset.daily()
    )


def stored_monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored monthly values that differ from those recomputed from the current readings."""
    dataset = Dataset(spark, folder)
    return stored.stored_monthly_drift(
        dataset.readings(), *dataset.monthly_statistics()
    )
