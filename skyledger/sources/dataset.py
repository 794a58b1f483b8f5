"""Read a dataset: a directory of a station network's input tables, stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources import files
from skyledger.sources.readings import dense_stations, scan_readings


@dataclass(frozen=True)
class Dataset:
    """Readers with explicit schemas for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def raw_readings(self) -> DataFrame:
        """Return readings as stored by the collector, with timestamps as strings."""
        return self._read("readings", schemas.RAW_READINGS)

    def readings(self, month: Column | None = None) -> DataFrame:
        """Return typed readings, optionally filtered to one ``year_month``."""
        return scan_readings(self.spark, self.path("readings"), month)

    def dense_stations(self) -> list[int]:
        """Return the IDs of skewed stations, which have too many readings for a single task."""
        return dense_stations(self.spark, self.path("readings"))

    def stations(self) -> DataFrame:
        """Read the station registry, with one row per station. Some stations may be missing."""
        return self._read("stations", schemas.STATIONS)

    def archives(self) -> DataFrame:
        """Read the uploaded logger databases."""
        return self._read("station_archives", schemas.ARCHIVES)

    def daily(self) -> DataFrame:
        """Read the stored daily report."""
        return self._report("stored_daily", schemas.DAILY)

    def calendar(self) -> DataFrame:
        """Read the stored month calendar."""
        return self._report("stored_calendar", schemas.CALENDAR)

    def temp_monthly(self) -> DataFrame:
        """Read the stored monthly temperature report."""
        return self._report("stored_temp_monthly", schemas.TEMP_MONTHLY)

    def rain_monthly(self) -> DataFrame:
        """Read the stored monthly rain report."""
        return self._report("stored_rain_monthly", schemas.RAIN_MONTHLY)

    def sun_monthly(self) -> DataFrame:
        """Read the stored monthly sunshine report."""
        return self._report("stored_sun_monthly", schemas.SUN_MONTHLY)

    def monthly_statistics(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the stored monthly temperature, rain and sunshine reports."""
        return self.temp_monthly(), self.rain_monthly(), self.sun_monthly()

    def _report(self, table_name: str, schema: StructType) -> DataFrame:
        """Read a report, or return an empty DataFrame if the dataset exists but lacks it."""
        if files.exists(self.spark, self.folder) and not files.exists(
            self.spark, self.path(table_name)
        ):
            return files.empty(self.spark, schema)
        return self._read(table_name, schema)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return files.read_with_schema(self.spark, self.path(table_name), schema)
