"""The report store: a directory containing the tables that the jobs maintain."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.concurrency import run_concurrently
from skyledger.sources.amendments import AmendableTable
from skyledger.sources.tables import ValidatedBatch

_TABLE_SPECS = {
    "daily_stats": (schemas.DAILY, schemas.DAILY_KEY),
    "report_dates": (schemas.CALENDAR, schemas.STATION_MONTH),
    "temp_stats_monthly": (schemas.TEMP_MONTHLY, schemas.STATION_MONTH),
    "rain_stats_monthly": (schemas.RAIN_MONTHLY, schemas.STATION_MONTH),
    "sun_stats_monthly": (schemas.SUN_MONTHLY, schemas.STATION_MONTH),
    "monthly_data": (schemas.MONTHLY_DATA, schemas.STATION_MONTH),
    "readings_census": (schemas.CENSUS, schemas.STATION_MONTH),
    "daily_census": (schemas.CENSUS, schemas.STATION_MONTH),
}
TABLE_NAMES = tuple(_TABLE_SPECS)


class ReportStore:
    """The report tables under ``root``, each partitioned by ``year_month``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.daily = self.table("daily_stats")
        self.calendar = self.table("report_dates")
        self.temp_monthly = self.table("temp_stats_monthly")
        self.rain_monthly = self.table("rain_stats_monthly")
        self.sun_monthly = self.table("sun_stats_monthly")
        self.monthly_data = self.table("monthly_data")
        self.census = self.table("readings_census")
        self.daily_census = self.table("daily_census")

    def table(self, name: str) -> AmendableTable:
        """Return the named table, whether or not it has been created yet."""
        return AmendableTable(self.spark, f"{self.root}/{name}", *_TABLE_SPECS[name])

    @property
    def monthly_statistics(self) -> list[AmendableTable]:
        """The monthly temperature, rain and sunshine tables."""
        return [self.temp_monthly, self.rain_monthly, self.sun_monthly]

    def load_monthly_history(
        self, calendar: DataFrame, temp: DataFrame, rain: DataFrame, sun: DataFrame
    ) -> None:
        """Create the calendar and monthly statistics tables from existing reports."""
        history = zip(
            (self.calendar, *self.monthly_statistics), (calendar, temp, rain, sun)
        )
        run_concurrently(
            self.spark, [partial(table.create, df) for table, df in history]
        )

    def upsert_statistics(self, statistics: DataFrame) -> None:
        """Upsert ``statistics`` into the monthly tables without updating the calendar."""
        stats_batch = self.calendar.checked(statistics)
        run_concurrently(
            self.spark,
            [partial(table.upsert, stats_batch) for table in self.monthly_statistics],
        )

    def upsert_months(
        self, statistics: DataFrame, calendar: DataFrame, version: int | None = None
    ) -> None:
        """Upsert ``statistics`` into the monthly tables, then upsert ``calendar``.

        The calendar is written last because it advances the monthly job's checkpoints. If a run
        fails before then, the next run recomputes the same months. If ``version`` is given, the
        rows are written as :mod:`amendments <skyledger.sources.amendments>`.
        """

        def write(table: AmendableTable, batch: ValidatedBatch) -> None:
            if version is None:
                table.upsert(batch)
            else:
                table.amend(batch, version)

        validations = [
            partial(self.calendar.checked, df) for df in (statistics, calendar)
        ]
        stats_batch, calendar_batch = run_concurrently(self.spark, validations)
        run_concurrently(
            self.spark,
            [partial(write, table, stats_batch) for table in self.monthly_statistics],
        )
        write(self.calendar, calendar_batch)

    def compact(self) -> None:
        """Merge each table's amendments into its base Parquet files."""
        run_concurrently(self.spark, [self.table(name).compact for name in TABLE_NAMES])

    def monthly_overview(self) -> DataFrame:
        """Return the full outer join of the calendar and the monthly statistics tables."""
        join_keys = [schemas.STATION, "year", "month", "year_month"]
        dfs = run_concurrently(
            self.spark,
            [table.read for table in (self.calendar, *self.monthly_statistics)],
        )
        return reduce(lambda left, right: left.join(right, join_keys, "full"), dfs)
