"""Streaming temperature aggregates per region over a sliding one-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.periods import month_key
from skyledger.network.regions import get_region_members
from skyledger.operators import rollups
from skyledger.schemas import DOUBLE, INT, LONG, REGION, STATION, TIME, struct
from skyledger.sources.amendments import AmendableTable
from skyledger.streaming.job import StreamingJob, is_within_tolerance
from skyledger.streaming.state import merge_batch_aggregates

_WINDOW_KEY = [REGION, "window_start"]
_AGGREGATE_FIELDS = {
    "n_temp": LONG,
    "temp_min": DOUBLE,
    "temp_max": DOUBLE,
    "temp_sum": DOUBLE,
}
_WINDOWS_SCHEMA = struct(
    region_id=LONG,
    window_start=TIME,
    **_AGGREGATE_FIELDS,
    batch_id=LONG,
    year_month=INT,
)


class RegionalWindow(StreamingJob):
    """Aggregates on-time temperature readings per region and sliding window, including open windows.

    Each batch is pre-aggregated per station and slide interval. Only those rows are joined to the
    stations table and expanded into overlapping windows, so neither step grows with the sampling rate.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stations: DataFrame,
        slide_hours: int = 6,
        slides_per_window: int = 4,
        tolerance_hours: int = 24,
    ) -> None:
        super().__init__(spark, root)
        self.windows = AmendableTable(
            spark, f"{root}/regional_windows", _WINDOWS_SCHEMA, _WINDOW_KEY
        )
        self.stations = stations
        self.slide = f"{slide_hours} hours"
        self.length = f"{slide_hours * slides_per_window} hours"
        self.tolerance_hours = tolerance_hours

    def prepare(self, feed: DataFrame) -> DataFrame:
        readings = super().prepare(feed)
        valid_df = readings.filter(
            F.isnotnull("temp_c") & is_within_tolerance(self.tolerance_hours)
        )
        return valid_df.withColumn("slide_start", F.window("ts", self.slide).start)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        slide_summaries = (
            rollups.summarise(batch, [STATION, "slide_start"])
            .join(get_region_members(self.stations), STATION)
            .withColumn(
                "window_start", F.window("slide_start", self.length, self.slide).start
            )
            .withColumn("year_month", month_key(F.col("window_start")))
        )
        aggregates = rollups.merge_summaries(
            slide_summaries, [*_WINDOW_KEY, "year_month"]
        )
        merge_functions = {
            name: rollups.SUMMARY_MERGE_FUNCTIONS[name] for name in _AGGREGATE_FIELDS
        }
        merge_batch_aggregates(self.windows, aggregates, merge_functions, batch_id)

    def read(self) -> DataFrame:
        return self.windows.read().select(
            *_WINDOW_KEY,
            F.col("n_temp").alias("n_values"),
            "temp_min",
            "temp_max",
            (F.col("temp_sum") / F.col("n_temp")).alias("temp_avg"),
        )
