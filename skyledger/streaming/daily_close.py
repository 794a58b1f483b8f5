"""Streaming job that publishes the daily report as each day closes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import clock
from skyledger.operators import rollups
from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import DATE, DOUBLE, INT, LONG, STATION, struct
from skyledger.sources.readings import find_skewed_stations
from skyledger.sources.store import ReportStore
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.state import BatchStateStore
from skyledger.workspace import checkpoint

_PARTIAL_AGGREGATES_SCHEMA = struct(
    station_id=LONG,
    obs_date=DATE,
    hour=INT,
    temp_c=DOUBLE,
    n_temp=LONG,
    rain_qty=DOUBLE,
    lux_sum=DOUBLE,
)


class DailyClose(StreamingJob):
    """Appends each day once, ``delay_hours`` after it ends, and drops readings that arrive later.

    Days close based on ingestion time (``received_at``), and the feed must be ordered by it. With
    an event-time watermark, one logger with a fast clock could close the day for every station.
    State between micro-batches holds only the partial aggregates of open days.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        delay_hours: int = 24,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root)
        self.daily = ReportStore(spark, root).daily
        self.open_days = BatchStateStore(
            spark, f"{root}/open_days", _PARTIAL_AGGREGATES_SCHEMA
        )
        self.delay_hours = delay_hours
        self.rules = rules

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            super().prepare(feed).withColumn("first_open_day", self._first_open_day())
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        epoch_day = F.unix_date("obs_date")
        on_time_df = batch.filter(epoch_day >= F.col("first_open_day"))
        state_df = self.open_days.received_by(batch_id)

        max_first_open_day = F.max("first_open_day").alias("first_open_day")
        station_stats = checkpoint(
            batch.groupBy(STATION).agg(
                max_first_open_day, F.count("*").alias("n_readings")
            )
        )
        first_open_day, n_readings = station_stats.agg(
            max_first_open_day, F.sum("n_readings")
        ).first()
        if first_open_day is not None:
            # Pre-aggregation only helps for rows kept in state; closed days are shuffled directly.
            closed_df = state_df.unionByName(
                rollups.to_partial_aggregates(on_time_df)
            ).filter(epoch_day < first_open_day)
            skewed_stations = find_skewed_stations(station_stats, "n_readings")
            n_rows = n_readings + state_df.count()
            daily_stats = reports.daily_stats_from_partials(
                closed_df, self.rules, skewed_stations, n_rows
            )
            self.daily.insert_if_absent(daily_stats)
            state_df, on_time_df = (
                df.filter(epoch_day >= first_open_day) for df in (state_df, on_time_df)
            )
        self.open_days.hand_on(
            state_df.unionByName(rollups.preaggregate_readings(on_time_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self.daily.read()

    def _first_open_day(self) -> Column:
        """Return the earliest day still open at ``received_at``, as days since the Unix epoch."""
        return F.unix_date(
            (F.col("received_at") - clock.hours(self.delay_hours)).cast("date")
        )
