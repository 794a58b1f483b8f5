"""Outage detection: when a station stops sending data and when it resumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from skyledger.functions import clock
from skyledger.functions.periods import month_key
from skyledger.schemas import INT, LONG, STATION, TIME, struct
from skyledger.sources.tables import Table
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.state import BatchStateStore
from skyledger.workspace import checkpoint

_SILENCES_SCHEMA = struct(
    station_id=LONG, last_heard=TIME, resumed_at=TIME, year_month=INT
)
_LAST_SEEN_SCHEMA = struct(station_id=LONG, last_heard=TIME, reported=BooleanType())


class SilentStations(StreamingJob):
    """Records an outage as soon as it exceeds ``limit_hours`` and closes it when data resumes.

    Any row counts as a heartbeat, even an unparseable one. The current time is the feed's latest
    ``received_at``, so the feed must be ordered by that column. State is one row per station.
    """

    def __init__(self, spark: SparkSession, root: str, limit_hours: int = 36) -> None:
        super().__init__(spark, root)
        self.silences = Table(
            spark, f"{root}/silences", _SILENCES_SCHEMA, [STATION, "last_heard"]
        )
        self.last_heard = BatchStateStore(
            spark, f"{root}/last_heard", _LAST_SEEN_SCHEMA
        )
        self.limit_hours = limit_hours

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(STATION, "received_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        last_heard = F.col("last_heard")
        resumed_at = F.col("resumed_at")
        gaps = checkpoint(self._pauses(batch, batch_id))
        now_micros = gaps.agg(clock.to_micros(F.max(last_heard))).first()[0]
        gap_end = F.coalesce(
            resumed_at, clock.from_micros(F.lit(now_micros).cast("long"))
        )
        is_outage = gap_end - last_heard > clock.hours(self.limit_hours)

        updates = gaps.filter(is_outage & (resumed_at.isNotNull() | ~F.col("reported")))
        self.silences.upsert(updates.withColumn("year_month", month_key(last_heard)))
        next_state = gaps.filter(resumed_at.isNull()).withColumn("reported", is_outage)
        self.last_heard.hand_on(next_state, batch_id)

    def read(self) -> DataFrame:
        return self.silences.read().drop("year_month")

    def _pauses(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return candidate gaps between time buckets of ``limit_hours``; no outage fits inside one."""
        time_bucket = F.floor(
            clock.hour_number(F.col("received_at")) / self.limit_hours
        )
        bucket_bounds = batch.groupBy(STATION, time_bucket.alias("period")).agg(
            F.min("received_at").alias("first_heard"),
            F.max("received_at").alias("last_heard"),
            F.lit(False).alias("reported"),
        )
        station_window = Window.partitionBy(STATION).orderBy("last_heard")
        return (
            self.last_heard.received_by(batch_id)
            .withColumn("first_heard", F.col("last_heard"))
            .unionByName(bucket_bounds.drop("period"))
            .withColumn("resumed_at", F.lead("first_heard").over(station_window))
        )
