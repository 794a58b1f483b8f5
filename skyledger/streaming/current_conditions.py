"""Streaming job that tracks each station's latest temperature and running daily statistics."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import DOUBLE, INT, LONG, STATION, TIME, struct
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.tables import Table
from skyledger.streaming.job import StreamingJob

register_pickle_by_value(__name__)

# Number of rows a task buffers before filtering out stale readings.
_PREFILTER_ROW_THRESHOLD = 1_000_000
_CONDITIONS_SCHEMA = struct(
    station_id=LONG,
    last_ts=TIME,
    temp_ts=TIME,
    temp_c=DOUBLE,
    day_min=DOUBLE,
    day_max=DOUBLE,
    day_rain=DOUBLE,
    shard=INT,
)


class CurrentConditions(StreamingJob):
    """Maintains one row per station. Late-arriving readings never revert it to an older state.

    Every column is a maximum over (time, value) pairs, so results are independent of arrival order
    and the streaming state is one row per station. Each micro-batch rewrites only the shards that
    contain its stations. ``shards`` must not change for the lifetime of the table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, shards: int = 8) -> None:
        super().__init__(spark, root)
        self.shards = shards
        self.board = Table(
            spark,
            f"{root}/current_conditions",
            _CONDITIONS_SCHEMA,
            [STATION],
            ["shard"],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        temp = F.col("temp_c")
        latest_temp = F.max(F.when(temp.isNotNull(), F.struct("ts", "temp_c")))

        def max_on_latest_day(value: Column) -> Column:
            return F.max(F.struct("obs_date", value.alias("value")))["value"]

        # A max over structs uses sort-based aggregation, so drop stale readings first.
        readings = (
            super()
            .prepare(feed)
            .select(STATION, "ts", "obs_date", "temp_c", "rain_day")
        )
        return (
            readings.mapInArrow(_without_outdated, readings.schema)
            .groupBy(STATION)
            .agg(
                F.max("ts").alias("last_ts"),
                latest_temp["ts"].alias("temp_ts"),
                latest_temp["temp_c"].alias("temp_c"),
                (-max_on_latest_day(-temp)).alias("day_min"),
                max_on_latest_day(temp).alias("day_max"),
                max_on_latest_day(F.col("rain_day")).alias("day_rain"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.board.upsert(
            batch.withColumn("shard", F.pmod(F.hash(STATION), F.lit(self.shards)))
        )

    def read(self) -> DataFrame:
        return self.board.read().drop("shard")


def _without_outdated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= _PREFILTER_ROW_THRESHOLD:
            yield from _newest(pa.Table.from_batches(buffer)).to_batches()
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield from _newest(pa.Table.from_batches(buffer)).to_batches()


def _newest(readings: pa.Table) -> pa.Table:
    """Keep each station's readings from its latest day or with its latest non-null temperature."""
    temp_ts = pc.if_else(pc.is_valid(readings["temp_c"]), readings["ts"], None)
    by_station = readings.append_column("temp_ts", temp_ts).group_by(
        STATION, use_threads=False
    )
    latest_by_station = by_station.aggregate([("obs_date", "max"), ("temp_ts", "max")])
    latest_per_row = latest_by_station.take(
        pc.index_in(readings[STATION], latest_by_station[STATION])
    )
    is_latest_day = pc.equal(readings["obs_date"], latest_per_row["obs_date_max"])
    return readings.filter(
        pc.or_kleene(is_latest_day, pc.equal(temp_ts, latest_per_row["temp_ts_max"]))
    )
