"""Streaming job that sessionizes sub-zero readings into frost episodes, which may span midnight."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import from_micros, hours, to_micros
from skyledger.functions.periods import month_key
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import DOUBLE, INT, LONG, STATION, TIME, struct
from skyledger.sources.tables import Table
from skyledger.streaming.job import StreamingJob, is_within_tolerance
from skyledger.workspace import checkpoint

_SPAN_FIELDS = {
    "first_ts": TIME,
    "last_ts": TIME,
    "n_readings": LONG,
    "temp_min": DOUBLE,
}
_BLOCKS_SCHEMA = struct(
    station_id=LONG, block_start=TIME, **_SPAN_FIELDS, year_month=INT
)
_EPISODES_SCHEMA = struct(station_id=LONG, **_SPAN_FIELDS, year_month=INT)


class FrostEpisodes(StreamingJob):
    """Maintains a table of frost episodes, including those still open.

    Spark emits session windows only after they close, so the stream aggregates tumbling windows
    (blocks) instead. A block is as long as the allowed gap, so its readings always belong to one
    episode. Each micro-batch re-merges the blocks from the earliest episode it could have affected.

    The feed must be ordered by ``received_at``. An on-time reading then lags the latest one by at
    most twice the tolerance. The watermark uses that delay, so it evicts state but drops no data.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_hours: int = 4,
        tolerance_hours: int = 24,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        if 24 % gap_hours:
            raise ValueError(
                "gap_hours must divide 24, so that no block spans two months."
            )
        super().__init__(spark, root)
        self.blocks = Table(
            spark, f"{root}/frost_blocks", _BLOCKS_SCHEMA, [STATION, "block_start"]
        )
        # Partition by end month so that open episodes are stored together.
        self.episodes = Table(
            spark, f"{root}/frost_episodes", _EPISODES_SCHEMA, [STATION, "last_ts"]
        )
        self.gap_hours = gap_hours
        self.tolerance_hours = tolerance_hours
        self.rules = rules

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(feed)
            .filter(
                (F.col("temp_c") < self.rules.freezing)
                & is_within_tolerance(self.tolerance_hours)
            )
            # Watermarks need instants, so treat wall-clock time as UTC in any session time zone.
            .withColumn("event_time", F.timestamp_micros(to_micros(F.col("ts"))))
            .withWatermark("event_time", f"{2 * self.tolerance_hours} hours")
            .groupBy(STATION, F.window("event_time", f"{self.gap_hours} hours"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("n_readings"),
                F.min("temp_c").alias("temp_min"),
            )
            .withColumn("block_start", from_micros(F.unix_micros("window.start")))
            .withColumn("year_month", month_key(F.col("first_ts")))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updated_blocks = checkpoint(batch)
        if updated_blocks.isEmpty():
            return
        self.blocks.upsert(updated_blocks)

        lookback_bounds = updated_blocks.select(
            STATION, (F.col("first_ts") - hours(self.gap_hours)).alias("since")
        )
        stale_episodes = checkpoint(
            _read_rows_since(self.episodes, F.col("last_ts"), lookback_bounds)
        )
        start_times = stale_episodes.select(STATION, "first_ts").union(
            updated_blocks.select(STATION, "first_ts")
        )
        blocks = _read_rows_since(
            self.blocks, F.col("first_ts"), start_times.toDF(STATION, "since")
        )
        self.episodes.swap(stale_episodes, checkpoint(self._chain(blocks)))

    def read(self) -> DataFrame:
        return self.episodes.read().drop("year_month")

    def _chain(self, blocks: DataFrame) -> DataFrame:
        station_window = Window.partitionBy(STATION).orderBy("first_ts")
        gap = F.col("first_ts") - F.lag("last_ts").over(station_window)
        return (
            blocks.withColumn("after_gap", gap > hours(self.gap_hours))
            .withColumn("episode", F.count_if("after_gap").over(station_window))
            .groupBy(STATION, "episode")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n_readings").alias("n_readings"),
                F.min("temp_min").alias("temp_min"),
            )
            .withColumn("year_month", month_key(F.col("last_ts")))
        )


def _read_rows_since(table: Table, ts_col: Column, start_times: DataFrame) -> DataFrame:
    """Read the rows whose ``ts_col`` is at or after their station's earliest ``since``.

    The table must be partitioned by the month of ``ts_col``.
    """
    first_month = start_times.agg(month_key(F.min("since"))).first()[0]
    earliest_by_station = start_times.groupBy(STATION).agg(
        F.min("since").alias("since")
    )
    recent_df = table.read().filter(F.col("year_month") >= first_month)
    return recent_df.join(earliest_by_station, STATION).filter(ts_col >= F.col("since"))
