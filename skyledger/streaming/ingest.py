"""Streaming ingestion of the feed into a typed table, with or without deduplication."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.concurrency import run_concurrently
from skyledger.operators.joins import join_lookup
from skyledger.operators.partitioning import repartition_by_key_range
from skyledger.schemas import INT, LONG, MEASURE_COLUMNS, MEASURES, STATION, TIME
from skyledger.sources.readings import to_typed_readings, get_unparseable_rows
from skyledger.sources.readings_table import ReadingsTable
from skyledger.sources.tables import Table
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.state import MONTH_BATCH_PARTITION_COLUMNS, with_batch_id
from skyledger.workspace import checkpoint

_QUARANTINE_SCHEMA = schemas.extend(schemas.RAW_READINGS, batch_id=LONG)
_ALL_READINGS_SCHEMA = schemas.extend(schemas.READINGS, batch_id=LONG)
# Parquet statistics on the day number let a batch skip the files of other days.
_DISTINCT_READINGS_SCHEMA = schemas.struct(
    station_id=LONG, ts=TIME, **MEASURE_COLUMNS, day_number=INT, year_month=INT
)
_READING_COLUMNS = [STATION, "ts", *MEASURES]
_STATION_DAY_KEY = [STATION, "year_month", "day_number"]
# A batch with more dates than this scans its month partitions without file skipping.
_MAX_FILTER_DATES = 1000


class _BaseIngestJob(StreamingJob):
    """Quarantines rows with an unparseable timestamp, unchanged, and stores the valid rows."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        super().__init__(spark, root)
        self.path = f"{root}/{name}"
        self.quarantine = Table(
            spark,
            f"{self.path}_quarantine",
            _QUARANTINE_SCHEMA,
            [STATION],
            partition_by=["batch_id"],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        unparseable_df = with_batch_id(get_unparseable_rows(batch), batch_id)
        store_readings = partial(self._store, to_typed_readings(batch), batch_id)
        run_concurrently(
            self.spark,
            [store_readings, partial(self.quarantine.put_batch, unparseable_df)],
        )

    @abstractmethod
    def _store(self, readings: DataFrame, batch_id: int) -> None: ...


class AllReadings(_BaseIngestJob):
    """Appends every reading to ``feed_readings``, which the batch jobs can use as their source.

    Unlike the batch ingest, this is incremental: a run reads only files added since the last run.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "feed_readings")
        self.readings = ReadingsTable(
            spark,
            self.path,
            _ALL_READINGS_SCHEMA,
            [STATION, "ts"],
            MONTH_BATCH_PARTITION_COLUMNS,
        )

    def read(self) -> DataFrame:
        return self.readings.read().drop("batch_id")

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        self.readings.put_batch(with_batch_id(readings, batch_id))


class DistinctReadings(_BaseIngestJob):
    """Appends deduplicated readings to ``distinct_readings``, however late duplicates arrive.

    ``dropDuplicates`` would have to keep every reading ever seen as streaming state. Instead, each
    batch is deduplicated against the target table, restricted to the batch's station-days.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "distinct_readings")
        self.readings = Table(
            spark, self.path, _DISTINCT_READINGS_SCHEMA, _READING_COLUMNS
        )

    def read(self) -> DataFrame:
        return self.readings.read().select(*_READING_COLUMNS)

    def stored_beside(self, incoming_df: DataFrame) -> DataFrame:
        """Return the stored readings for the station-days that occur in ``incoming_df``."""
        batch_keys = checkpoint(incoming_df.select(*_STATION_DAY_KEY).distinct())
        stored_df = self.readings.read(self.readings.partitions_of(batch_keys))
        dates = batch_keys.select("day_number").distinct().take(_MAX_FILTER_DATES + 1)
        if len(dates) <= _MAX_FILTER_DATES:
            stored_df = stored_df.filter(
                F.col("day_number").isin([row.day_number for row in dates])
            )
        # Dropping days after the last stored one usually makes the lookup small enough to broadcast.
        last_stored_day = stored_df.agg(F.max("day_number")).first()[0]
        batch_keys = batch_keys.filter(F.col("day_number") <= F.lit(last_stored_day))
        # A struct key makes the join null-safe, so null station IDs match.
        join_key = F.struct(*_STATION_DAY_KEY).alias("station_day")
        stored_df = stored_df.select("*", join_key)
        batch_keys = batch_keys.select(join_key)
        return join_lookup(
            stored_df, batch_keys, ["station_day"], "ts", "left_semi"
        ).drop("station_day")

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        with_day_number = readings.withColumn("day_number", F.unix_date("obs_date"))
        incoming_df = with_day_number.select(*_DISTINCT_READINGS_SCHEMA.names)
        daily_counts = checkpoint(incoming_df.groupBy(*_STATION_DAY_KEY).count())
        stored_df = self.stored_beside(daily_counts).withColumn("stored", F.lit(True))
        combined_df = stored_df.unionByName(
            incoming_df.withColumn("stored", F.lit(False))
        )
        # A single shuffle deduplicates both within the batch and against stored readings, and
        # leaves the remaining rows in the table's file order.
        new_df = (
            repartition_by_key_range(
                combined_df,
                ["year_month", STATION, "ts"],
                daily_counts.agg(F.sum("count")).first()[0] or 0,
            )
            .groupBy(*_DISTINCT_READINGS_SCHEMA.names)
            .agg(F.bool_or("stored").alias("stored"))
            .filter(~F.col("stored"))
        )
        self.readings.append(new_df, ranged=True)
