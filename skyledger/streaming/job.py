"""Shared streaming logic: reading the feed, starting a job and resuming from a checkpoint."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import clock
from skyledger.schemas import RAW_READINGS
from skyledger.sources import files
from skyledger.sources.readings import to_typed_readings


def read_raw_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw readings from the Parquet files that arrive in ``inbox``, oldest file first."""
    reader = spark.readStream.schema(RAW_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


class StreamingJob(ABC):
    """Base class for jobs that store their tables and streaming checkpoint under ``root``.

    On restart, Spark retries the batch that was in progress, so :meth:`write_batch` must be
    idempotent, even after a partial write.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.checkpoint_path = f"{root}/_checkpoints/{type(self).__name__}"

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write_batch`."""
        return to_typed_readings(feed)

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With no ``interval`` (e.g. "5 minutes"), stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_path)
            .foreachBatch(self._receive)
            .trigger(**trigger)
            .start()
        )

    def _receive(self, batch: DataFrame, batch_id: int) -> None:
        # Table writes rely on adaptive query execution, which is disabled in a stateful query's
        # session. A union uses its left side's session, so this rebinds the batch to the job's.
        self.write_batch(files.empty(self.spark, batch.schema).union(batch), batch_id)


def is_within_tolerance(tolerance_hours: int) -> Column:
    """Return whether a typed reading arrived within the tolerance before or after its event time."""
    return F.abs(F.col("received_at") - F.col("ts")) <= clock.hours(tolerance_hours)
