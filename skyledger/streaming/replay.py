"""Replay of historical data through a streaming job, for backfills and testing."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_HOUR, from_micros, hour_number
from skyledger.streaming.job import StreamingJob, read_raw_stream


def replay(
    raw_df: DataFrame,
    job: StreamingJob,
    inbox: str,
    deliveries: int = 2,
    live_hours: int = 0,
) -> DataFrame:
    """Replay all of ``raw_df`` through ``job`` in arrival order and return the job's result.

    Rows are written to ``inbox`` unchanged, in ``deliveries`` batches that cover equal ranges of
    ``received_at``. The last ``live_hours`` non-empty hours are instead written one at a time, as
    in production. The job stops after each batch and resumes from its checkpoint for the next, like
    a scheduled run. Afterwards it can continue with live files in the same inbox.
    """
    received_at = F.col("received_at")
    first_hour, last_hour = raw_df.agg(
        hour_number(F.min(received_at)), hour_number(F.max(received_at))
    ).first()
    if first_hour is None:
        return job.read()
    hours_df = (
        raw_df.filter(received_at.isNotNull())
        .select(hour_number(received_at).alias("hour"))
        .distinct()
    )
    live_starts = sorted(
        row.hour for row in hours_df.orderBy(F.desc("hour")).take(live_hours)
    )
    backfill_starts = [
        first_hour + math.ceil(n * (last_hour - first_hour + 1) / deliveries)
        for n in range(deliveries)
    ]
    boundaries = [
        *(min([hour, *live_starts]) for hour in backfill_starts),
        *live_starts,
        last_hour + 1,
    ]
    for start, end in pairwise(
        from_micros(F.lit(hour * MICROS_PER_HOUR)) for hour in boundaries
    ):
        raw_df.filter((received_at >= start) & (received_at < end)).write.mode(
            "append"
        ).parquet(inbox)
        job.start(read_raw_stream(job.spark, inbox)).awaitTermination()
    return job.read()
