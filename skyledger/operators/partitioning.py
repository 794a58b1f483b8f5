"""Repartitioning that scales the partition count with the data to keep task size bounded.

Spark sizes tasks by compressed bytes, but a reading takes twenty times as much memory in a sort or
a hash table. This module therefore sizes tasks by row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import shuffle_partitions
from skyledger.sources import files

ROWS_PER_TASK = 1_500_000
ROWS_PER_TASK_SETTING = "spark.skyledger.taskRows"
# Approximate size of a reading in Parquet. Wider rows only result in more tasks.
_STORED_ROW_BYTES = 5
# Spark's estimate exceeds this threshold when it has no size statistics.
_MAX_BATCH_BYTES = 2**36


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from the input file sizes, falling back to an exact count."""
    return files.estimate_input_bytes(rows) // _STORED_ROW_BYTES or rows.count()


def estimate_batch_rows(batch: DataFrame) -> int:
    """Estimate a micro-batch's row count from plan statistics, as its input files are not exposed."""
    n_bytes = int(
        str(batch._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        n_bytes // _STORED_ROW_BYTES if n_bytes <= _MAX_BATCH_BYTES else batch.count()
    )


def required_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum number of partitions for ``n_rows`` at the configured rows per task."""
    return max(
        1,
        math.ceil(
            n_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
        ),
    )


def gathered(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions for ``n_rows``.

    ``n_rows`` defaults to :func:`estimate_row_count`. Downstream aggregations and windows over
    these keys, or a superset of them, need no further shuffle.
    """
    return rows.repartition(*_partition_count_args(rows, n_rows), *keys)


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Range-partition by ``keys``, choosing the partition count as in :func:`gathered`."""
    return rows.repartitionByRange(*_partition_count_args(rows, n_rows), *keys)


def _partition_count_args(rows: DataFrame, n_rows: int | None) -> list[int]:
    """Return ``[n_partitions]``, or an empty list if one task per core is enough.

    Omitting the count lets Spark coalesce small partitions.
    """
    spark = rows.sparkSession
    n_partitions = required_partitions(
        spark, estimate_row_count(rows) if n_rows is None else n_rows
    )
    default_partitions = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return [n_partitions] if n_partitions > default_partitions else []
