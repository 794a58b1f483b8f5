"""Table-backed state for results that Spark's state store cannot hold or would never evict."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import filter_existing_keys, filter_new_keys
from skyledger.operators.partitioning import gathered
from skyledger.sources import files
from skyledger.sources.amendments import AmendableTable
from skyledger.sources.tables import ValidatedBatch
from skyledger.workspace import checkpoint

# With this partitioning, a batch appends by overwriting its own partitions, which makes retries
# idempotent.
MONTH_BATCH_PARTITION_COLUMNS = ("year_month", "batch_id")


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the ``batch_id`` column."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


def merge_batch_aggregates(
    table: AmendableTable,
    aggregates: DataFrame | ValidatedBatch,
    merge_functions: Mapping[str, Callable[[str], Column]],
    batch_id: int,
    pruning_filter: Column | None = None,
) -> None:
    """Merge a batch's ``aggregates`` into the table using the per-column ``merge_functions``.

    Only changed rows are written. Each records the last ``batch_id`` merged into it, so retries are
    idempotent. ``pruning_filter`` narrows the scan of stored rows and must match all of the batch's
    keys. ``aggregates`` must have one row per key; rows for a partition with no stored data are
    written without merging.
    """
    batch = (
        aggregates
        if isinstance(aggregates, ValidatedBatch)
        else table.checked(aggregates)
    )
    updates = with_batch_id(batch.rows, batch_id).select(*table.schema.names)
    key_columns = table.full_key
    stored_df = table.read(batch.partitions)
    stored_df = (
        stored_df if pruning_filter is None else stored_df.filter(pruning_filter)
    )
    if existing_partitions := table.partitions_of(stored_df):
        in_existing_partition = F.col(table.partition_by[0]).isin(existing_partitions)
        incoming_df = updates.filter(in_existing_partition)
        unmerged_df = filter_new_keys(
            incoming_df, stored_df.filter(F.col("batch_id") == batch_id), key_columns
        )
        combined_df = filter_existing_keys(
            stored_df, incoming_df, key_columns
        ).unionByName(unmerged_df)
        # Partition by the non-double key columns only; a double would make Spark shuffle again.
        shuffle_keys = [
            name
            for name, dtype in combined_df.select(*key_columns).dtypes
            if dtype != "double"
        ]
        grouped = gathered(
            combined_df,
            shuffle_keys,
            2 * sum(batch.sizes[part] for part in existing_partitions),
        ).groupBy(*key_columns)
        agg_exprs = [
            merge(name).alias(name)
            for name, merge in {**merge_functions, "batch_id": F.max}.items()
        ]
        updates = updates.filter(~in_existing_partition).unionByName(
            checkpoint(grouped.agg(*agg_exprs))
        )
    table.amend(ValidatedBatch(updates, batch.sizes), batch_id)


@dataclass(frozen=True)
class BatchStateStore:
    """Persists state between consecutive micro-batches.

    Writes alternate between two directories, so a retried batch reads unchanged input state.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def received_by(self, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch."""
        if batch_id == 0:
            return files.empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def hand_on(self, df: DataFrame, batch_id: int) -> None:
        """Save ``df`` as the state for the next batch."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"
