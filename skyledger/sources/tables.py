"""Key-based writes to partitioned Parquet tables.

Upserts and inserts are idempotent and touch only the affected partitions. Overwrites go through a
write-ahead :mod:`journal <skyledger.sources.journal>`, so after a failure at any point readers see
either the old or the new state, and the next write recovers the files. Plain Parquet has no
locking, so a table must have only one writer at a time.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import BROADCAST_ROWS, filter_new_keys
from skyledger.session import shuffle_partitions
from skyledger.sources import files, journal
from skyledger.workspace import checkpoint

# Prefixes of the marker files and staging directories Spark writes next to a table's partitions.
_SPARK_MARKER_PREFIXES = ("_", "._", ".spark-staging")


class DuplicateKeyError(ValueError):
    """Raised when incoming rows contain duplicate keys, making the write ambiguous."""


@dataclass(frozen=True)
class ValidatedBatch:
    """Materialized rows with unique keys. ``sizes`` maps each partition to its row count."""

    rows: DataFrame
    sizes: dict[int, int]

    @property
    def partitions(self) -> list[int]:
        """The sorted partition values in this batch."""
        return sorted(self.sizes)


@dataclass(frozen=True)
class Table:
    """A Parquet table with files sorted by ``key``. A row's key determines its partition.

    In arguments and return values, ``partitions`` are values of the first partition column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ("year_month",)

    @property
    def full_key(self) -> list[str]:
        """The sort key: the partition columns followed by the remaining key columns."""
        return list(dict.fromkeys([*self.partition_by, *self.key]))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table or the given partitions. A table that does not exist reads as empty."""
        pending_entry = journal.find_pending_entry(self.spark, self.path, self.schema)
        if pending_entry is None:
            return self._stored(partitions)
        pending_df = pending_entry.rows
        if partitions is not None:
            pending_df = pending_df.filter(
                F.col(self.partition_by[0]).isin(*partitions)
            )
        if pending_entry.mode == "static":
            return pending_df
        return filter_new_keys(
            self._stored(partitions), pending_df, self.partition_by
        ).unionByName(pending_df)

    def create(self, rows: DataFrame) -> None:
        """Create the table from historical data; fail if it already exists.

        Long histories have many small partitions, so rows are range-partitioned to balance tasks.
        """
        self._recover()
        num_partitions = shuffle_partitions(self.spark)
        repartitioned_df = rows.select(*self.schema.names).repartitionByRange(
            num_partitions, *self.full_key
        )
        self._writer(repartitioned_df).parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``; fail if its path contains unrelated files."""
        allowed_prefixes = (f"{self.partition_by[0]}=", *_SPARK_MARKER_PREFIXES)
        if not all(
            name.startswith(allowed_prefixes)
            for name in files.list_child_names(self.spark, self.path)
        ):
            raise FileExistsError(f"{self.path} holds something other than this table")
        self._overwrite_safely(rows, "static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self._overwrite_safely(rows, "dynamic")

    def put_batch(self, rows: DataFrame) -> None:
        """Write the partitions owned by one micro-batch, overwriting any earlier attempt.

        No journal is needed because Spark replays incomplete batches.
        """
        self._overwrite(rows, "dynamic")

    def append(self, rows: DataFrame, ranged: bool = False) -> None:
        """Append ``rows`` without checking for duplicate keys.

        Set ``ranged`` to skip the rebalance when the rows are already range-partitioned by the
        partition column.
        """
        rows = self._recover(rows).select(*self.schema.names)
        self._writer(rows if ranged else self._rebalanced(rows)).mode("append").parquet(
            self.path
        )

    def checked(self, rows: DataFrame) -> ValidatedBatch:
        """Materialize ``rows`` and raise :class:`DuplicateKeyError` if any key is duplicated.

        The result can be reused for any table with the same key.
        """
        rows = checkpoint(rows)
        partition_col = self.partition_by[0]
        key_counts = rows.groupBy(*self.full_key).count()
        partition_stats = (
            key_counts.groupBy(partition_col)
            .agg(F.count("*"), F.max("count"))
            .collect()
        )
        if invalid_partitions := sorted(
            value for value, _, max_count in partition_stats if max_count > 1
        ):
            raise DuplicateKeyError(
                f"Rows for {self.path} repeat a key ({', '.join(self.key)})"
                f" in {partition_col} {invalid_partitions}"
            )
        return ValidatedBatch(
            rows, {value: row_count for value, row_count, _ in partition_stats}
        )

    def counted(self, rows: DataFrame) -> ValidatedBatch:
        """Build a batch like :meth:`checked` from already materialized rows with unique keys."""
        return ValidatedBatch(
            rows, dict(rows.groupBy(self.partition_by[0]).count().collect())
        )

    def insert_if_absent(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        batch = self.checked(rows.select(*self.schema.names))
        if batch.partitions:
            self.append(
                filter_new_keys(batch.rows, self.read(batch.partitions), self.key)
            )

    def upsert(self, rows: DataFrame | ValidatedBatch) -> None:
        """Insert rows with new keys and update rows with matching keys, preserving all others."""
        batch = (
            rows
            if isinstance(rows, ValidatedBatch)
            else self.checked(rows.select(*self.schema.names))
        )
        self._recover()
        if batch.partitions:
            # Force a sort-merge join for large batches: keys compress so well on disk that Spark
            # would otherwise broadcast millions of them.
            keys = (
                batch.rows.hint("merge")
                if sum(batch.sizes.values()) > BROADCAST_ROWS
                else batch.rows
            )
            unchanged_df = filter_new_keys(self.read(batch.partitions), keys, self.key)
            self.replace_partitions(
                unchanged_df.unionByName(batch.rows.select(*self.schema.names))
            )

    def swap(self, outgoing: DataFrame, incoming: DataFrame) -> None:
        """Delete the rows whose keys are in ``outgoing`` and insert ``incoming``."""
        partitions = self.partitions_of(outgoing) | self.partitions_of(incoming)
        remaining_df = filter_new_keys(self.read(partitions), outgoing, self.key)
        merged_df = checkpoint(
            remaining_df.unionByName(incoming.select(*self.schema.names))
        )
        self.replace_partitions(merged_df)
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        empty_df = files.empty(self.spark, self.schema).drop(*self.partition_by)
        for empty_partition in partitions - self.partitions_of(merged_df):
            empty_df.write.mode("overwrite").parquet(self._folder(empty_partition))

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values in ``rows``."""
        return {
            row[0] for row in rows.select(self.partition_by[0]).distinct().collect()
        }

    def _stored(self, partitions: Collection[int] | None) -> DataFrame:
        requested_paths = (
            [self.path] if partitions is None else map(self._folder, partitions)
        )
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return files.empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def _recover(self, rows: DataFrame | None = None) -> DataFrame | None:
        """Complete any interrupted overwrite.

        ``rows`` is checkpointed first because it may read the files being replaced.
        """
        if pending_entry := journal.find_pending_entry(
            self.spark, self.path, self.schema
        ):
            rows = None if rows is None else checkpoint(rows)
            pending_entry.apply(self._overwrite)
        journal.delete_own_entries(self.spark, self.path)
        return rows

    def _overwrite_safely(self, rows: DataFrame, mode: str) -> None:
        rows = self._recover(rows.select(*self.schema.names))
        if files.exists(self.spark, self.path):
            journal.begin_overwrite(self.path, rows, mode, self._write_ahead).apply(
                self._overwrite
            )
            journal.delete_own_entries(self.spark, self.path)
        else:
            self._overwrite(rows, mode)

    def _write_ahead(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        writer = self._writer(self._rebalanced(rows)).option(
            "partitionOverwriteMode", mode
        )
        writer.mode("overwrite").parquet(self.path)

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and large ones are split by size."""
        return rows.select(*self.schema.names).hint("rebalance", self.partition_by[0])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.sortWithinPartitions(*self.full_key).write.partitionBy(
            *self.partition_by
        )

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition}"
