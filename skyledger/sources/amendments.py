"""Merge-on-read upserts that avoid rewriting partitions for small batches.

A regular single-row upsert writes its whole month partition twice, which is too expensive for every
micro-batch. Instead, an *amendment* (a full row with a version) is appended to a log table next to
the base table. On read, the latest amendment for each key overrides the base row. To amortise the
rewrite cost, a partition is compacted once its amendment count reaches half its base row count.

Duplicate amendments, and amendments left in the log after compaction, do not affect the result, so
a run can safely be retried after a failure at any point.
"""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.joins import filter_new_keys
from skyledger.sources import files
from skyledger.sources.tables import ValidatedBatch, Table
from skyledger.workspace import checkpoint

AMENDMENTS_SUFFIX = ".amendments"
# Merge a partition's amendments into a single version once it has this many versions.
MOST_VERSIONS = 16


class AmendableTable(Table):
    """A table with an amendment log. Overwrites compact the affected partitions first."""

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        base_df = super().read(partitions)
        if not files.exists(self.spark, self._log.path):
            return base_df
        latest_df = self._newest(partitions).drop("version")
        return filter_new_keys(base_df, latest_df, self.full_key).unionByName(latest_df)

    def amend(self, rows: DataFrame | ValidatedBatch, version: int) -> None:
        """Upsert ``rows`` at a cost proportional to the batch size. Versions must never decrease.

        A reused version must contain the same rows. A batch that is large relative to a partition
        without amendments is upserted directly, skipping the journal if the partition is empty.
        """
        batch = (
            rows
            if isinstance(rows, ValidatedBatch)
            else self.checked(rows.select(*self.schema.names))
        )
        base_counts, log_counts, version_counts = self._sizes(batch.partitions)
        large_partitions = {
            p
            for p, n in batch.sizes.items()
            if 2 * (n + log_counts[p]) >= base_counts[p]
        }
        direct_partitions = {p for p in large_partitions if not log_counts[p]}
        if empty_partitions := {p for p in direct_partitions if not base_counts[p]}:
            self._recover()
            self.put_batch(self._within(batch, empty_partitions).rows)
        if direct_partitions - empty_partitions:
            self._base.upsert(self._within(batch, direct_partitions - empty_partitions))
        if log_partitions := set(batch.partitions) - direct_partitions:
            versioned_df = self._within(batch, log_partitions).rows.withColumn(
                "version", F.lit(version)
            )
            self._log.append(versioned_df.to(self._log.schema))
        self._fold(large_partitions - direct_partitions)
        if fragmented := {
            p
            for p in log_partitions - large_partitions
            if version_counts[p] + 1 >= MOST_VERSIONS
        }:
            merged_df = self._newest(fragmented).withColumn(
                "version", F.lit(version).cast("long")
            )
            self._log.replace_partitions(merged_df)

    def compact(self) -> None:
        """Merge all amendments into the base table, for tools that read its files directly."""
        self._fold(self._amended_partitions())

    @property
    def _base(self) -> Table:
        return Table(self.spark, self.path, self.schema, self.key, self.partition_by)

    @property
    def _log(self) -> Table:
        schema = schemas.extend(self.schema.toNullable(), version=schemas.LONG)
        return Table(
            self.spark,
            self.path + AMENDMENTS_SUFFIX,
            schema,
            self.key,
            self.partition_by,
        )

    def _amendments(self, partitions: Collection[int] | None) -> DataFrame:
        return self._log.read(partitions).filter(F.col("version").isNotNull())

    def _newest(self, partitions: Collection[int] | None) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.full_key).orderBy(F.desc("version"))
        )
        return (
            self._amendments(partitions)
            .withColumn("age", row_num)
            .filter("age = 1")
            .drop("age")
        )

    def _amended_partitions(self) -> set[int]:
        has_log = files.exists(self.spark, self._log.path)
        return self.partitions_of(self._amendments(None)) if has_log else set()

    def _sizes(self, partitions: Collection[int]) -> list[Counter]:
        """Count base rows, amendments and distinct amendment versions per partition."""
        df = self._base.read(partitions).unionByName(self._amendments(partitions), True)
        version = F.col("version")
        count_exprs = [
            F.count_if(version.isNull()),
            F.count(version),
            F.count_distinct(version),
        ]
        count_rows = df.groupBy(self.partition_by[0]).agg(*count_exprs).collect()
        return [
            Counter({row[0]: row[index] for row in count_rows}) for index in (1, 2, 3)
        ]

    def _within(self, batch: ValidatedBatch, partitions: set[int]) -> ValidatedBatch:
        filtered_df = batch.rows.filter(F.col(self.partition_by[0]).isin(partitions))
        return ValidatedBatch(filtered_df, {p: batch.sizes[p] for p in partitions})

    def _fold(self, partitions: set[int]) -> None:
        if not partitions:
            return
        self._base.replace_partitions(self.read(partitions))
        # Dynamic overwrite needs a row per partition, so write one with only the partition values.
        placeholders_df = (
            self._log.read(partitions).select(*self.partition_by).distinct()
        )
        self._log.replace_partitions(placeholders_df.to(self._log.schema))

    def _overwrite_safely(self, rows: DataFrame, mode: str) -> None:
        if amended := self._amended_partitions():
            rows = checkpoint(rows)
            self._fold(
                amended if mode == "static" else amended & self.partitions_of(rows)
            )
        super()._overwrite_safely(rows, mode)
