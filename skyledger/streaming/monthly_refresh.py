"""Incremental refresh of the calendar and the three monthly reports from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import pruning, rollups
from skyledger.operators.joins import join_lookup
from skyledger.operators.partitioning import estimate_batch_rows, gathered
from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import MEASURES, STATION_MONTH
from skyledger.sources import files
from skyledger.sources.amendments import AmendableTable
from skyledger.sources.store import ReportStore
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.state import merge_batch_aggregates, with_batch_id
from skyledger.workspace import ScratchTables


class StoreMismatchError(ValueError):
    """The store contains monthly aggregates of readings that this stream has not processed."""


class MonthlyRefresh(StreamingJob):
    """Upserts every station-month affected by a batch, however late its readings are.

    Medians and day counts cannot be updated incrementally from their final values, so the job keeps
    a monthly digest of days and per-temperature counts. Each batch is merged into the digest, and
    the affected station-months are recomputed from it without rescanning earlier readings.
    Changed rows are written to both digests and reports as amendments, so write volume scales with
    the size of the batch rather than the size of its months.

    The job only sees its own input and would overwrite other jobs' aggregates with partial results.
    It therefore rejects a store that it did not populate; backfill history with a replay.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root)
        self.store = ReportStore(spark, root)
        self.digests_path = f"{root}/month_digests"
        self.rules = rules

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        paths_exist = [
            files.exists(self.spark, path)
            for path in (self.digests_path, self.checkpoint_path)
        ]
        if not all(paths_exist) and not self.read().isEmpty():
            raise StoreMismatchError(
                f"{self.root} has monthly reports from another job"
            )
        stored_schema = paths_exist[0] and files.read_parquet_schema(
            self.spark, self.digests_path
        )
        if stored_schema and not set(rollups.DIGEST_MERGE_FUNCTIONS) <= set(
            stored_schema.names
        ):
            raise StoreMismatchError(
                f"{self.root} has older digests; replay into a new folder"
            )
        return super().start(feed, interval)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            super().prepare(feed).select(*STATION_MONTH, "obs_date", "hour", *MEASURES)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        scratch = ScratchTables("batch")
        batch_digest = scratch.write(
            rollups.build_monthly_digest(batch, self.rules, estimate_batch_rows(batch))
        )
        batch_keys = scratch.write(reports.report_dates(batch_digest))
        station_filter = pruning.build_station_filter(batch_keys)
        schema = with_batch_id(batch_digest, batch_id).schema
        digest_table = AmendableTable(
            self.spark, self.digests_path, schema, rollups.DIGEST_KEY
        )
        aggregates = digest_table.counted(batch_digest)
        merge_batch_aggregates(
            digest_table,
            aggregates,
            rollups.DIGEST_MERGE_FUNCTIONS,
            batch_id,
            station_filter,
        )

        stored_df = rollups.finalise_sunshine_hours(
            digest_table.read(aggregates.partitions).filter(station_filter), self.rules
        )
        digest = join_lookup(
            stored_df, batch_keys, STATION_MONTH, spread_by="temp_c", how="left_semi"
        )
        summaries = rollups.summarise_months(
            gathered(digest, STATION_MONTH), self.rules
        )
        self.store.upsert_months(
            reports.monthly_statistics(summaries), batch_keys, version=batch_id
        )
        scratch.drop(self.spark)

    def read(self) -> DataFrame:
        return self.store.monthly_overview()
