"""Fault injection for real jobs, to verify that a rerun recovers from a partial failure."""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.plans import daily_jobs, reports
from skyledger.sources.amendments import AmendableTable
from skyledger.sources.store import ReportStore
from skyledger.sources.tables import ValidatedBatch, Table
from skyledger.workspace import ScratchTables, materialize_as_parquet


class InjectedFailure(Exception):
    """Raised to simulate a write failure."""


class FaultInjectingStore(ReportStore):
    """A store that allows the first ``writes`` upserts across all tables, and then fails."""

    def __init__(self, spark: SparkSession, root: str, writes: int) -> None:
        self._permits = iter([True] * writes)
        super().__init__(spark, root)

    def table(self, name: str) -> AmendableTable:
        return _FaultInjectingTable(**vars(super().table(name)), permits=self._permits)


@dataclass(frozen=True)
class _FaultInjectingTable(AmendableTable):
    permits: Iterator[bool] = field(kw_only=True)

    def upsert(self, rows: DataFrame | ValidatedBatch) -> None:
        if not next(self.permits, False):
            raise InjectedFailure(self.path)
        super().upsert(rows)


class FailingCopyTable(Table):
    """A report table whose overwrites fail after writing the first day or month."""

    def _write_ahead(self, df: DataFrame, directory: str) -> None:
        super()._write_ahead(_filter_through_first_day(df, of=df), directory)
        raise InjectedFailure(self.path)


class FailingSwapTable(Table):
    """A daily table whose overwrites fail after replacing an existing month with one new day."""

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        stored_months = self.partitions_of(self._stored(None))
        replacement_rows = df.filter(F.col("year_month").isin(stored_months))
        super()._overwrite(_filter_through_first_day(df, of=replacement_rows), mode)
        raise InjectedFailure(self.path)


def recover_failed_writes(
    readings: DataFrame, store: ReportStore, dense: Sequence[int] | None = None
) -> DataFrame:
    """Inject two write failures, recover, and return a daily table snapshot for each ``stage``.

    At ``failed``, a full overwrite with the recomputed days has failed midway, and the table must
    be unchanged. An upsert of those days then fails partway through an existing month. At
    ``recovered``, the update has been rerun from only the store and the readings, and the table
    must be complete.
    """
    scratch, table_kwargs = ScratchTables("drill"), vars(store.daily)
    days = scratch.write(reports.daily_stats(readings, dense=dense))

    def simulate_failed_replace() -> DataFrame:
        with suppress(InjectedFailure):
            FailingCopyTable(**table_kwargs).replace(days)
        return materialize_as_parquet(store.daily.read(), "after-failure")

    after_failure, batch = run_concurrently(
        store.spark, [simulate_failed_replace, partial(store.daily.counted, days)]
    )
    with suppress(InjectedFailure):
        FailingSwapTable(**table_kwargs).upsert(batch)
    scratch.drop(store.spark)

    after_recovery = daily_jobs.update_daily_stats(readings, store, dense=dense)
    return after_failure.select(F.lit("failed").alias("stage"), "*").union(
        after_recovery.select(F.lit("recovered"), "*")
    )


def _filter_through_first_day(df: DataFrame, of: DataFrame) -> DataFrame:
    date = F.make_date("year", "month", "day" if "day" in df.columns else F.lit(1))
    return df.filter(date <= F.lit(of.agg(F.min(date)).first()[0]))
