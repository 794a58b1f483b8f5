"""Tests for the incremental monthly job, checked against the standard refresh and full row counts.

Files are deliberately corrupted to verify that they are skipped: any scan that reads them fails.
"""

import os
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger import cli, schemas
from skyledger.operators.joins import BROADCAST_ROWS_SETTING
from skyledger.operators.partitioning import ROWS_PER_TASK_SETTING
from skyledger.plans import catch_up, drills, monthly_jobs
from skyledger.plans.catch_up import catch_up_monthly
from skyledger.rules import Rules
from skyledger.sources import files
from skyledger.sources.census import update_reading_counts
from skyledger.sources.readings import scan_readings
from skyledger.sources.store import ReportStore
from skyledger.streaming.ingest import AllReadings
from skyledger.workspace import checkpoint
from tests.builders import (
    make_df,
    make_station_readings,
    month_row,
    get_physical_plan,
    reading,
    settings,
    collect_tuples,
    written_frames,
)
from tests.damage import corrupt_row_groups

DECEMBER = 202312
JANUARY = 202401
FEBRUARY = 202402
MARCH = 202403
# Station 1 is up to date, station 2 last reported in December, and station 3 will send late readings.
HISTORY = [
    (1, DECEMBER, 1),
    (1, JANUARY, 2),
    (1, FEBRUARY, 3),
    (2, DECEMBER, 4),
    (3, FEBRUARY, 5),
]
NEW_READINGS = [
    (1, JANUARY, 12),
    (1, FEBRUARY, 13),
    (1, MARCH, 14),
    (3, JANUARY, 15),
    (4, MARCH, 16),
]


class IngestedSource:
    """An ingested table populated with batches of (station, month, temperature) tuples."""

    def __init__(self, spark, root: Path) -> None:
        self._job = AllReadings(spark, str(root))
        self.path = self._job.path

    def deliver(self, batch_id: int, rows: list[tuple]) -> None:
        raw_rows = [
            reading("%d-%02d-09" % divmod(month, 100), station, temp_c=temp)
            for station, month, temp in rows
        ]
        self._job.write_batch(
            make_df(self._job.spark, raw_rows, schemas.RAW_READINGS), batch_id
        )

    def files(self, month: object = "*", batch_id: object = "*") -> list[Path]:
        return sorted(
            Path(self.path).glob(f"year_month={month}/batch_id={batch_id}/*.parquet")
        )


@pytest.fixture
def feed(spark, tmp_path) -> IngestedSource:
    source = IngestedSource(spark, tmp_path / "feed")
    source.deliver(0, HISTORY)
    return source


@pytest.fixture
def store(spark, tmp_path) -> ReportStore:
    return ReportStore(spark, str(tmp_path / "store"))


def maxima(store: ReportStore) -> dict:
    rows = collect_tuples(
        store.monthly_overview(), "station_id", "year_month", "temp_max"
    )
    return {(station, month): temp_max for station, month, temp_max in rows}


def test_skips_processed_files_and_defers_late_months_until_repair(spark, feed, store):
    baseline_store = ReportStore(spark, f"{store.root}-plain")
    monthly_jobs.refresh_monthly(scan_readings(spark, feed.path), baseline_store)
    catch_up_monthly(feed.path, store)
    feed.deliver(1, NEW_READINGS)
    monthly_jobs.refresh_monthly(scan_readings(spark, feed.path), baseline_store)

    for file in feed.files(DECEMBER):
        corrupt_row_groups(file)
    assert collect_tuples(catch_up_monthly(feed.path, store)) == [
        (1, DECEMBER, 1, 0, "final"),
        (1, JANUARY, 2, 1, "late"),
        (1, FEBRUARY, 2, 1, "computed"),
        (1, MARCH, 1, 1, "computed"),
        (2, DECEMBER, 1, 0, "unchanged"),
        (3, JANUARY, 1, 1, "late"),
        (3, FEBRUARY, 1, 0, "unchanged"),
        (4, MARCH, 1, 1, "computed"),
    ]
    assert collect_tuples(store.monthly_overview()) == collect_tuples(
        baseline_store.monthly_overview()
    )

    actions = catch_up_monthly(feed.path, store, repair_late=True)
    assert (
        collect_tuples(actions.filter("n_unreported > 0"), "action")
        == [("repaired",)] * 2
    )
    assert maxima(store) == {
        (station, month): temp for station, month, temp in HISTORY + NEW_READINGS
    }

    for file in feed.files():
        corrupt_row_groups(file)
    paths_before = sorted(Path(store.root).rglob("*"))
    actions = catch_up_monthly(feed.path, store, repair_late=True)
    assert set(collect_tuples(actions, "action")) == {("final",), ("unchanged",)}
    assert sorted(Path(store.root).rglob("*")) == paths_before


def test_reading_counts_stay_exact_when_files_are_added_backdated_replaced_or_deleted(
    spark, feed
):
    rng, batches = random.Random(5), {0: HISTORY}
    counts_df = files.empty(spark, schemas.CENSUS)

    def write_random_batch(batch_id: int) -> None:
        months = [DECEMBER, JANUARY, MARCH] * 9
        batches[batch_id] = [
            (rng.choice([None, 1, 2, batch_id + 5]), m, 0) for m in months
        ]
        feed.deliver(batch_id, batches[batch_id])

    def write_batch_with_mtime(batch_id: int, mtime: int) -> None:
        write_random_batch(batch_id)
        os.utime(feed.files(JANUARY, batch_id)[0], (mtime, mtime))

    def delete_file() -> None:
        feed.files(MARCH, 2)[0].unlink()
        batches[2] = [row for row in batches[2] if row[1] != MARCH]

    for apply_change in (
        lambda: write_random_batch(1),
        lambda: write_random_batch(2),
        lambda: write_random_batch(1),
        lambda: write_batch_with_mtime(3, 1),
        delete_file,
        lambda: write_batch_with_mtime(4, 2**32),
        lambda: write_random_batch(5),
    ):
        apply_change()
        counts_df = checkpoint(update_reading_counts(counts_df, feed.path))
        actual = {row[:2]: row[2] for row in collect_tuples(counts_df)}
        assert actual == Counter(row[:2] for rows in batches.values() for row in rows)


def test_reading_count_update_scans_only_new_files(spark, feed):
    counts_df = checkpoint(
        update_reading_counts(files.empty(spark, schemas.CENSUS), feed.path)
    )
    for file in feed.files():
        corrupt_row_groups(file)
    feed.deliver(1, NEW_READINGS)
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(update_reading_counts(counts_df, feed.path))
    }
    assert actual == Counter(row[:2] for row in HISTORY + NEW_READINGS)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        update_reading_counts(counts_df.limit(0), feed.path).collect()


def test_corrections_and_rule_changes_update_open_months_but_not_preexisting_history(
    spark, feed, store
):
    store.calendar.create(make_df(spark, [month_row(1, FEBRUARY)], schemas.CALENDAR))
    catch_up_monthly(feed.path, store, repair_late=True)
    feed.deliver(0, [(station, month, temp + 20) for station, month, temp in HISTORY])
    catch_up_monthly(feed.path, store, repair_late=True)
    assert list(maxima(store).values()) == [None, None, 23, 24, 25]
    catch_up_monthly(feed.path, store, Rules(summer_day=24.0))
    assert collect_tuples(store.temp_monthly.read(), "summer_days") == [
        (0,),
        (1,),
        (1,),
    ]


@pytest.mark.parametrize("writes", [1, 3])
def test_recovers_from_failure_before_counts_or_calendar_write(
    spark, feed, store, writes
):
    with pytest.raises(drills.InjectedFailure):
        catch_up_monthly(
            feed.path, drills.FaultInjectingStore(spark, store.root, writes)
        )
    assert store.census.read().isEmpty() == (writes == 1)
    feed.deliver(1, NEW_READINGS)
    assert set(collect_tuples(catch_up_monthly(feed.path, store), "action")) == {
        ("computed",)
    }
    assert maxima(store) == {
        (station, month): temp for station, month, temp in HISTORY + NEW_READINGS
    }


def test_empty_table_returns_no_rows_and_invalid_input_raises(spark, store, tmp_path):
    (tmp_path / "empty").mkdir()
    assert catch_up_monthly(str(tmp_path / "empty"), store).isEmpty()
    make_df(spark, [reading("2024-01-01")], schemas.RAW_READINGS).write.parquet(
        f"{tmp_path}/raw"
    )
    with pytest.raises(ValueError, match="not an ingested table"):
        catch_up_monthly(f"{tmp_path}/raw", store)
    with pytest.raises(ValueError, match="Legacy"):
        catch_up_monthly(str(tmp_path / "empty"), store, Rules(legacy=True))


def test_cli_also_updates_monthly_data_table(spark, feed, store, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        f"catch-up --source {feed.path} --store {store.root} --output {tmp_path}/done".split()
    )
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/done"), "action")
        == [("computed",)] * 5
    )
    assert collect_tuples(store.monthly_data.read(), "n_temp_c") == [(1,)] * 5


def test_aggregates_only_after_repartitioning_into_bounded_tasks(spark, tmp_path):
    feed = AllReadings(spark, str(tmp_path))
    store = ReportStore(spark, str(tmp_path))
    feed.write_batch(make_df(spark, make_station_readings(), schemas.RAW_READINGS), 0)
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 30}
    ), written_frames() as captured_writes:
        catch_up_monthly(feed.path, store)
    (plan,) = [plan for columns, plan in captured_writes if "n_temp" in columns]
    _, map_side = re.split(r"Exchange hashpartitioning.*REPARTITION_BY_NUM", plan)
    assert "Aggregate" not in map_side
    assert collect_tuples(store.sun_monthly.read(), "sunshine_hours") == [(20,)] * 20


def test_monthly_aggregation_uses_single_shuffle(spark, tmp_path):
    feed = AllReadings(spark, str(tmp_path))
    store = ReportStore(spark, str(tmp_path))
    feed.write_batch(make_df(spark, make_station_readings(2), schemas.RAW_READINGS), 0)
    with written_frames() as captured_writes:
        catch_up_monthly(feed.path, store)
    assert not [columns for columns, _ in captured_writes if "temp_c" in columns]
    (plan,) = [plan for columns, plan in captured_writes if "observed_days" in columns]
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        collect_tuples(store.temp_monthly.read(), "temp_med", "hot_days")
        == [(26.5, 4)] * 2
    )


def test_single_input_partition_is_written_as_multiple_sorted_files(spark, tmp_path):
    feed = AllReadings(spark, str(tmp_path))
    rows = make_station_readings()[::-1]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        feed.write_batch(make_df(spark, rows, schemas.RAW_READINGS).coalesce(1), 0)
    tables = [
        pq.ParquetFile(file).read() for file in Path(feed.path).rglob("*.parquet")
    ]
    assert len(tables) > 1 and sum(map(len, tables)) == len(rows)
    for table in tables:
        assert table == table.sort_by(
            [("station_id", "ascending"), ("ts", "ascending")]
        )
        for row in table.to_pylist():
            assert row["ts"].timetuple()[:4] == (
                row["year"],
                row["month"],
                row["day"],
                row["hour"],
            )


def test_filters_due_readings_without_shuffle_above_broadcast_limit(spark, tmp_path):
    feed = IngestedSource(spark, tmp_path)
    keys = [
        (station, year * 100 + 1 + m)
        for station in (1, 2)
        for year in (2018, 2023)
        for m in range(12)
    ]
    feed.deliver(0, [(*key, 0) for key in keys])
    due_keys = sorted(random.Random(1).sample(keys, 30))
    schema = "station_id long, year_month int, n_readings long, due boolean"
    plan_df = spark.createDataFrame(
        [(*key, 1, key in due_keys) for key in keys], schema
    )
    with settings(spark, {BROADCAST_ROWS_SETTING: 10}):
        due_readings = catch_up._read_due_readings(feed.path, plan_df)
    assert "hashpartitioning" not in get_physical_plan(due_readings)
    assert collect_tuples(due_readings, *schemas.STATION_MONTH) == due_keys
