"""Tests for the incremental daily job, checked against the backfill and manually calculated results.

Files are deliberately corrupted to verify that they are skipped: any scan that reads them fails.
"""

from pathlib import Path

import pytest

from skyledger import cli, schemas
from skyledger.plans import daily_jobs, drills, reports
from skyledger.plans.catch_up import catch_up_daily
from skyledger.sources.readings import scan_readings
from skyledger.sources.store import ReportStore
from skyledger.streaming.ingest import AllReadings
from tests.builders import (
    day_row,
    make_df,
    parse_date,
    reading,
    settings,
    collect_tuples,
)
from tests.damage import corrupt_row_groups

IN_FEBRUARY = parse_date("2024-02-20")
IN_MARCH = parse_date("2024-03-01")
HISTORY = [
    (1, "2023-12-31", 1),
    (1, "2024-01-05", 2),
    (2, "2024-01-05", 3),
    (1, "2024-02-29", 4),
]
# A higher temperature for a closed day, a previously missing day, and a duplicate with no effect.
NEW_READINGS = [
    (1, "2024-01-05 12:00", 12),
    (1, "2024-01-06", 13),
    (2, "2024-01-05", 3),
]
DAILY_COLUMNS = (*schemas.DAILY_KEY, "temp_max")


def deliver(feed: AllReadings, batch_id: int, rows: list[tuple]) -> None:
    raw_rows = [reading(time, station, temp_c=temp) for station, time, temp in rows]
    feed.write_batch(make_df(feed.spark, raw_rows, schemas.RAW_READINGS), batch_id)


def list_parquet_files(table_path: str, month: object = "*") -> set[Path]:
    return set(Path(table_path).glob(f"**/year_month={month}/**/*.parquet"))


@pytest.fixture
def feed(spark, tmp_path) -> AllReadings:
    source = AllReadings(spark, str(tmp_path / "feed"))
    deliver(source, 0, HISTORY)
    return source


@pytest.fixture
def store(spark, tmp_path) -> ReportStore:
    return ReportStore(spark, str(tmp_path / "store"))


def test_matches_backfill_without_rescanning_closed_months(spark, feed, store):
    baseline_store = ReportStore(spark, f"{store.root}-plain")
    daily_jobs.backfill_daily_stats(
        scan_readings(spark, feed.path), baseline_store, IN_FEBRUARY
    )
    assert (
        collect_tuples(catch_up_daily(feed.path, store, IN_FEBRUARY), "action")
        == [("added",)] * 3
    )
    deliver(feed, 1, NEW_READINGS)
    daily_jobs.backfill_daily_stats(
        scan_readings(spark, feed.path), baseline_store, IN_MARCH
    )

    for file in list_parquet_files(feed.path, 202312):
        corrupt_row_groups(file)
    existing_files = list_parquet_files(store.daily.path)
    assert collect_tuples(
        catch_up_daily(feed.path, store, IN_MARCH), *DAILY_COLUMNS, "action"
    ) == [
        (1, 202401, 5, 12, "late"),
        (1, 202401, 6, 13, "added"),
        (1, 202402, 29, 4, "added"),
    ]
    assert collect_tuples(store.daily.read()) == collect_tuples(
        baseline_store.daily.read()
    )
    assert existing_files < list_parquet_files(store.daily.path)

    for file in list_parquet_files(feed.path):
        corrupt_row_groups(file)
    paths_before = sorted(Path(store.root).rglob("*"))
    assert catch_up_daily(feed.path, store, parse_date("2024-03-02")).isEmpty()
    assert sorted(Path(store.root).rglob("*")) == paths_before


def test_repair_recovers_from_failure_and_rewrites_only_changed_months(
    spark, feed, store
):
    existing_rows = [
        day_row(station, parse_date("2024-01-05"), temp_max=-9.0) for station in (2, 3)
    ]
    store.daily.create(make_df(spark, existing_rows, schemas.DAILY))
    catch_up_daily(feed.path, store, IN_FEBRUARY)
    december_files = list_parquet_files(store.daily.path, 202312)
    deliver(feed, 1, NEW_READINGS[:2])
    failing_store = drills.FaultInjectingStore(spark, store.root, writes=0)
    with pytest.raises(drills.InjectedFailure):
        catch_up_daily(feed.path, failing_store, IN_FEBRUARY, repair_late=True)

    result_df = catch_up_daily(feed.path, store, IN_FEBRUARY, repair_late=True)
    assert collect_tuples(result_df, "station_id", "day", "action") == [
        (1, 5, "repaired"),
        (2, 5, "repaired"),
    ]
    assert collect_tuples(store.daily.read(), *DAILY_COLUMNS) == [
        (1, 202312, 31, 1),
        (1, 202401, 5, 12),
        (1, 202401, 6, 13),
        (2, 202401, 5, 3),
        (3, 202401, 5, -9),
    ]
    assert list_parquet_files(store.daily.path, 202312) == december_files
    for file in list_parquet_files(feed.path):
        corrupt_row_groups(file)
    for repair_late in (False, True):
        assert catch_up_daily(
            feed.path, store, IN_FEBRUARY, repair_late=repair_late
        ).isEmpty()


def test_detects_rewritten_files_when_file_count_is_unchanged(feed, store):
    catch_up_daily(feed.path, store, IN_FEBRUARY)
    deliver(feed, 0, [(1, "2023-12-30", 7)])
    assert collect_tuples(
        catch_up_daily(feed.path, store, IN_FEBRUARY), *DAILY_COLUMNS
    ) == [(1, 202312, 30, 7)]


def test_hot_key_detection_counts_only_due_readings(spark, feed, store, monkeypatch):
    high_volume_days = [(5, "2024-01-09"), (6, "2024-02-09")]
    deliver(
        feed,
        1,
        [
            (station, time, temp)
            for station, time in high_volume_days
            for temp in range(9)
        ],
    )
    captured_hot_keys = []
    original_daily_stats = reports.daily_stats

    def spy_daily_stats(readings, rules, dense):
        captured_hot_keys.append(dense)
        return original_daily_stats(readings, rules, dense)

    monkeypatch.setattr(reports, "daily_stats", spy_daily_stats)
    with settings(
        spark, {"spark.skyledger.hotKeyRows": 5, "spark.skyledger.broadcastRows": 0}
    ):
        result_df = catch_up_daily(feed.path, store, IN_FEBRUARY)
    assert captured_hot_keys == [[5]]
    assert collect_tuples(result_df, "station_id", "temp_med") == [
        (1, 1),
        (1, 2),
        (2, 3),
        (5, 4),
    ]


def test_cli_handles_empty_and_populated_tables(
    spark, feed, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "empty").mkdir()
    for source, n_days in ((tmp_path / "empty", 0), (feed.path, 3)):
        options = f"--store {store.root} --run-date {IN_FEBRUARY} --output {tmp_path}/{n_days}"
        cli.main(f"catch-up-days --source {source} {options}".split())
        assert spark.read.parquet(f"{tmp_path}/{n_days}").count() == n_days
