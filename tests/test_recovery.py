"""Test the on-disk state after interrupted writes and recovery on the next run."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from skyledger import cli, schemas
from skyledger.plans import daily_jobs, drills, reports
from skyledger.sources import files, journal, leftovers, tables
from skyledger.sources.store import ReportStore
from tests.builders import day_row, make_df, parse_date, reading, collect_tuples, typed

STORED_ROWS = [(1, 202312, 5, -1.0), (1, 202401, 5, -1.0), (2, 202401, 9, -1.0)]
UPDATED_ROWS = [
    STORED_ROWS[0],
    (1, 202401, 5, 7.0),
    (1, 202401, 6, 7.0),
    (1, 202402, 1, 7.0),
    STORED_ROWS[2],
]


def maxima(daily_df) -> list[tuple]:
    return collect_tuples(daily_df, *schemas.DAILY_KEY, "temp_max")


def copies(store: ReportStore) -> list[Path]:
    return list(Path(store.root).glob("*.journal-*"))


@pytest.fixture
def store(spark, tmp_path):
    station_days = [(1, "2023-12-05"), (1, "2024-01-05"), (2, "2024-01-09")]
    rows = [
        day_row(station, parse_date(date), temp_max=-1.0)
        for station, date in station_days
    ]
    store = ReportStore(spark, str(tmp_path))
    store.daily.create(make_df(spark, rows, schemas.DAILY))
    return store


@pytest.fixture
def readings(spark):
    dates = ("2024-01-05", "2024-01-06", "2024-02-01")
    return typed(spark, [reading(date, temp_c=7.0) for date in dates])


def test_partial_writes_are_never_read_and_are_cleaned_up_on_recovery(
    spark, store, readings
):
    with pytest.raises(drills.InjectedFailure):
        drills.FailingCopyTable(**vars(store.daily)).replace(
            reports.daily_stats(readings)
        )
    (partial_copy,) = copies(store)
    assert maxima(spark.read.parquet(str(partial_copy))) == [UPDATED_ROWS[1]]
    assert maxima(store.daily.read()) == STORED_ROWS

    with pytest.raises(drills.InjectedFailure):
        drills.FailingSwapTable(**vars(store.daily)).upsert(
            reports.daily_stats(readings)
        )
    assert maxima(spark.read.parquet(store.daily.path)) == UPDATED_ROWS[:2]
    assert maxima(store.daily.read()) == UPDATED_ROWS

    for _ in range(2):
        assert maxima(daily_jobs.update_daily_stats(readings, store)) == UPDATED_ROWS
        assert maxima(spark.read.parquet(store.daily.path)) == UPDATED_ROWS
        assert copies(store) == []


def test_recovery_applies_but_keeps_journal_of_another_process(spark, store, readings):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(drills.InjectedFailure):
        patch.setattr(journal, "_own_copies", {})
        drills.FailingSwapTable(**vars(store.daily)).upsert(
            reports.daily_stats(readings)
        )
    daily_jobs.update_daily_stats(readings, store)
    assert maxima(spark.read.parquet(store.daily.path)) == UPDATED_ROWS
    assert [(journal_dir / "_applied").exists() for journal_dir in copies(store)] == [
        True
    ]


def test_partially_deleted_journal_is_not_reapplied(store, readings, monkeypatch):
    original_drop = files.drop_own_folder

    def fail_during_delete(spark, path: str) -> None:
        if Path(path).is_file():
            return original_drop(spark, path)
        for file in [Path(path) / "_applied", *Path(path).glob("*.parquet")]:
            file.unlink()
        raise ConnectionError("stopped")

    monkeypatch.setattr(files, "drop_own_folder", fail_during_delete)
    with pytest.raises(ConnectionError):
        store.daily.replace(reports.daily_stats(readings))
    assert maxima(store.daily.read()) == UPDATED_ROWS[1:4]


def test_leftovers_of_another_process_are_listed_but_not_modified(
    spark, store, readings
):
    def snapshot_files() -> dict[str, bytes]:
        return {
            str(x): x.read_bytes() for x in Path(store.root).rglob("*") if x.is_file()
        }

    baseline = snapshot_files()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(drills.InjectedFailure):
        patch.setattr(journal, "_own_copies", {})
        drills.FailingCopyTable(**vars(store.daily)).replace(
            reports.daily_stats(readings)
        )
    # Simulate the orphan files left when Spark's writers and the daily close are killed.
    for folder in (
        "daily_stats/_temporary/0",
        "month_digests.amendments/.spark-staging-1/year_month=202401",
        "staging_daily_stats",
    ):
        Path(store.root, folder).mkdir(parents=True)
        Path(store.root, folder, "part-0.parquet").write_bytes(b"PAR1")
    before_listing = snapshot_files()
    sizes = {
        path: len(content)
        for path, content in before_listing.items()
        if path not in baseline
    }

    leftovers_df = leftovers.list_leftovers(ReportStore(spark, store.root))
    assert dict(collect_tuples(leftovers_df, "path", "n_bytes")) == sizes
    assert len(set(collect_tuples(leftovers_df, "table_name", "kind"))) == 4
    assert collect_tuples(leftovers.summarise_leftovers(store)) == [
        (
            "daily_stats",
            len(STORED_ROWS),
            True,
            len(sizes) - 1,
            sum(sizes.values()) - 4,
        ),
        ("month_digests", None, True, 1, 4),
    ]
    assert snapshot_files() == before_listing


def test_pending_journal_is_reported_as_leftover_only_after_recovery(
    store, readings, monkeypatch
):
    def has_leftovers(output_path: str) -> bool:
        cli.main(
            [
                "list-leftovers",
                "--store",
                store.root,
                "--by-table",
                "--output",
                output_path,
            ]
        )
        return store.spark.read.parquet(output_path).first().has_leftovers

    monkeypatch.setattr(cli, "build_session", lambda: store.spark)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(drills.InjectedFailure):
        patch.setattr(journal, "_own_copies", {})
        drills.FailingSwapTable(**vars(store.daily)).upsert(
            reports.daily_stats(readings)
        )
    assert not has_leftovers(f"{store.root}-torn")
    daily_jobs.update_daily_stats(readings, store)
    assert has_leftovers(f"{store.root}-recovered")


def test_recovery_drill_does_not_checkpoint_daily_updates(store, readings, monkeypatch):
    monkeypatch.setattr(
        tables, "checkpoint", checkpoint_spy := Mock(wraps=tables.checkpoint)
    )
    stages = drills.recover_failed_writes(readings, store, dense=[])
    assert maxima(stages.filter("stage = 'failed'")) == STORED_ROWS
    assert maxima(stages.filter("stage = 'recovered'")) == UPDATED_ROWS
    assert (checkpoint_spy.call_count, copies(store)) == (0, [])
