"""Tests for amendments: merge-on-read, write amplification, crash recovery and idempotency."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources import amendments, files
from skyledger.sources.readings import to_typed_readings
from skyledger.sources.store import ReportStore
from skyledger.sources.tables import DuplicateKeyError, Table
from skyledger.streaming.monthly_refresh import MonthlyRefresh
from tests.builders import (
    make_df,
    month_row,
    reading,
    collect_tuples,
    typed,
    written_frames,
)

STORED_HOURS = {
    (station, month): 0 for station in range(10) for month in (202401, 202402)
}


def make_sunshine_df(spark, hours_by_key: dict):
    rows = [
        month_row(*key, sunshine_hours=value) for key, value in hours_by_key.items()
    ]
    return make_df(spark, rows, schemas.SUN_MONTHLY)


def collect_sunshine_hours(df) -> dict:
    rows = collect_tuples(df, *schemas.STATION_MONTH, "sunshine_hours")
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2] for row in rows}


def get_file_sizes(folder: str) -> dict[Path, int]:
    return {file: file.stat().st_size for file in Path(folder).rglob("*.parquet")}


@pytest.fixture
def table(spark, tmp_path):
    table = ReportStore(spark, str(tmp_path)).sun_monthly
    table.create(make_sunshine_df(spark, STORED_HOURS))
    return table


def test_latest_amendment_wins_and_base_files_are_unchanged_until_compaction(
    spark, table
):
    initial_files = get_file_sizes(table.path)
    expected = dict(STORED_HOURS)
    changes = [{(1, 202401): 1, (None, 202401): 1, (1, 202402): 1}, {(1, 202401): 2}]
    for version, change in enumerate(changes):
        table.amend(make_sunshine_df(spark, change), version)
        expected |= change
    assert (collect_sunshine_hours(table.read()), get_file_sizes(table.path)) == (
        expected,
        initial_files,
    )
    assert collect_sunshine_hours(table.read([202402])).keys() == {
        (n, 202402) for n in range(10)
    }

    last_change = {(2, 202401): 3, (3, 202401): 3, (1, 202403): 3}
    table.amend(make_sunshine_df(spark, last_change), 2)
    assert collect_sunshine_hours(table.read()) == expected | last_change
    assert collect_sunshine_hours(
        spark.read.parquet(table.path)
    ) == expected | last_change | {(1, 202402): 0}
    table.compact()
    assert (
        collect_sunshine_hours(spark.read.parquet(table.path)) == expected | last_change
    )


def test_amendments_are_merged_at_version_limit_without_rewriting_base_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(amendments, "MOST_VERSIONS", 3)
    initial_files = get_file_sizes(table.path)
    for version in (0, 0, 1, 2):
        table.amend(make_sunshine_df(spark, {(1, 202401): version}), version)
    assert len(get_file_sizes(table.path + amendments.AMENDMENTS_SUFFIX)) == 1
    assert (collect_sunshine_hours(table.read()), get_file_sizes(table.path)) == (
        STORED_HOURS | {(1, 202401): 2},
        initial_files,
    )


def test_upsert_and_replace_override_earlier_amendments(spark, table):
    amended = {(1, 202401): 1, (2, 202401): 1, (1, 202402): 1}
    table.amend(make_sunshine_df(spark, amended), 7)
    table.upsert(make_sunshine_df(spark, {(1, 202401): 2}))
    assert collect_sunshine_hours(table.read()) == STORED_HOURS | amended | {
        (1, 202401): 2
    }
    table.replace(table.read().filter("station_id = 2"))
    assert collect_sunshine_hours(table.read()) == {(2, 202401): 1, (2, 202402): 0}
    with pytest.raises(DuplicateKeyError):
        table.amend(table.read().union(table.read()), 8)


@pytest.mark.parametrize("suffix", ["", amendments.AMENDMENTS_SUFFIX])
def test_compaction_failure_in_either_table_loses_no_data(
    spark, table, monkeypatch, suffix
):
    updates = {(n, 202401): 2 for n in range(1, 6)}
    original_overwrite = Table._overwrite

    def overwrite_or_fail(target_table, df, mode):
        if target_table.path == table.path + suffix:
            raise ConnectionError("stopped")
        original_overwrite(target_table, df, mode)

    table.amend(make_sunshine_df(spark, {(0, 202401): 1, (1, 202401): 1}), 0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_overwrite", overwrite_or_fail)
        table.amend(make_sunshine_df(spark, updates), 1)
    assert (
        collect_sunshine_hours(table.read())
        == STORED_HOURS | {(0, 202401): 1} | updates
    )
    table.amend(make_sunshine_df(spark, updates), 1)
    assert (
        collect_sunshine_hours(table.read())
        == STORED_HOURS | {(0, 202401): 1} | updates
    )


def test_micro_batch_write_size_is_independent_of_table_size(
    spark, tmp_path, monkeypatch
):
    """Compare bytes written for one late reading in a month with 20 versus 20,000 stations."""
    bytes_written = Counter()
    original_drop = files.drop_own_folder

    def record_size_and_drop(session, path: str) -> None:
        bytes_written[n_stations] += sum(
            get_file_sizes(path.removeprefix("file:")).values()
        )
        original_drop(session, path)

    for n_stations in (20, 20_000):
        job = MonthlyRefresh(spark, f"{tmp_path}/{n_stations}")
        readings_df = spark.range(3 * n_stations).select(
            F.expr("id div 3 AS station_id"),
            F.expr("concat('2024-01-1', id % 3) AS ts"),
            *[F.rand(seed).alias(name) for seed, name in enumerate(schemas.MEASURES)],
        )
        job.write_batch(to_typed_readings(readings_df), 0)
        initial_files = get_file_sizes(job.root)
        with monkeypatch.context() as patch:
            patch.setattr(files, "drop_own_folder", record_size_and_drop)
            job.write_batch(
                typed(spark, [reading("2024-01-11 03:00", 7, temp_c=-5)]), 1
            )
        bytes_written[n_stations] += sum(
            size for _, size in get_file_sizes(job.root).items() - initial_files.items()
        )
        assert collect_tuples(
            job.read().filter("frost_days > 0"), "station_id", "temp_min"
        ) == [(7, -5)]
    assert bytes_written[20_000] < min(
        1.1 * bytes_written[20], sum(initial_files.values()) / 50
    )


def test_replaying_small_batch_is_idempotent(spark, tmp_path):
    job = MonthlyRefresh(spark, str(tmp_path))
    job.write_batch(
        typed(spark, [reading("2024-01-05", n, temp_c=8) for n in range(30)]), 0
    )
    for _ in range(2):
        job.write_batch(typed(spark, [reading("2024-01-05 06:00", 3, temp_c=4)]), 1)
    assert collect_tuples(
        job.read().filter("station_id = 3"), "temp_avg", "temp_med"
    ) == [(6, 6)]


def test_new_month_partition_is_written_once(spark, table):
    march = {(station, 202403): 5 for station in range(10)}
    with written_frames() as writes:
        table.amend(make_sunshine_df(spark, march), 0)
    assert len(writes) == 1
    table.amend(make_sunshine_df(spark, march), 0)
    assert collect_sunshine_hours(table.read()) == STORED_HOURS | march
