"""Tests for the incremental batch jobs: write scope, idempotency and failure recovery."""

from unittest.mock import Mock

import pytest

from skyledger import schemas
from skyledger.operators import rollups
from skyledger.plans import daily_jobs, drills, monthly_jobs, reports
from skyledger.rules import Rules
from skyledger.sources.store import ReportStore
from skyledger.sources.tables import Table
from tests.builders import (
    day_row,
    make_df,
    make_station_readings,
    month_row,
    parse_date,
    get_physical_plan,
    reading,
    collect_tuples,
    typed,
    written_frames,
)

YEAR_BOUNDARY_READINGS = [
    reading("2023-12-31 23:59:59", received="2023-12-31 23:59:59", temp_c=9),
    reading("2024-01-01 00:00:00", received="2024-01-01", temp_c=-10),
    reading("2024-01-01 00:00:01", received="2024-02-01", temp_c=2),
    reading("2024-01-20 12:00:00", received="2024-03-01", temp_c=6),
    reading("2024-02-01 00:00:00", received="2024-02-29", temp_c=4),
]


@pytest.fixture
def readings(spark):
    return typed(spark, YEAR_BOUNDARY_READINGS)


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, str(tmp_path))


def store_new_years_day(store):
    store.daily.create(
        make_df(store.spark, [day_row(1, parse_date("2024-01-01"))], schemas.DAILY)
    )


def store_checkpoint(store, *station_months):
    rows = [month_row(*key, days_in_month=5) for key in station_months]
    store.calendar.create(make_df(store.spark, rows, schemas.CALENDAR))


def collect_daily_minima(df):
    return collect_tuples(df, "year_month", "day", "temp_min")


def read_monthly_minima(store):
    return collect_tuples(store.temp_monthly.read(), "year_month", "temp_min")


@pytest.mark.parametrize(("legacy", "second_day"), [(False, 20), (True, 2)])
def test_close_previous_month_inserts_only_missing_days(
    readings, store, tmp_path, legacy, second_day
):
    store_new_years_day(store)
    for _ in range(2):
        daily_df = daily_jobs.close_previous_month(
            readings, store, parse_date("2024-02-15"), Rules(legacy=legacy)
        )
        assert collect_daily_minima(daily_df) == [
            (202401, 1, None),
            (202401, second_day, 6),
        ]
    assert [child.name for child in tmp_path.iterdir()] == ["daily_stats"]


def test_close_previous_month_creates_table_across_year_boundary(readings, store):
    daily_df = daily_jobs.close_previous_month(
        readings, store, parse_date("2024-01-01")
    )
    assert collect_daily_minima(daily_df) == [(202312, 31, 9)]


def test_backfill_inserts_completed_months_idempotently(readings, store):
    store_new_years_day(store)
    inserted_df = daily_jobs.backfill_daily_stats(
        readings, store, parse_date("2024-02-15")
    )
    rerun_df = daily_jobs.backfill_daily_stats(
        readings, store, parse_date("2024-02-15")
    )
    assert collect_daily_minima(inserted_df) == [(202312, 31, 9), (202401, 20, 6)]
    assert collect_daily_minima(rerun_df) == []
    assert collect_daily_minima(store.daily.read()) == [
        (202312, 31, 9),
        (202401, 1, None),
        (202401, 20, 6),
    ]


def test_repair_recomputes_late_days_from_all_their_readings(readings, store):
    store_new_years_day(store)
    first_run_df, rerun_df = (
        daily_jobs.repair_late_days(readings, store) for _ in range(2)
    )
    assert collect_tuples(first_run_df, "day", "action") == [
        (1, "update"),
        (20, "insert"),
    ]
    assert collect_tuples(rerun_df, "day", "action") == [(1, "update"), (20, "update")]
    assert collect_daily_minima(store.daily.read()) == [
        (202401, 1, -10),
        (202401, 20, 6),
    ]


def test_repair_rejects_legacy_day_numbering(readings, store):
    with pytest.raises(ValueError, match="legacy"):
        daily_jobs.repair_late_days(readings, store, Rules(legacy=True))


@pytest.mark.parametrize(("legacy", "january_minimum"), [(False, -10), (True, 2)])
def test_refresh_resumes_from_checkpoint(readings, store, legacy, january_minimum):
    store_checkpoint(store, (1, 202401), (2, 202402))
    monthly_jobs.refresh_monthly(readings, store, Rules(legacy=legacy))
    assert read_monthly_minima(store) == [(202401, january_minimum), (202402, 4)]
    assert collect_tuples(
        store.calendar.read(), "station_id", "year_month", "days_in_month"
    ) == [
        (1, 202312, 31),
        (1, 202401, 31),
        (1, 202402, 29),
        (2, 202402, 5),
    ]


def test_incremental_refreshes_match_full_build(readings, store):
    monthly_jobs.refresh_monthly(readings.filter("ts < '2024-01-10'"), store)
    for _ in range(2):
        monthly_jobs.refresh_monthly(readings, store)
        assert collect_tuples(store.temp_monthly.read()) == collect_tuples(
            reports.temp_stats_monthly(readings)
        )
    assert collect_tuples(store.rain_monthly.read()) == collect_tuples(
        reports.rain_stats_monthly(readings)
    )
    assert collect_tuples(store.sun_monthly.read()) == collect_tuples(
        reports.sun_stats_monthly(readings)
    )


@pytest.mark.parametrize("failing", ["sun_stats_monthly", "report_dates"])
def test_refresh_recovers_from_failure_between_table_writes(
    readings, store, monkeypatch, failing
):
    original_upsert = Table.upsert

    def upsert_or_fail(table, rows):
        if table.path.endswith(failing):
            raise ConnectionError("stopped")
        original_upsert(table, rows)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "upsert", upsert_or_fail)
        monthly_jobs.refresh_monthly(readings, store)
    assert store.calendar.read().isEmpty()

    monthly_jobs.refresh_monthly(readings, store)
    for table in (store.calendar, *store.monthly_statistics):
        assert collect_tuples(table.read(), "year_month") == [
            (202312,),
            (202401,),
            (202402,),
        ]


def test_fault_injection_aborts_refresh_after_one_table_write(spark, readings, store):
    with pytest.raises(drills.InjectedFailure):
        monthly_jobs.refresh_monthly(
            readings, drills.FaultInjectingStore(spark, store.root, writes=1)
        )
    assert sorted(table.read().count() for table in store.monthly_statistics) == [
        0,
        0,
        3,
    ]
    assert store.calendar.read().isEmpty()


def test_monthly_data_includes_late_arriving_readings(readings, store):
    monthly_jobs.update_monthly_data(
        readings.filter("received_at < '2024-02-15'"), store
    )
    monthly_df = monthly_jobs.update_monthly_data(readings, store)
    assert collect_tuples(monthly_df, "year_month", "n_readings", "observed_days") == [
        (202312, 1, 1),
        (202401, 3, 2),
        (202402, 1, 1),
    ]


def test_refresh_plan_does_not_broadcast_stored_months(spark, readings, tmp_path):
    make_df(spark, [month_row(1, 202401)], schemas.CALENDAR).write.parquet(
        f"{tmp_path}/months"
    )
    plan_df = monthly_jobs.refresh_plan(
        readings, *[spark.read.parquet(f"{tmp_path}/months")] * 4
    )
    assert get_physical_plan(plan_df).count("SortMergeJoin") == 4
    expected = [(202312, "skip"), (202401, "update"), (202402, "insert")]
    assert collect_tuples(plan_df, "year_month", "sun_action") == expected


def test_refresh_materializes_sunshine_instead_of_hourly_lux(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    with written_frames() as writes:
        monthly_jobs.refresh_monthly(typed(spark, make_station_readings(2)), store)
    assert not any("lux_sum_10" in columns for columns, _ in writes)
    assert collect_tuples(store.sun_monthly.read(), "sunshine_hours") == [(20,), (20,)]


def test_finalized_months_are_shuffled_only_for_calendar_updates(
    spark, tmp_path, monkeypatch
):
    store = ReportStore(spark, str(tmp_path))
    month_lengths = {202310: 31, 202311: 31, 202401: 31}
    rows = [
        month_row(1, month, days_in_month=n)
        for month, n in (month_lengths | {202213: 31}).items()
    ]
    store.calendar.create(make_df(spark, rows, schemas.CALENDAR))
    observed_months = ("2023-01", "2023-10", "2023-11", "2023-12", "2024-01")
    monkeypatch.setattr(
        rollups, "gathered", shuffle_spy := Mock(wraps=rollups.gathered)
    )
    readings = typed(
        spark, [reading(f"{month}-05", temp_c=3) for month in observed_months]
    )
    monthly_jobs.refresh_monthly(readings, store)
    shuffled_months = [
        month
        for (month,) in collect_tuples(shuffle_spy.call_args.args[0], "year_month")
    ]
    assert shuffled_months == [202301, 202311, 202312, 202401]
    assert collect_tuples(
        store.monthly_overview(), "year_month", "days_in_month", "temp_max"
    ) == [
        *[(month, 31, None) for month in (202213, 202301, 202310)],
        (202311, 30, None),
        (202312, 31, None),
        (202401, 31, 3),
    ]
