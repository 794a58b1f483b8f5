"""Tests for importing station report databases, using synthetic valid and corrupt files."""

import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from skyledger import cli, schemas
from skyledger.plans import migration, monthly_jobs
from skyledger.plans.handover import REPORT_LAYOUTS
from skyledger.plans.migration import import_station_reports
from skyledger.sources.store import ReportStore
from tests.builders import make_df, month_row, reading, collect_tuples, typed


def write_database(path: Path, **tables: list[tuple]) -> None:
    """Write report tables to a SQLite database, padding short rows with nulls."""
    with closing(sqlite3.connect(path)) as conn:
        for table, rows in tables.items():
            columns = list(REPORT_LAYOUTS[table].columns.values())
            conn.execute(
                f"CREATE TABLE {table} (note, {', '.join(reversed(columns)).upper()})"
            )
            for row in rows:
                column_list, placeholders = ", ".join(columns[: len(row)]), ", ".join(
                    "?" * len(row)
                )
                conn.execute(
                    f"INSERT INTO {table} ({column_list}) VALUES ({placeholders})", row
                )
        conn.commit()


@pytest.fixture
def uploads(tmp_path):
    (tmp_path / "uploads").mkdir()
    return tmp_path / "uploads"


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, str(tmp_path / "store"))


def test_import_upserts_entire_last_row_and_casts_numeric_text(spark, uploads, store):
    existing_rows = [
        month_row(station, 202401, rain_total=9.0, rainy_days=9) for station in (-1, 2)
    ]
    store.rain_monthly.create(make_df(spark, existing_rows, schemas.RAIN_MONTHLY))
    rain_rows = [
        ("2024", "01", "202401", 5.5, 3),
        (2024, 1, 202401, None, " 4.0"),
        (2024, 2, 202402, 0.1 + 0.2, 2**62 + 1),
        (2024, 3, 202403, "nan", 1.5),
        (2024, 4, 202404, float("-inf"), b"7"),
    ]
    write_database(uploads / "-1.monthly.db", rain_stats_monthly=rain_rows)
    write_database(uploads / "-1.daily.db", daily_stats=[("2024", "02", 29, "-3.25")])
    for _ in range(2):
        assert import_station_reports(str(uploads), store).isEmpty()
        assert collect_tuples(store.rain_monthly.read().drop("year", "month")) == [
            (-1, 202401, None, 4),
            (-1, 202402, 0.1 + 0.2, 2**62 + 1),
            (-1, 202403, None, None),
            (-1, 202404, float("-inf"), None),
            (2, 202401, 9.0, 9),
        ]
        assert collect_tuples(store.daily.read(), "year_month", "day", "temp_min") == [
            (202402, 29, -3.25)
        ]


def test_invalid_files_are_reported_and_skipped(spark, uploads, store, monkeypatch):
    valid_tables = {"sun_stats_monthly": [(2024, 1, 202401, 50)]}
    for name in ("1.sqlite", "copy of 1.sqlite", "5.sqlite"):
        write_database(uploads / name, **valid_tables)
    (uploads / "2.sqlite").touch()
    (uploads / "3.sqlite").write_text("no database")
    (uploads / "4.sqlite").write_bytes((uploads / "1.sqlite").read_bytes()[:-1])
    for station, table in ((5, "report_dates"), (6, "other")):
        with closing(sqlite3.connect(uploads / f"{station}.sqlite")) as conn:
            conn.execute(f"CREATE TABLE {table} (year, month, yearMonth)")
    write_database(uploads / "7.sqlite", daily_stats=[(2023, 2, 29)], **valid_tables)
    write_database(
        uploads / "8.sqlite", report_dates=[(2024, 1, 202402)], **valid_tables
    )
    write_database(
        uploads / "9.sqlite",
        daily_stats=[(2**31 - 1, 1, 1), (2024, None, 1)],
        **valid_tables,
    )

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        f"import-reports --source {uploads} --store {store.root} --output {uploads}-x".split()
    )
    assert collect_tuples(
        spark.read.parquet(f"{uploads}-x"), "station_id", "reason"
    ) == [
        (None, "name is no station"),
        (2, "no content"),
        (3, "not a database"),
        (4, "cut short"),
        (5, "no column daysInMonth"),
        (6, "no report table"),
        (7, "no real date in daily_stats"),
        (8, "no real date in report_dates"),
        (9, "no real date in daily_stats"),
    ]
    assert collect_tuples(store.monthly_overview(), "station_id", "sunshine_hours") == [
        (1, 50)
    ]


def test_monthly_job_resumes_from_migrated_checkpoint(spark, uploads, store):
    history = [(2023, 12, 202312, 31), (2024, 1, 202401, 31)]
    write_database(
        uploads / "1.sqlite", report_dates=history, temp_stats_monthly=history
    )
    import_station_reports(str(uploads), store)
    dates = ("2023-12-05", "2024-01-05", "2024-02-05")
    monthly_jobs.refresh_monthly(
        typed(spark, [reading(date, temp_c=2) for date in dates]), store
    )
    maxima = collect_tuples(store.temp_monthly.read(), "year_month", "temp_max")
    assert maxima == [(202312, 31), (202401, 2), (202402, 2)]


def test_numeric_rows_are_not_stringified_and_last_file_takes_precedence(
    spark, uploads, store
):
    numeric_rows = [
        ("2024", "01", 202401, 0.1 + 0.2, 2**62 + 1),
        ("2024", "02", 202402, None, None),
    ]
    overflow_rows = [(2024, 1, 202401, 1, "9" * 19), (2024, 3, 202403, 2, "9" * 19)]
    write_database(uploads / "1.b.db", rain_stats_monthly=numeric_rows, daily_stats=[])
    write_database(uploads / "1.a.db", rain_stats_monthly=overflow_rows)
    assert migration._extract_report_rows(spark, str(uploads)).filter(
        "cells IS NULL"
    ).count() == len(numeric_rows)
    assert import_station_reports(str(uploads), store).isEmpty()
    assert collect_tuples(
        store.rain_monthly.read(), "year_month", "rain_total", "rainy_days"
    ) == [
        *[row[2:] for row in numeric_rows],
        (202403, 2, None),
    ]
