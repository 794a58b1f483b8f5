"""Round-trip tests for the per-station SQLite report exports."""

import math
import sqlite3
from contextlib import closing

from skyledger import cli, schemas
from skyledger.plans import handover, queries
from skyledger.sources.dataset import Dataset
from skyledger.sources.history import without_nan
from skyledger.sources.store import ReportStore
from tests.builders import day_row, make_df, month_row, parse_date, collect_tuples


def select(db_bytes: bytes, statement: str) -> list[tuple]:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(db_bytes)
        return connection.execute(statement).fetchall()


def test_exported_files_match_stored_rows(spark, datasets):
    dataset = Dataset(spark, datasets["sample"])
    exported = (
        queries.export_station_reports(spark, dataset.folder)
        .orderBy("station_id")
        .collect()
    )
    stored_reports = [
        dataset.daily(),
        dataset.calendar(),
        *dataset.monthly_statistics(),
    ]
    for (table, layout), report in zip(handover.REPORT_LAYOUTS.items(), stored_reports):
        actual = []
        for station in exported:
            rows = select(station.content, f"SELECT * FROM {table}")
            assert station[layout.counter] == len(rows)
            actual += [(station.station_id, *row) for row in rows]
        assert actual == collect_tuples(
            without_nan(report), "station_id", *layout.columns
        )


def test_repeated_export_keeps_only_latest_file_per_station(
    spark, tmp_path, monkeypatch
):
    store = ReportStore(spark, str(tmp_path / "store"))
    target = tmp_path / "for the owners"
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    daily_row = day_row(
        1,
        parse_date("2024-02-29"),
        temp_min=3.0,
        temp_max=math.nan,
        sunshine_hours=2**62 + 1,
    )
    store.daily.create(make_df(spark, [daily_row], schemas.DAILY))
    for hot_days in (2, 99):
        monthly_row = month_row(-7, 202401, temp_avg=0.1 + 0.2, hot_days=hot_days)
        store.temp_monthly.upsert(make_df(spark, [monthly_row], schemas.TEMP_MONTHLY))
        cli.main(["export-reports", "--store", store.root, "--target", str(target)])

    exported = {file.name: file.read_bytes() for file in target.iterdir()}
    assert sorted(exported) == ["-7.sqlite", "1.sqlite"]
    daily_sql = (
        "SELECT day, typeof(temp_min), temp_max, sunshine_hours FROM daily_stats"
    )
    monthly_sql = (
        "SELECT yearMonth, avg_temp_m, heisseTage, eistage FROM temp_stats_monthly"
    )
    assert select(exported["1.sqlite"], daily_sql) == [(29, "real", None, 2**62 + 1)]
    assert select(exported["-7.sqlite"], monthly_sql) == [(202401, 0.1 + 0.2, 99, None)]
    assert (
        select(exported["1.sqlite"], monthly_sql)
        == select(exported["-7.sqlite"], daily_sql)
        == []
    )
