"""Tests for ingestion, archive import and sorted export. All malformed input is synthetic."""

import sqlite3
from contextlib import closing
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.catalog import with_shared_views
from skyledger.operators.joins import BROADCAST_ROWS_SETTING
from skyledger.plans import queries, reports, transfer
from skyledger.sources.archives import LOGGER_MEASURE_COLUMNS, read_archive_files
from skyledger.sources.dataset import Dataset
from skyledger.sources.readings import scan_readings
from tests.awkward import write_dataset
from tests.builders import (
    parse_datetime,
    make_df,
    reading,
    settings,
    collect_tuples,
    typed,
    written_frames,
)
from tests.comparison import assert_same_rows, run_sql

COLUMNS = ("timestamp", *LOGGER_MEASURE_COLUMNS)
VALID_ROW = ("2020-05-01 10:00:00+02:00", 12.5, 0, 3.25, 900.0)


def test_ingest_quarantines_invalid_rows_and_sorts_each_file(spark, datasets, tmp_path):
    dataset = Dataset(spark, datasets["awkward"])
    for _ in range(2):
        valid_df = transfer.ingest_readings(dataset.raw_readings(), str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "readings_quarantine"))
    assert valid_df.count() + quarantine_df.count() == dataset.raw_readings().count()
    assert ("junk", 99.0) in collect_tuples(quarantine_df, "ts", "temp_c")

    data_files = list(tmp_path.glob("readings/year_month=*/*.parquet"))
    assert len(data_files) > 1
    for file in data_files:
        sort_keys = [
            (row["station_id"], row["ts"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)

    columns = dataset.readings().columns
    ingested_df = scan_readings(spark, str(tmp_path / "readings"))
    assert collect_tuples(ingested_df, *columns) == collect_tuples(
        dataset.readings(), *columns
    )


def test_strict_ingest_fails_before_overwriting_existing_data(spark, tmp_path):
    def ingest(*timestamps):
        raw_df = make_df(spark, map(reading, timestamps), schemas.RAW_READINGS)
        return transfer.ingest_readings(raw_df, str(tmp_path), strict=True)

    ingested_df = ingest("2024-01-01")
    with pytest.raises(transfer.InvalidTimestampError, match="junk"):
        ingest("2024-02-01", "junk")
    assert collect_tuples(ingested_df, "ts") == [(parse_datetime("2024-01-01"),)]


def test_export_is_sorted_by_timestamp_in_filename_order(spark, datasets, tmp_path):
    readings_df = Dataset(spark, datasets["awkward"]).readings()
    transfer.export_by_time(readings_df, str(tmp_path / "export"))
    data_files = sorted(tmp_path.glob("export/*.parquet"))
    timestamps = [
        ts for file in data_files for ts in pq.read_table(file)["ts"].to_pylist()
    ]
    assert len(data_files) > 1
    assert timestamps == [ts for (ts,) in collect_tuples(readings_df, "ts")]


def test_export_shuffles_readings_once_when_timestamps_exceed_broadcast_threshold(
    spark, tmp_path
):
    timestamps = [
        f"2024-01-{d} {h}:0{m}"
        for d in range(10, 30)
        for h in range(10, 24)
        for m in "0123"
    ]
    timestamps = sorted(
        timestamps
        + ["2000-01-01 00:00"] * 400
        + ["2000-01-01 00:01", "1969-12-31 23:59"]
    )
    readings_df = typed(spark, map(reading, timestamps))
    with settings(
        spark, {BROADCAST_ROWS_SETTING: 500}
    ), written_frames() as captured_writes:
        exported_df = transfer.export_by_time(readings_df, str(tmp_path / "export"))
    assert captured_writes[0][1].count(" Exchange ") == 1
    assert collect_tuples(exported_df, "ts", "time_rank") == [
        (parse_datetime(ts), timestamps.index(ts) + 1) for ts in timestamps
    ]
    parts = [
        pq.read_table(file)["ts"] for file in sorted(tmp_path.glob("export/*.parquet"))
    ]
    assert [ts for part in parts for ts in part.to_pylist()] == [
        *map(parse_datetime, timestamps)
    ]


def write_logger_file(
    path: Path, rows, columns=COLUMNS, table="weather_data", script=""
) -> bytes:
    with closing(sqlite3.connect(path)) as conn:
        conn.executescript(f"CREATE TABLE {table} ({', '.join(columns)}); {script}")
        conn.executemany(
            f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})", rows
        )
        conn.commit()
    return path.read_bytes()


def test_invalid_archives_are_reported_and_yield_no_rows(spark, tmp_path):
    large_archive = write_logger_file(tmp_path / "long", [VALID_ROW] * 2000)
    infinite_view_sql = (
        f"CREATE VIEW weather_data({', '.join(COLUMNS)}) AS WITH RECURSIVE n(i) AS"
        " (SELECT 1 UNION ALL SELECT i FROM n) SELECT i, i, i, i, i FROM n"
    )
    cases = [
        (None, "no content"),
        (b"", "no content"),
        (b"temp;rain\n" * 99, "not a database"),
        (large_archive[:50], "cut short"),
        (large_archive[:-10], "cut short"),
        (large_archive[:-4096], "cut short"),
        (large_archive[:-4096] + b"\xff" * 4096, "damaged"),
        (write_logger_file(tmp_path / "other", [VALID_ROW], table="other"), "no table"),
        (
            write_logger_file(
                tmp_path / "view", [], table="other", script=infinite_view_sql
            ),
            "no table",
        ),
        (
            write_logger_file(tmp_path / "narrow", [VALID_ROW[:4]], COLUMNS[:4]),
            "no column solar",
        ),
    ]
    archive_rows = [
        {"archive_id": archive_id, "station_id": 1, "content": content}
        for archive_id, (content, _) in enumerate(cases)
    ]
    output_dir = tmp_path / "imported"
    archives_df = make_df(spark, archive_rows, schemas.ARCHIVES)
    imported_df = transfer.import_station_archives(archives_df, str(output_dir))

    assert imported_df.isEmpty()
    failures = collect_tuples(
        spark.read.parquet(str(output_dir / "broken_archives")), "archive_id", "reason"
    )
    for (_, reason), (_, expected_prefix) in zip(failures, cases, strict=True):
        assert reason.startswith(expected_prefix)


def test_valid_archives_are_imported_regardless_of_layout(spark, tmp_path):
    upload_dir = tmp_path / "uploads" / "station_id=4000000001"
    upload_dir.mkdir(parents=True)
    edge_case_rows = [
        ("2020-05-02", "n/a", b"\x01", None, "7"),
        (20200503, 1, 1, 1, 1),
        *[VALID_ROW] * 2,
    ]
    invalid_utf8_sql = (
        "INSERT INTO weather_data (timestamp) VALUES (CAST(x'ff32' AS TEXT));"
    )
    write_logger_file(upload_dir / "odd", edge_case_rows, script=invalid_utf8_sql)
    write_logger_file(
        upload_dir / "wide",
        [(9, *VALID_ROW[::-1])],
        ["volts", *map(str.upper, COLUMNS[::-1])],
    )
    write_logger_file(
        upload_dir / "logged", [VALID_ROW], script="PRAGMA journal_mode = WAL;"
    )
    (upload_dir / "padded").write_bytes(
        write_logger_file(upload_dir / "unused", []) + bytes(10)
    )

    output_dir = tmp_path / "imported"
    for _ in range(2):
        archives_df = read_archive_files(spark, str(upload_dir.parent))
        imported_df = transfer.import_station_archives(archives_df, str(output_dir))
    assert collect_tuples(imported_df, "station_id", "ts", *schemas.MEASURES) == [
        *[(4000000001, parse_datetime("2020-05-01 10:00"), 12.5, 0, 3.25, 900)] * 4,
        (4000000001, parse_datetime("2020-05-02"), None, None, None, None),
    ]
    assert spark.read.parquet(str(output_dir / "archive_quarantine")).count() == 2
    assert spark.read.parquet(str(output_dir / "broken_archives")).isEmpty()
    report_df = reports.daily_stats(
        scan_readings(spark, str(output_dir / "archive_readings"))
    )
    assert collect_tuples(report_df, "day", "temp_med") == [(1, 12.5), (2, None)]


def test_sample_archive_import_matches_direct_sqlite_reads(spark, datasets, tmp_path):
    dataset_dir, rows = datasets["larger_sample"], []
    for archive in pq.read_table(f"{dataset_dir}/station_archives.parquet").to_pylist():
        db_path = tmp_path / f"{archive['archive_id']}.sqlite"
        db_path.write_bytes(archive["content"] or b"")
        with closing(sqlite3.connect(db_path)) as conn:
            try:
                sqlite_rows = list(
                    conn.execute(f"SELECT {', '.join(COLUMNS)} FROM weather_data")
                )
            except sqlite3.DatabaseError:
                continue
        for ts, *values in sqlite_rows:
            numeric_values = [
                value if isinstance(value, int | float) else None for value in values
            ]
            measures = dict(zip(schemas.MEASURES, numeric_values))
            rows.append(reading(ts, archive["archive_id"], **measures))

    query = "SELECT station_id AS archive_id, ts, temp_c, rain_day, rain_month, lux FROM typed"
    expected = run_sql(
        with_shared_views(query), write_dataset(tmp_path, {"readings": rows})
    )
    imported_df = queries.import_station_archives(spark, dataset_dir).drop("station_id")
    assert_same_rows(imported_df.toArrow(), expected)
    assert expected.num_rows > 0
