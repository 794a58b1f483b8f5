"""Test partition and row group pruning in the incremental jobs.

The tests deliberately corrupt the data a job should skip, so any scan that reads it fails.
"""

import datetime
from collections.abc import Callable
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import months, pruning
from skyledger.operators.joins import HOT_KEY_ROWS_SETTING
from skyledger.plans import daily_jobs, monthly_jobs, reports, transfer
from skyledger.rules import Rules
from skyledger.sources.readings import scan_readings
from skyledger.sources.store import ReportStore
from tests.builders import (
    make_df,
    month_row,
    parse_date,
    reading,
    settings,
    collect_tuples,
    typed,
)
from tests.damage import corrupt_row_groups

STATIONS = range(40)
MONTHS = (202311, 202312, 202401, 202402, 202403)
PER_MONTH = 100
# Every third station lags, station 1 is new, and station 99 stopped reporting long ago.
CHECKPOINTS = {n: 202402 if n % 3 else 202401 for n in STATIONS if n != 1} | {
    99: 201001
}
RAW_ROWS = [
    reading(
        datetime.datetime(*divmod(month, 100), 1) + datetime.timedelta(hours=5 * n),
        station,
        temp_c=station + n % 9,
        lux=400 * n,
    )
    for month in MONTHS
    for station in STATIONS
    for n in range(PER_MONTH)
    if (station, month) != (1, MONTHS[0])
]


def is_final(station: int, month: int) -> bool:
    return month < CHECKPOINTS.get(station, 0)


def corrupt_station_months(
    table: Path, predicate: Callable[[int, int], bool], spared_columns: int
) -> None:
    """Corrupt the station-months matching ``predicate``, except for their leading columns."""
    for file in table.glob("*/*.parquet"):
        corrupt_row_groups(
            file, partial(predicate, month=int(file.parent.name[-6:])), spared_columns
        )


@pytest.fixture
def table(spark, tmp_path) -> Path:
    """Ingest the readings with one row group per station-month and return the table path."""
    with settings(spark, {"parquet.block.row.count.limit": PER_MONTH}):
        transfer.ingest_readings(
            make_df(spark, RAW_ROWS, schemas.RAW_READINGS), str(tmp_path)
        )
    return tmp_path / "readings"


@pytest.fixture
def calendar(spark):
    return make_df(
        spark, [month_row(*key) for key in CHECKPOINTS.items()], schemas.CALENDAR
    )


@pytest.mark.parametrize("legacy", [False, True])
def test_refresh_reads_measures_of_pending_station_months_only(
    spark, table, calendar, legacy
):
    corrupt_station_months(table, is_final, spared_columns=1)
    results = []
    for readings in (scan_readings(spark, str(table)), typed(spark, RAW_ROWS)):
        store = ReportStore(spark, f"{table}-{len(results)}")
        store.calendar.create(calendar)
        monthly_jobs.refresh_monthly(readings, store, Rules(legacy=legacy))
        results.append(collect_tuples(store.monthly_overview()))
    assert results[0] == results[1]
    assert len(results[0]) == len(STATIONS) * len(MONTHS)


def test_checkpoint_filter_prunes_and_keeps_all_rows_of_new_station(
    spark, table, calendar
):
    corrupt_station_months(table, is_final, spared_columns=1)
    readings = scan_readings(spark, str(table))
    checkpoints = months.get_report_checkpoints(calendar)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        readings.filter("station_id = 2 AND year_month = 202401").collect()

    pending_df = months.filter_since_checkpoint(readings, checkpoints)
    counts = collect_tuples(
        pending_df.groupBy(*schemas.STATION_MONTH).agg(F.count("temp_c"))
    )
    all_keys = collect_tuples(months.distinct_station_months(typed(spark, RAW_ROWS)))
    assert counts == [(*key, PER_MONTH) for key in all_keys if not is_final(*key)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        scans = (
            pending_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("PartitionFilters: ")[1:]
        )
    scanned_months = [scan.split("]")[0].split()[-1].strip("()") for scan in scans]
    assert scanned_months == ["202402,202403", "202312", "202401"]


def test_inactive_station_does_not_widen_read_plan(spark, calendar):
    plan = monthly_jobs.refresh_reads(typed(spark, RAW_ROWS), calendar)
    assert collect_tuples(plan, "year_month", "due_stations", "access") == [
        (202311, 0, "skip"),
        (202312, 1, "stations"),
        (202401, 15, "stations"),
        (202402, 40, "whole"),
        (202403, 40, "whole"),
    ]


def test_month_close_detects_dense_stations_without_scanning_other_months(
    spark, table, monkeypatch
):
    corrupt_station_months(table, lambda _, month: month != 202402, spared_columns=0)
    expected = collect_tuples(
        reports.daily_stats(typed(spark, RAW_ROWS).filter("year_month = 202402"))
    )
    monkeypatch.setattr(reports, "daily_stats", Mock(wraps=reports.daily_stats))
    for threshold in (PER_MONTH, PER_MONTH - 1):
        readings = scan_readings(spark, str(table))
        store = ReportStore(spark, f"{table}-{threshold}")
        with settings(spark, {HOT_KEY_ROWS_SETTING: threshold}):
            closed_df = daily_jobs.close_previous_month(
                readings, store, parse_date("2024-03-15")
            )
        assert collect_tuples(closed_df) == expected
    skew_hints = [sorted(call.args[2]) for call in reports.daily_stats.call_args_list]
    assert skew_hints == [[], list(STATIONS)]


@pytest.mark.parametrize(
    ("most_ranges", "passing"),
    [(9, [-3, 0, 1, 4, 20]), (2, [*range(-3, 5), 20]), (1, [*range(-3, 21)])],
)
def test_station_filter_merges_ranges_across_smallest_gaps(spark, most_ranges, passing):
    ids = spark.range(-9, 30).toDF("station_id")
    predicate = pruning.build_station_filter(
        ids.filter("station_id IN (-3, 0, 1, 4, 20)"), most_ranges
    )
    assert [station for (station,) in collect_tuples(ids.filter(predicate))] == passing


def test_station_filter_has_no_false_negatives_for_many_or_extreme_ids(spark):
    ids = spark.range(-60_000, 60_000, 5).union(
        spark.range(-(2**63), 2**63 - 1, 2**62 + 1)
    )
    ids = ids.toDF("station_id")
    assert ids.filter(~pruning.build_station_filter(ids)).isEmpty()
    assert ids.filter(pruning.build_station_filter(ids.limit(0))).isEmpty()
