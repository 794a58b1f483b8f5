"""Test the streaming jobs with crashes, replayed batches, and late or out-of-order data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.catalog import sql_definition
from skyledger.operators.joins import HOT_KEY_ROWS_SETTING
from skyledger.operators.partitioning import estimate_batch_rows
from skyledger.plans import monthly_jobs
from skyledger.sources.dataset import Dataset
from skyledger.sources.store import ReportStore
from skyledger.sources.tables import Table
from skyledger.streaming import queries
from skyledger.streaming.current_conditions import CurrentConditions
from skyledger.streaming.daily_close import DailyClose
from skyledger.streaming.frost_episodes import FrostEpisodes
from skyledger.streaming.ingest import AllReadings, DistinctReadings
from skyledger.streaming.job import read_raw_stream
from skyledger.streaming.monthly_refresh import StoreMismatchError, MonthlyRefresh
from skyledger.streaming.regional_window import RegionalWindow
from skyledger.streaming.replay import replay
from skyledger.streaming.silent_stations import SilentStations
from skyledger.streaming.threshold_alerts import ThresholdAlerts
from tests.builders import (
    parse_datetime,
    make_df,
    make_station_readings,
    get_physical_plan,
    reading,
    settings,
    collect_tuples,
    typed,
    written_frames,
)

# Each job's query, its static tables, and whether its input must be ordered by arrival time.
JOBS = {
    MonthlyRefresh: (queries.stream_monthly_refresh, [], False),
    DailyClose: (queries.stream_daily_close, [], True),
    AllReadings: (queries.stream_ingest_readings, [], False),
    DistinctReadings: (queries.stream_distinct_readings, [], False),
    CurrentConditions: (queries.stream_current_conditions, [], False),
    ThresholdAlerts: (queries.stream_threshold_alerts, [Dataset.temp_monthly], False),
    FrostEpisodes: (queries.stream_frost_episodes, [], True),
    RegionalWindow: (queries.stream_regional_window, [Dataset.stations], False),
    SilentStations: (queries.stream_silent_stations, [], True),
}


def run(job):
    job.start(read_raw_stream(job.spark, f"{job.root}/inbox")).awaitTermination()


def deliver(job, raw_data):
    df = (
        make_df(job.spark, raw_data, schemas.RAW_READINGS)
        if isinstance(raw_data, list)
        else raw_data
    )
    df.write.mode("append").parquet(f"{job.root}/inbox")
    run(job)
    return job.read()


def run_with_a_crash(job_type, dataset, root):
    """Run two batches, crash between the second's write and its checkpoint commit, then restart."""
    _, table_loaders, requires_ordering = JOBS[job_type]

    def create_job():
        return job_type(
            dataset.spark, root, *[load_table(dataset) for load_table in table_loaders]
        )

    def write_then_fail(batch, batch_id):
        create_job().write_batch(batch, batch_id)
        raise ConnectionError("stopped")

    raw_df = dataset.raw_readings()
    in_first_batch = F.expr(
        "received_at < '2024-01-01 03:00'" if requires_ordering else "hash(ts, lux) > 0"
    )
    deliver(create_job(), raw_df.filter(in_first_batch))
    failing_job = create_job()
    failing_job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(failing_job, raw_df.filter(~in_first_batch))
    run(create_job())
    return create_job().read().toArrow()


@pytest.fixture(scope="module")
def after_crashes(spark, datasets, tmp_path_factory):
    dataset = Dataset(spark, datasets["awkward"])
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(
                run_with_a_crash, job, dataset, str(tmp_path_factory.mktemp("job"))
            )
            for job in JOBS
        }


def test_monthly_stream_rejects_store_populated_by_another_job(spark, tmp_path):
    job = MonthlyRefresh(spark, str(tmp_path))
    monthly_jobs.refresh_monthly(
        typed(spark, [reading("2024-01-05", temp_c=-7)]), job.store
    )
    with pytest.raises(StoreMismatchError):
        deliver(job, [reading("2024-01-06", temp_c=9)])
    assert collect_tuples(job.read(), "temp_min", "frost_days") == [(-7, 1)]


def test_micro_batches_match_batch_job_with_constant_state_file_count(spark, tmp_path):
    job = MonthlyRefresh(spark, f"{tmp_path}/live")
    batch_store = ReportStore(spark, f"{tmp_path}/all")
    rows = [
        reading(
            f"2024-0{1 + n % 2}-1{n % 7} 1{n % 3}:00",
            n % 3,
            temp_c=n % 11 - 2,
            lux=500 * n,
        )
        for n in range(60)
    ]
    state_file_counts = set()
    for offset in range(0, len(rows), 6):
        deliver(job, rows[offset : offset + 6])
        state_file_counts.add(len(list(Path(job.digests_path).rglob("*.parquet"))))
    monthly_jobs.refresh_monthly(typed(spark, rows), batch_store)
    assert collect_tuples(job.read()) == collect_tuples(batch_store.monthly_overview())
    assert state_file_counts == {2}


def test_late_row_is_deduplicated_against_same_station_day_only(spark, tmp_path):
    job = DistinctReadings(spark, str(tmp_path))
    times = ["2024-01-01 06:00", "2024-01-01 07:00", "2024-01-02"]
    deliver(job, [reading(time, station) for time in times for station in (1, 2)])
    late_df = job.readings.read().filter(f"station_id = 2 AND ts = '{times[0]}'")
    assert collect_tuples(job.stored_beside(late_df), "station_id", "ts") == [
        (2, parse_datetime(x)) for x in times[:2]
    ]


def test_day_closes_by_arrival_time_and_is_never_updated(spark, tmp_path):
    job = DailyClose(spark, str(tmp_path))
    open_day_rows = [
        reading("2024-01-01 12:00", received="2024-01-01 12:00", temp_c=1),
        reading("2024-01-01 13:00", received="2024-01-02 23:59:59.999999", temp_c=2),
        reading("2030-01-01", station=2, received="2024-01-02"),
    ]
    assert deliver(job, open_day_rows).isEmpty()
    assert deliver(job, [reading(None, received="2024-01-03")]).isEmpty()
    late_rows = [reading("2024-01-01 14:00", received="2024-01-03", temp_c=30)]
    assert collect_tuples(deliver(job, late_rows), "day", "temp_max", "temp_med") == [
        (1, 2, 1.5)
    ]


def test_late_reading_merges_frost_episodes_across_month_boundary(spark, tmp_path):
    job = FrostEpisodes(spark, str(tmp_path))
    start_ts = "2024-01-31 21:00"
    end_ts = "2024-02-01 05:00"
    initial_rows = [
        reading(time, received=time, temp_c=-1) for time in (start_ts, end_ts)
    ]
    assert deliver(job, initial_rows).count() == 2
    late_rows = [reading("2024-02-01 01:00", received="2024-02-02 01:00", temp_c=-4)]
    assert collect_tuples(deliver(job, late_rows)) == [
        (1, parse_datetime(start_ts), parse_datetime(end_ts), 3, -4)
    ]


def test_future_event_time_does_not_make_on_time_readings_late(spark, tmp_path):
    job = FrostEpisodes(spark, str(tmp_path))
    now = "2024-01-10 03:59:59"
    deliver(job, [reading("2024-01-11 03:59:59", station=2, received=now, temp_c=-1)])
    assert (
        deliver(job, [reading("2024-01-09 03:59:59", received=now, temp_c=-1)]).count()
        == 2
    )


def test_outage_is_emitted_on_timeout_and_closed_when_station_resumes(spark, tmp_path):
    job = SilentStations(spark, str(tmp_path))
    last_seen = "2024-01-31 12:00"
    rows_at_timeout = [reading(None, 1, last_seen), reading(None, 2, "2024-02-02")]
    assert collect_tuples(deliver(job, rows_at_timeout)) == []
    rows_after_timeout = [reading(None, 2, "2024-02-02 00:00:01")]
    assert collect_tuples(deliver(job, rows_after_timeout)) == [
        (1, parse_datetime(last_seen), None)
    ]
    resumed_rows = [reading(None, 1, "2024-02-03")]
    assert collect_tuples(deliver(job, resumed_rows)) == [
        (1, parse_datetime(last_seen), parse_datetime("2024-02-03"))
    ]


def test_duplicate_is_dropped_years_later_and_malformed_rows_are_quarantined(
    spark, tmp_path
):
    job = DistinctReadings(spark, str(tmp_path))
    deliver(
        job, [reading("2020-01-01", received="2020-01-01", temp_c=1), reading("junk")]
    )
    late_rows = [
        reading("2020-01-01T00:00:00Z", temp_c=1, lux=float("nan")),
        reading("2020-01-01", temp_c=2),
        reading(None),
    ]
    assert collect_tuples(deliver(job, late_rows), "temp_c", "lux") == [
        (1, None),
        (2, None),
    ]
    assert collect_tuples(job.quarantine.read(), "ts") == [(None,), ("junk",)]


def test_extreme_timestamps_do_not_fail_the_stream(spark, tmp_path):
    job = DistinctReadings(spark, str(tmp_path))
    dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    for _ in range(2):
        assert collect_tuples(deliver(job, [*map(reading, dates)]), "ts") == [
            (parse_datetime(day),) for day in dates
        ]


def test_distinct_readings_are_shuffled_once_per_append(spark, tmp_path):
    job = DistinctReadings(spark, str(tmp_path))
    rows = make_station_readings()
    with written_frames() as writes:
        for batch_id, batch in enumerate([rows[:300] * 2, rows[200:]]):
            job.write_batch(make_df(spark, batch, schemas.RAW_READINGS), batch_id)
    append_plans = [plan for columns, plan in writes if "day_number" in columns]
    assert [plan.count(" Exchange ") for plan in append_plans] == [1, 1]
    assert job.read().count() == len(rows)


def test_current_conditions_drops_outdated_readings_before_sorting(spark, tmp_path):
    extra_rows = [reading("2024-01-25", 1, rain_day=2), reading("2024-01-03", 2)]
    null_station_rows = [reading(f"2024-01-0{day}", None, temp_c=day) for day in (1, 2)]
    raw_df = make_df(
        spark,
        make_station_readings(2) + extra_rows + null_station_rows,
        schemas.RAW_READINGS,
    ).coalesce(1)
    conditions_df = CurrentConditions(spark, str(tmp_path)).prepare(raw_df)
    assert (
        "_without_outdated" in get_physical_plan(conditions_df).rpartition("Sort ")[2]
    )
    assert collect_tuples(
        conditions_df, "station_id", "temp_c", "day_min", "day_rain"
    ) == [
        (None, 2, 2, None),
        (0, 33, 29, None),
        (1, 33, None, 2),
        (2, None, None, None),
    ]


@pytest.mark.parametrize("hot_rows", [5, 1000])
def test_daily_close_skips_preaggregation(spark, tmp_path, hot_rows):
    job = DailyClose(spark, str(tmp_path))
    rows = [
        row | {"received_at": parse_datetime(row["ts"])}
        for row in make_station_readings(1)
    ]
    insert_patch = patch.object(
        Table, "insert_if_absent", autospec=True, side_effect=Table.insert_if_absent
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_rows}), insert_patch as insert_spy:
        for batch_id, batch in enumerate([rows[:9], rows[9:]]):
            job.write_batch(
                job.prepare(make_df(spark, batch, schemas.RAW_READINGS)), batch_id
            )
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(insert_spy.call_args.args[1])
    assert collect_tuples(job.read(), "day", "temp_med") == [
        (day, day + 12) for day in range(10, 18)
    ]


def test_hourly_lux_is_stored_in_narrow_rows_and_merged_across_batches(spark, tmp_path):
    job = MonthlyRefresh(spark, str(tmp_path))
    for batch_id, lux_by_hour in enumerate(
        [{10: 20_000, 11: 0}, {10: 0, 11: 40_000, 12: 20_000}]
    ):
        rows = [
            reading(f"2024-01-05 {hour}:00", temp_c=1, lux=lux)
            for hour, lux in lux_by_hour.items()
        ]
        job.write_batch(typed(spark, rows), batch_id)
    assert collect_tuples(job.read(), "sunshine_hours") == [(2,)]
    digests = spark.read.parquet(job.digests_path)
    assert len(digests.columns) < 20
    assert collect_tuples(digests.selectExpr("temp_c", "lux_counts[11]")) == [
        (None, 2),
        (1, None),
    ]


def test_monthly_stream_rejects_digests_with_incompatible_schema(spark, tmp_path):
    job = MonthlyRefresh(spark, str(tmp_path))
    spark.range(1).toDF("lux_sum_0").write.parquet(job.digests_path)
    with pytest.raises(StoreMismatchError, match="older digests"):
        deliver(job, [reading("2024-01-06")])


def test_batch_size_is_estimated_without_scanning(spark, tmp_path):
    job = MonthlyRefresh(spark, str(tmp_path))
    estimates = []

    def record_estimate(batch, batch_id):
        estimates.append(
            estimate_batch_rows(batch.filter("assert_true(station_id < 0) IS NULL"))
        )

    job.write_batch = record_estimate
    for n_stations in (1, 2000):
        deliver(
            job,
            make_df(
                spark, make_station_readings(n_stations), schemas.RAW_READINGS
            ).coalesce(1),
        )
    assert 0 < estimates[0] < estimates[1] < 100_000


def test_replay_emits_equal_intervals_then_hourly_live_batches(spark, tmp_path):
    job = AllReadings(spark, str(tmp_path))
    batches = []
    job.write_batch = lambda batch, _: batches.append(
        [n for (n,) in collect_tuples(batch, "station_id")]
    )
    times = ["00:30", "05:59", "06:00", "07:59", "08:00", "10:59"]
    rows = [reading(None, n, f"2024-03-10 {time}") for n, time in enumerate(times)]
    replay(
        make_df(spark, rows, schemas.RAW_READINGS),
        job,
        f"{job.root}/inbox",
        live_hours=2,
    )
    assert batches == [[0, 1], [2, 3], [4], [5]]
