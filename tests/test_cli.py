"""End-to-end CLI tests, from ingesting raw readings to refreshing the report store."""

import pytest

from skyledger import cli, schemas
from skyledger.catalog import all_queries
from skyledger.models import forecasts
from skyledger.sources.store import ReportStore
from skyledger.streaming.regional_window import RegionalWindow
from tests.awkward import write_dataset
from tests.builders import (
    day_row,
    make_df,
    month_row,
    parse_date,
    reading,
    station_row,
    collect_tuples,
)

READINGS = [
    reading("2023-12-05 10:00", received="2024-01-02", temp_c=1),
    reading("2024-01-05 10:00", received="2024-01-05 10:00", temp_c=2),
    reading("2024-02-05 10:00", received="2024-02-05 10:00", temp_c=3),
    reading(None),
]


@pytest.fixture
def skyledger(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def dataset(tmp_path):
    tables = {
        "readings": READINGS,
        "stations": [station_row(1, region=7)],
        "stored_daily": [day_row(1, parse_date("2023-12-05"), temp_max=-9)],
        "stored_calendar": [month_row(1, 202401)],
    }
    return write_dataset(tmp_path, tables)


def test_batch_jobs_on_an_ingested_table(spark, skyledger, dataset, tmp_path):
    skyledger(f"ingest --source {dataset}/readings.parquet --target {tmp_path}/typed")
    skyledger(f"load-history --dataset {dataset} --store {tmp_path}/store")
    path_args = f"--source {tmp_path}/typed/readings --store {tmp_path}/store"
    store = ReportStore(spark, f"{tmp_path}/store")

    def get_daily_maxima():
        return [
            temp
            for _, temp in collect_tuples(store.daily.read(), "year_month", "temp_max")
        ]

    skyledger(f"close-month {path_args} --run-date 2024-03-15")
    assert get_daily_maxima() == [-9, 3]
    skyledger(f"backfill {path_args}")
    assert get_daily_maxima() == [-9, 2, 3]
    skyledger(f"repair-late-days {path_args}")
    assert get_daily_maxima() == [1, 2, 3]

    skyledger(f"refresh-monthly {path_args}")
    monthly_maxima = collect_tuples(store.monthly_overview(), "year_month", "temp_max")
    assert monthly_maxima == [(202312, None), (202401, 2), (202402, 3)]
    assert store.monthly_data.read().count() == 3
    skyledger(f"rebuild temp_stats_monthly {path_args}")
    assert collect_tuples(store.temp_monthly.read(), "temp_max") == [(1,), (2,), (3,)]


def test_batch_jobs_read_streaming_ingest_output(spark, skyledger, tmp_path):
    make_df(spark, READINGS, schemas.RAW_READINGS).write.parquet(f"{tmp_path}/inbox")
    skyledger(f"stream ingest --inbox {tmp_path}/inbox --store {tmp_path}/store")
    skyledger(
        f"export --source {tmp_path}/store/feed_readings --target {tmp_path}/export"
    )
    exported = spark.read.parquet(f"{tmp_path}/export")
    assert collect_tuples(exported, "time_rank", "temp_c") == [(1, 1), (2, 2), (3, 3)]


def test_stream_with_a_static_table(spark, skyledger, dataset, tmp_path):
    make_df(spark, READINGS, schemas.RAW_READINGS).write.parquet(f"{tmp_path}/inbox")
    command = (
        f"stream regional-window --inbox {tmp_path}/inbox --store {tmp_path}/store"
    )
    with pytest.raises(SystemExit, match="--static-table"):
        skyledger(command)
    skyledger(
        f"{command} --static-table {dataset}/stations.parquet --files-per-batch 2"
    )
    windows = RegionalWindow(spark, f"{tmp_path}/store", stations=None).read()
    assert (
        collect_tuples(windows, "region_id", "temp_avg") == [(7, 2)] * 4 + [(7, 3)] * 4
    )


@pytest.mark.parametrize(
    ("kind", "outputs"),
    [
        ("frost", ["probability"]),
        ("maximum", ["forecast", "forecast_low", "forecast_high"]),
    ],
)
def test_saved_model_forecasts_next_day(
    spark, skyledger, tmp_path, monkeypatch, kind, outputs
):
    rows = [reading(f"2024-02-{day}", temp_c=day % 5 - 2) for day in range(10, 30)]
    make_df(spark, rows, schemas.RAW_READINGS).write.parquet(f"{tmp_path}/readings")
    path_args = f"--source {tmp_path}/readings --model {tmp_path}/model"
    skyledger(f"train-forecast {kind} {path_args}")
    monkeypatch.setattr(
        forecasts, "fit_linear", lambda *_, **__: pytest.fail("trained again")
    )
    skyledger(f"forecast {path_args} --output {tmp_path}/forecast")
    forecast = spark.read.parquet(f"{tmp_path}/forecast")
    assert forecast.columns == ["station_id", "obs_date", *outputs]
    assert collect_tuples(forecast.dropna(), "obs_date") == [
        (parse_date("2024-03-01"),)
    ]


def test_queries_are_listed_and_run_by_name(
    spark, skyledger, dataset, tmp_path, capsys
):
    skyledger("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    skyledger(f"query classify_days --dataset {dataset} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
