"""Test the physical plan properties that let the jobs scale on a large cluster."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from skyledger.catalog import all_queries, sql_definition
from skyledger.functions.periods import last_finished_month
from skyledger.operators import months, rollups
from skyledger.operators.joins import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    join_lookup,
)
from skyledger.operators.partitioning import ROWS_PER_TASK_SETTING, estimate_row_count
from skyledger.operators.series import SLICES_PER_DAY_SETTING, with_time_slice
from skyledger.plans import reports, transfer
from skyledger.schemas import MEASURES, STATION_MONTH
from skyledger.sources.dataset import Dataset
from skyledger.sources.readings import scan_readings, to_typed_readings
from tests.awkward import DENSE_STATION
from tests.builders import parse_date, settings, collect_tuples
from tests.comparison import assert_same_rows, run_sql

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_ROWS_SETTING: 0,
}
SLICED_QUERIES = [
    "checked_daily_temperature",
    "hourly_rain",
    "hourly_temperature_grid",
    "late_arrival_report",
    "peak_rain_intensity",
    "rain_counter_carryover",
    "reading_gaps",
    "sort_by_time",
    "stuck_sensor_runs",
    "temperature_spikes",
    "time_weighted_daily",
]


def assert_matches_sql(dataset: Dataset, name: str) -> None:
    query = all_queries()[name]
    actual = query(dataset.spark, dataset.folder).toArrow()
    assert_same_rows(actual, run_sql(sql_definition(query), dataset.folder))


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def count_scanned_rows(dataset: Dataset, name: str) -> int:
    """Count the raw readings a query scans across all of its Spark jobs."""
    counter = dataset.spark.sparkContext.accumulator(0)
    raw_df = dataset.raw_readings()

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    instrumented_df = to_typed_readings(raw_df.mapInArrow(count_rows, raw_df.schema))
    with patch.object(Dataset, "readings", return_value=instrumented_df):
        all_queries()[name](dataset.spark, dataset.folder).toArrow()
    return counter.value


@pytest.fixture(scope="module")
def dataset(spark, datasets):
    return Dataset(spark, datasets["awkward"])


@pytest.fixture(scope="module")
def ingested(dataset, tmp_path_factory):
    target = tmp_path_factory.mktemp("ingested")
    transfer.ingest_readings(dataset.raw_readings(), str(target))
    return scan_readings(dataset.spark, str(target / "readings"))


@pytest.mark.parametrize(
    ("dense", "shuffles"), [([], 1), (None, 2), ([DENSE_STATION], 2)]
)
def test_daily_report_scans_and_parses_once(dataset, dense, shuffles):
    plan = get_final_plan(reports.daily_stats(dataset.readings(), dense=dense))
    assert [plan.count(operator) for operator in ("FileScan", "RLIKE", "Exchange")] == [
        1,
        1,
        shuffles,
    ]
    assert not re.search("Python|Pandas|Arrow|Join|rain_month", plan)


@pytest.mark.parametrize("dense", [[], [DENSE_STATION]])
def test_daily_sort_partition_count_scales_with_row_count(spark, dataset, dense):
    with settings(
        spark, {ROWS_PER_TASK_SETTING: estimate_row_count(dataset.readings()) // 12 + 1}
    ):
        assert (
            rollups.daily_measures_from_readings(
                dataset.readings(), dense=dense
            ).rdd.getNumPartitions()
            == 12
        )
        assert_matches_sql(dataset, "daily_temperature")


def test_daily_job_with_dense_station_scans_measures_once(spark, dataset):
    n_readings = dataset.raw_readings().count()
    with settings(spark, {HOT_KEY_ROWS_SETTING: n_readings // 4}):
        assert dataset.dense_stations() == [DENSE_STATION]
        assert_matches_sql(dataset, "daily_stats")
        assert count_scanned_rows(dataset, "daily_stats") == n_readings


def test_dense_station_duplicates_are_preaggregated_across_tasks(spark):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "1L AS station_id",
        "'2024-01-01' AS ts",
        *[f"2D AS {name}" for name in MEASURES],
    )
    with patch.object(
        rollups, "mark_upper_half", wraps=rollups.mark_upper_half
    ) as sort_spy:
        daily_df = reports.daily_stats(to_typed_readings(duplicates_df), dense=[1])
    assert collect_tuples(sort_spy.call_args.args[0], "n_temp") == [(1000,)] * 8
    assert collect_tuples(daily_df, "temp_med", "sunshine_hours") == [(2, 1)]


@pytest.mark.parametrize(
    "name",
    [
        "refresh_monthly",
        "temp_stats_monthly",
        "yearly_climate_summary",
        "legacy_monthly_differences",
    ],
)
def test_monthly_queries_scan_readings_once(dataset, name):
    assert count_scanned_rows(dataset, name) == dataset.raw_readings().count()


def test_month_filter_is_pushed_down_before_timestamp_parsing(spark, dataset):
    plan = get_final_plan(all_queries()["filter_month"](spark, dataset.folder))
    assert re.search(r"PushedFilters: \[[^\]]*StringContains\(ts,2024-02-\)", plan)


def test_sunshine_report_reads_three_columns(dataset):
    plan = get_final_plan(reports.sun_stats_monthly(dataset.readings()))
    assert "ReadSchema: struct<station_id:bigint,ts:string,lux:double>" in plan


def test_month_filters_prune_partitions_of_ingested_table(ingested):
    last_month_df = months.filter_month(
        ingested, last_finished_month(parse_date("2024-03-15"))
    )
    key_filtered_df = months.filter_by_keys(
        ingested, months.distinct_station_months(last_month_df), STATION_MONTH
    )
    for df in (last_month_df, key_filtered_df):
        plan = get_final_plan(df)
        assert re.search(r"PartitionFilters: \[[^\]]*= 202402", plan)
        assert "RLIKE" not in plan


def test_series_operators_scan_readings_once(spark, dataset):
    plan = get_final_plan(all_queries()["hourly_rain"](spark, dataset.folder))
    assert plan.count("FileScan") == 1


def test_daily_extremes_apply_window_group_limit_before_shuffle(spark, dataset):
    plan = get_final_plan(
        all_queries()["daily_network_extremes"](spark, dataset.folder)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def join_with_hot_key(spark, spread_by: str):
    """Join 60,000 rows, a third of which share one key, to a lookup too large to broadcast."""
    skewed_df = spark.range(0, 60_000, numPartitions=24).withColumn(
        "key", F.expr("sign(id % 3) * id")
    )
    lookup_df = spark.range(60_000).select(F.col("id").cast("double").alias("key"))
    return join_lookup(skewed_df, lookup_df, ["key"], spread_by)


def count_rows_per_task(df) -> list[int]:
    partition_ids = df.select("id", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return partition_ids.value_counts().field("counts").to_pylist()


def test_hot_key_is_salted_even_without_aqe(spark):
    salting_only_conf = {HOT_KEY_ROWS_SETTING: 200, "spark.sql.adaptive.enabled": False}
    with settings(spark, NO_BROADCAST_CONF | salting_only_conf):
        partition_sizes = count_rows_per_task(join_with_hot_key(spark, spread_by="id"))
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 12_000


def test_aqe_splits_skewed_partition_when_salting_cannot(spark):
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partitions_conf):
        partition_sizes = count_rows_per_task(join_with_hot_key(spark, spread_by="key"))
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000


@pytest.mark.parametrize(
    "name",
    [
        "sort_by_time",
        "reading_gaps",
        "late_arrival_report",
        "regional_rollup",
        "repair_late_days",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(spark, dataset, name):
    with settings(spark, NO_BROADCAST_CONF | {HOT_KEY_ROWS_SETTING: 20}):
        assert_matches_sql(dataset, name)


def test_only_dense_station_gets_finer_slices_on_larger_cluster(spark, dataset):
    def get_max_slices_per_day(sliced_df) -> dict[bool, int]:
        slice_counts = sliced_df.groupBy("station_id", "obs_date").agg(
            F.count_distinct("slice").alias("n")
        )
        return dict(
            slice_counts.groupBy(F.col("station_id") == DENSE_STATION)
            .max("n")
            .collect()
        )

    readings = dataset.readings()
    large_cluster_conf = {
        "spark.sql.shuffle.partitions": 20_000,
        HOT_KEY_ROWS_SETTING: readings.count() // 4,
    }
    with settings(spark, large_cluster_conf):
        finely_sliced_df = with_time_slice(readings)
    assert get_max_slices_per_day(with_time_slice(readings)) == {False: 1, True: 1}
    assert get_max_slices_per_day(finely_sliced_df) == {False: 1, True: 55}


def test_dense_station_detection_needs_no_extra_scan(spark, dataset):
    with settings(spark, {SLICES_PER_DAY_SETTING: 55, HOT_KEY_ROWS_SETTING: 100}):
        assert (
            count_scanned_rows(dataset, "hourly_rain") == dataset.raw_readings().count()
        )


@pytest.mark.parametrize(("slices_per_day", "hot_rows"), [(3, 0), (1000, 1000)])
def test_results_are_independent_of_time_slicing(
    spark, dataset, slices_per_day, hot_rows
):
    slicing_conf = {
        SLICES_PER_DAY_SETTING: slices_per_day,
        HOT_KEY_ROWS_SETTING: hot_rows,
    }
    with settings(spark, slicing_conf), ThreadPoolExecutor(5) as pool:
        list(pool.map(partial(assert_matches_sql, dataset), SLICED_QUERIES))
