"""Tests for scaling shuffle partition counts with input size."""

import re

from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.models.sensor_faults import sensor_fault_scores
from skyledger.operators.partitioning import ROWS_PER_TASK_SETTING, gathered
from skyledger.sources import files
from tests.builders import (
    make_df,
    make_station_readings,
    settings,
    station_row,
    typed,
    written_frames,
)


def test_partition_count_scales_with_row_count(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        partition_counts = [
            gathered(spark.range(n), ["id"]).rdd.getNumPartitions()
            for n in (1000, 3000)
        ]
    assert partition_counts == [10, 30]


def test_input_size_estimate_handles_special_characters_in_paths(spark, tmp_path):
    folder = tmp_path / "a b%20c"
    spark.range(100, numPartitions=3).write.parquet(str(folder))
    expected_bytes = sum(file.stat().st_size for file in folder.glob("*.parquet"))
    assert (
        files.estimate_input_bytes(
            spark.read.parquet(str(folder)).filter(F.col("id") > 5)
        )
        == expected_bytes
    )
    assert files.estimate_input_bytes(spark.range(100)) == 0


def test_fault_scores_shuffle_hourly_data_once_per_baseline(spark):
    stations_df = make_df(
        spark,
        [station_row(station_id, region=1) for station_id in range(4)],
        schemas.STATIONS,
    )
    with written_frames() as writes:
        assert (
            sensor_fault_scores(
                typed(spark, make_station_readings(5)), stations_df
            ).count()
            == 50
        )
    (plan,) = [plan for columns, plan in writes if "departure" in columns]
    assert plan.count("REPARTITION") == 2
    assert not re.search(r"Exchange .*hour#", plan)
