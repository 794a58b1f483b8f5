"""Tests for keyed table writes, staging tables and reads with explicit schemas."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.schemas import INT, LONG, struct
from skyledger.sources import files
from skyledger.sources.readings import scan_readings
from skyledger.sources.tables import DuplicateKeyError, Table
from skyledger.steps.queries import scan_report_table
from tests.builders import make_df, reading, settings, collect_tuples

SCHEMA = struct(station_id=LONG, year_month=INT, value=LONG)
STORED_ROWS = [(0, 202312, 5), (0, 202401, 1), (1, 202401, 7)]
INCOMING_ROWS = [(0, 202401, 2), (0, 202402, 3)]


def make_table_df(spark, rows):
    return make_df(spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, schemas.STATION_MONTH)
    table.create(make_table_df(spark, STORED_ROWS))
    return table


def test_upsert_overwrites_matching_keys_and_preserves_other_rows(spark, table):
    december_files = list_data_files(f"{table.path}/year_month=202312")
    for _ in range(2):
        table.upsert(make_table_df(spark, INCOMING_ROWS))
        assert collect_tuples(table.read()) == [
            STORED_ROWS[0],
            *INCOMING_ROWS,
            STORED_ROWS[2],
        ]
    assert list_data_files(f"{table.path}/year_month=202312") == december_files


def test_insert_if_absent_skips_existing_keys(spark, table):
    for _ in range(2):
        table.insert_if_absent(
            make_table_df(spark, INCOMING_ROWS).select(
                "value", "year_month", "station_id"
            )
        )
        assert collect_tuples(table.read()) == sorted([*STORED_ROWS, INCOMING_ROWS[1]])


@pytest.mark.parametrize("write", [Table.upsert, Table.insert_if_absent])
def test_write_rejects_duplicate_incoming_keys(spark, table, write):
    with pytest.raises(DuplicateKeyError, match="202402"):
        write(table, make_table_df(spark, [*INCOMING_ROWS, (0, 202402, 4)]))
    assert collect_tuples(table.read()) == STORED_ROWS


def test_failed_write_preserves_existing_partitions(spark, table):
    incoming_df = (
        make_table_df(spark, INCOMING_ROWS)
        .repartition(2)
        .selectExpr("* EXCEPT (value)", "value AS n")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(
            incoming_df.selectExpr("*", "if(n = 3, raise_error('lost'), n) value")
        )
    assert collect_tuples(table.read()) == STORED_ROWS


def test_failed_replace_leaves_a_complete_version_readable(spark, table, monkeypatch):
    def inject_failure(df):
        return df.withColumn(
            "value", F.expr("if(value > 0, raise_error('lost'), value)")
        )

    with pytest.raises(Exception, match="lost"):
        table.replace(
            inject_failure(make_table_df(spark, INCOMING_ROWS).repartition(2))
        )
    assert collect_tuples(table.read()) == STORED_ROWS

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(Table, "_writer", lambda self, df: inject_failure(df).write)
        table.replace(make_table_df(spark, INCOMING_ROWS))
    assert not list_data_files(table.path)
    assert collect_tuples(table.read()) == INCOMING_ROWS


@pytest.mark.parametrize(
    "write", [Table.upsert, Table.insert_if_absent, Table.replace_partitions]
)
def test_recovers_from_interrupted_partition_overwrite(
    spark, table, monkeypatch, write
):
    def delete_partition_and_fail(self, df, mode):
        shutil.rmtree(f"{self.path}/year_month=202401")
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_overwrite", delete_partition_and_fail)
        table.upsert(make_table_df(spark, INCOMING_ROWS))
    upserted_rows = [STORED_ROWS[0], *INCOMING_ROWS, STORED_ROWS[2]]
    assert collect_tuples(table.read()) == upserted_rows
    assert collect_tuples(table.read([202401])) == [INCOMING_ROWS[0], STORED_ROWS[2]]

    write(table, make_table_df(spark, [(2, 202403, 1)]))
    on_disk_df = spark.read.parquet(table.path)
    assert (
        collect_tuples(table.read())
        == collect_tuples(on_disk_df, *SCHEMA.names)
        == [*upserted_rows, (2, 202403, 1)]
    )


def test_successful_writes_clean_up_journal(spark, table, tmp_path):
    table.upsert(make_table_df(spark, INCOMING_ROWS))
    table.replace(make_table_df(spark, STORED_ROWS))
    assert [child.name for child in tmp_path.iterdir()] == ["table"]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, schemas.STATION_MONTH)
    skewed_df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id AS station_id",
        "if(id % 100 = 0, 202401, 202402) AS year_month",
        "xxhash64(id) value",
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        table.replace(skewed_df)
    assert len(list_data_files(f"{table.path}/year_month=202402")) >= 4
    assert table.read().count() == 90_000


def test_missing_report_table_reads_as_empty(spark, tmp_path):
    report_df = scan_report_table(spark, str(tmp_path))
    assert (report_df.schema, collect_tuples(report_df)) == (schemas.TEMP_MONTHLY, [])


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(make_table_df(spark, INCOMING_ROWS))
    assert collect_tuples(table.read()) == INCOMING_ROWS


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), SCHEMA, schemas.STATION_MONTH).replace(
            make_table_df(spark, STORED_ROWS)
        )
    assert (tmp_path / "notes.txt").exists()


def test_swap_can_empty_a_partition(spark, table):
    table.swap(
        outgoing=make_table_df(spark, STORED_ROWS[:2]),
        incoming=make_table_df(spark, INCOMING_ROWS[1:]),
    )
    assert collect_tuples(table.read()) == [INCOMING_ROWS[1], STORED_ROWS[2]]


def test_create_does_not_overwrite(spark, table):
    with pytest.raises(Exception, match="already exists"):
        table.create(make_table_df(spark, INCOMING_ROWS))


def test_missing_table_and_missing_partitions_read_as_empty(spark, table, tmp_path):
    missing_table = Table(
        spark, str(tmp_path / "absent"), SCHEMA, schemas.STATION_MONTH
    )
    assert (missing_table.read().schema, collect_tuples(missing_table.read())) == (
        SCHEMA,
        [],
    )
    assert collect_tuples(table.read([199901, 202312])) == STORED_ROWS[:1]


def test_staging_table_overwrites_stale_data_and_is_dropped_on_exit(spark, tmp_path):
    make_table_df(spark, STORED_ROWS).write.parquet(str(tmp_path / "staging_new"))
    (tmp_path / "other").mkdir()
    with files.staging_table(
        make_table_df(spark, INCOMING_ROWS), str(tmp_path), "new"
    ) as staged_df:
        assert collect_tuples(staged_df) == INCOMING_ROWS
    assert [child.name for child in tmp_path.iterdir()] == ["other"]


def test_read_rejects_source_missing_a_required_column(spark, tmp_path):
    source_path = str(tmp_path / "readings")
    make_df(spark, [reading("2024-01-01")], schemas.RAW_READINGS).drop(
        "lux"
    ).write.parquet(source_path)
    with pytest.raises(files.MissingColumnsError, match="lux"):
        scan_readings(spark, source_path)
    with pytest.raises(files.MissingColumnsError, match="lux"):
        files.read_with_schema(spark, source_path, schemas.RAW_READINGS)
