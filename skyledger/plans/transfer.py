"""Jobs that ingest raw readings, import logger archives and export sorted readings.

Ingest and import rebuild their tables from the full source, so both are idempotent.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import clock
from skyledger.operators.joins import join_lookup
from skyledger.operators.partitioning import required_partitions
from skyledger.operators.series import with_preceding_aggregate
from skyledger.schemas import LONG, MEASURES, STATION
from skyledger.session import shuffle_partitions
from skyledger.sources.archives import LOGGER_TABLE, unpack_archives
from skyledger.sources.readings import to_typed_readings, get_unparseable_rows
from skyledger.sources.readings_table import ReadingsTable
from skyledger.sources.tables import Table
from skyledger.workspace import checkpoint

ARCHIVE_READINGS_SCHEMA = schemas.extend(schemas.READINGS, archive_id=LONG)
# Spark numbers output files with five digits; beyond that, file names do not sort in task order.
MAX_EXPORT_FILES = 100_000
_TIME_BUCKET_MICROS = 600 * clock.MICROS_PER_SECOND
# A time bucket stays in one file unless it would exceed this fraction of the file's rows.
_MAX_FILE_FRACTION = 1 / 32


class InvalidTimestampError(ValueError):
    """Raised when a strict ingest encounters an unparseable timestamp."""


def ingest_readings(raw: DataFrame, target: str, strict: bool = False) -> DataFrame:
    """Write typed readings to ``target/readings`` and read them back.

    The table is partitioned by month, and each file is sorted by station and timestamp. Rows with
    an unparseable timestamp are written unchanged to ``target/readings_quarantine``; if ``strict``,
    the first such row fails the job before anything is written.
    """
    invalid_rows = get_unparseable_rows(raw)
    if strict and (example := invalid_rows.first()):
        raise InvalidTimestampError(
            f"Station {example.station_id} sent the time {example.ts!r}"
        )
    table = ReadingsTable(
        raw.sparkSession, f"{target}/readings", schemas.READINGS, [STATION, "ts"]
    )
    table.replace(to_typed_readings(raw))
    invalid_rows.write.mode("overwrite").parquet(f"{target}/readings_quarantine")
    return table.read()


def import_station_archives(
    archives: DataFrame, target: str, logger_table: str = LOGGER_TABLE
) -> DataFrame:
    """Write the readings of all valid archives to ``target/archive_readings`` and read them back.

    The table can be the source for any job, with each upload's time as ``received_at``. A corrupt
    file yields no rows and is listed in ``target/broken_archives`` with a reason. Rows with an
    unparseable timestamp are written to ``target/archive_quarantine``.
    """
    spark = archives.sparkSession
    error = F.col("problem")
    unpacked = checkpoint(unpack_archives(archives, logger_table))
    raw = unpacked.filter(error.isNull()).drop("problem")
    corrupt_archives = unpacked.select(
        "archive_id", STATION, error.alias("reason")
    ).dropna()

    table = Table(
        spark, f"{target}/archive_readings", ARCHIVE_READINGS_SCHEMA, [STATION, "ts"]
    )
    table.replace(to_typed_readings(raw))
    get_unparseable_rows(raw).write.mode("overwrite").parquet(
        f"{target}/archive_quarantine"
    )
    corrupt_archives.write.mode("overwrite").parquet(f"{target}/broken_archives")
    return table.read()


def export_by_time(readings: DataFrame, target: str) -> DataFrame:
    """Export all readings to a new folder, globally sorted by timestamp, and read them back.

    Reading the files in name order yields ascending timestamps. ``time_rank`` is 1 plus the number
    of strictly earlier readings. Row counts per time bucket determine each bucket's starting rank
    and output file, so files are evenly sized without sampling and readings are shuffled only once.
    """
    spark = readings.sparkSession
    micros = clock.to_micros(F.col("ts"))
    time_bucket = clock.from_micros(micros - F.pmod(micros, F.lit(_TIME_BUCKET_MICROS)))
    bucketed = readings.select(STATION, "ts", *MEASURES, time_bucket.alias("stretch"))
    bucket_counts = _count_by_time_bucket(bucketed)
    n_rows = bucket_counts.agg(F.sum("size")).first()[0] or 0
    n_files = min(
        max(shuffle_partitions(spark), required_partitions(spark, n_rows)),
        MAX_EXPORT_FILES,
    )
    rows_per_file = n_rows // n_files + 1

    skewed_buckets = bucket_counts.filter(
        (F.col("size") > rows_per_file * _MAX_FILE_FRACTION) & ~F.col("tied")
    )
    if not skewed_buckets.isEmpty():
        joined = join_lookup(
            bucketed, skewed_buckets, ["stretch"], spread_by="ts", how="left"
        )
        refined_bucket = F.when(F.isnull("size"), F.col("stretch")).otherwise(
            F.col("ts")
        )
        bucketed = joined.withColumn("stretch", refined_bucket).select(
            *bucketed.columns
        )
        bucket_counts = _count_by_time_bucket(bucketed)

    # Clock resets can skew many rows onto one timestamp; salt them by input partition ID.
    bucketed = bucketed.withColumn("split", F.spark_partition_id())
    salt = F.when(F.col("tied"), F.pmod(F.xxhash64("split"), F.col("size"))).otherwise(
        0
    )
    rank_in_bucket = F.rank().over(
        Window.partitionBy("file", "n_earlier").orderBy("ts")
    )
    sorted_readings = (
        join_lookup(
            bucketed,
            _with_preceding_count(bucket_counts),
            ["stretch"],
            spread_by="split",
        )
        .withColumn("file", ((F.col("n_earlier") + salt) / rows_per_file).cast("int"))
        .repartitionById(n_files, "file")
        .withColumn("time_rank", F.col("n_earlier") + rank_in_bucket)
        .sortWithinPartitions("file", "n_earlier", "ts")
        .select("time_rank", STATION, "ts", *MEASURES)
    )
    sorted_readings.write.parquet(target)
    return spark.read.schema(sorted_readings.schema).parquet(target)


def _count_by_time_bucket(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's row count (``size``) and whether it has one timestamp (``tied``)."""
    has_single_ts = (F.min("ts") == F.max("ts")).alias("tied")
    return checkpoint(
        bucketed.groupBy("stretch").agg(F.count("*").alias("size"), has_single_ts)
    )


def _with_preceding_count(bucket_counts: DataFrame) -> DataFrame:
    """Add ``n_earlier``, the number of readings in all earlier time buckets."""
    with_year = bucket_counts.withColumn("year", F.year("stretch"))
    running_counts = checkpoint(
        with_preceding_aggregate(with_year, ["year"], "stretch", F.sum, "size")
    )
    counts_by_year = dict(sorted(running_counts.groupBy("year").sum("size").collect()))
    *offsets, _ = accumulate(counts_by_year.values(), initial=0)
    offset_by_year = F.map_from_arrays(
        F.lit(list(counts_by_year)).cast("array<int>"),
        F.lit(offsets).cast("array<long>"),
    )
    n_earlier = offset_by_year[F.col("year")] + F.zeroifnull("before")
    return running_counts.select(*bucket_counts.columns, n_earlier.alias("n_earlier"))
