"""Reading counts for an ingested table, persisted between runs and updated incrementally.

Each month has a fingerprint: a ``files_hash`` of the paths, sizes and modification times of the
counted files, and their latest modification time, ``newest_file``. The watermark is the maximum
``newest_file`` across months. If a month's files up to the watermark still match its hash, it has
only been appended to, and only the newer files are read. Otherwise it is recounted in full, as
happens after a rewrite, a file deletion or the arrival of a backdated file. Clock skew and slow
writers can therefore cause extra work, but never incorrect counts.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.pruning import count_monthly_readings
from skyledger.schemas import INT, LONG, STATION_MONTH

_KEY_SCHEMA = schemas.struct(station_id=LONG, year_month=INT)
_FINGERPRINT_SCHEMA = schemas.struct(year_month=INT, files_hash=LONG, newest_file=LONG)
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def update_reading_counts(previous_df: DataFrame, source_path: str) -> DataFrame:
    """Update the counts in ``previous_df`` (``schemas.CENSUS``) from the table at ``source_path``.

    Each station-month keeps its ``n_reported``. It keeps its ``rules_hash`` only if the month was
    not recounted, since readings may have changed even if their count has not. Months that are no
    longer in the source are dropped.
    """
    spark = previous_df.sparkSession
    month = F.col("year_month")
    modified_at = F.col(_MODIFICATION_TIME_COLUMN)
    previous_fingerprints = (
        previous_df.select(*_FINGERPRINT_SCHEMA.names).distinct().collect()
    )
    previous_hashes = {row.year_month: row.files_hash for row in previous_fingerprints}
    watermark_ms = _newest(previous_fingerprints)
    fingerprints = _list_month_fingerprints(spark, source_path, watermark_ms)
    incremental_months = [
        row.year_month
        for row in fingerprints
        if row.earlier_hash == previous_hashes.get(row.year_month)
    ]
    recount_months = [
        row.year_month
        for row in fingerprints
        if row.earlier_hash != previous_hashes.get(row.year_month)
    ]

    # Defer files that arrive after the listing to the next run, to avoid double counting.
    keys_df = spark.read.schema(_KEY_SCHEMA).parquet(source_path)
    keys_df = keys_df.filter(
        modified_at <= F.timestamp_millis(F.lit(_newest(fingerprints)))
    )
    is_new_file = modified_at > F.timestamp_millis(F.lit(watermark_ms))
    counts_df = count_monthly_readings(
        keys_df.filter(month.isin(incremental_months) & is_new_file)
    )
    counts_df = counts_df.union(
        count_monthly_readings(keys_df.filter(month.isin(recount_months)))
    )

    # Small enough to broadcast: one row per month, regardless of data volume.
    fingerprints_df = spark.createDataFrame(
        [row[: len(_FINGERPRINT_SCHEMA)] for row in fingerprints], _FINGERPRINT_SCHEMA
    )
    carry_forward_aggs = [
        F.max(name).alias(name) for name in ("n_reported", "rules_hash")
    ]
    return (
        previous_df.filter(month.isin(incremental_months))
        .unionByName(counts_df, allowMissingColumns=True)
        .unionByName(
            previous_df.filter(month.isin(recount_months)).select(
                *STATION_MONTH, "n_reported"
            ),
            True,
        )
        .groupBy(*STATION_MONTH)
        .agg(F.sum("n_readings").alias("n_readings"), *carry_forward_aggs)
        .filter(F.col("n_readings").isNotNull())
        .join(F.broadcast(fingerprints_df), "year_month")
        .select(*schemas.CENSUS.names)
    )


def _list_month_fingerprints(
    spark: SparkSession, source_path: str, watermark_ms: int
) -> list[Row]:
    """Return each month's fingerprint and the ``earlier_hash`` of its files up to the watermark.

    Only file metadata is read.
    """
    path = F.col("_metadata.file_path")
    files_df = spark.read.format("binaryFile").load(source_path)
    files_df = files_df.select(
        F.regexp_extract(path, r".*/year_month=(\d+)/", 1)
        .cast("int")
        .alias("year_month"),
        F.xxhash64(path, "_metadata.file_size", _MODIFICATION_TIME_COLUMN).alias(
            "hash"
        ),
        F.unix_millis(F.col(_MODIFICATION_TIME_COLUMN)).alias("time"),
    )
    fingerprints_df = files_df.groupBy("year_month").agg(
        F.bit_xor("hash").alias("files_hash"),
        F.max("time").alias("newest_file"),
        F.bit_xor(F.when(F.col("time") <= watermark_ms, F.col("hash"))).alias(
            "earlier_hash"
        ),
    )
    return fingerprints_df.collect()


def _newest(fingerprints: list[Row]) -> int:
    return max((row.newest_file for row in fingerprints), default=-1)
