"""Parquet readers with explicit schemas, and file system helpers that Spark's API lacks."""

import re
from collections.abc import Container, Iterator
from contextlib import closing, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STAGING_PREFIX = "staging_"
_MAX_SAMPLED_FILES = 64


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its expected schema."""


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimiser eliminate downstream joins."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of the Parquet data at ``path``, or None if it has no data files."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def require_columns(actual: StructType | None, expected: StructType, path: str) -> None:
    """Raise on missing columns, which an explicit read schema would silently fill with nulls."""
    missing = [
        name
        for name in expected.names
        if actual is not None and name not in actual.names
    ]
    if missing:
        raise MissingColumnsError(
            f"{path} lacks required columns: {', '.join(missing)}"
        )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from ``path``, raising if any are missing."""
    require_columns(read_parquet_schema(spark, path), schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_empty_files(
    spark: SparkSession, folder: str, filled: Container[str] = ()
) -> list[str]:
    """List the zero-byte files directly under ``folder``, excluding hidden files.

    Each file check is a JVM call, so the known non-empty paths in ``filled`` are skipped.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [
        path
        for index, path in enumerate(joined_paths.split("\0"))
        if path
        and path not in filled
        and not path.rpartition("/")[2].startswith(("_", "."))
        if not statuses[index].getLen() and statuses[index].isFile()
    ]


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total input file size: estimated by sampling if there are many, or 0 if none."""
    spark = rows.sparkSession
    input_files = sorted(rows.inputFiles())
    sizes = []
    for uri in input_files[:: len(input_files) // _MAX_SAMPLED_FILES + 1]:
        fs, hadoop_path = _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
        sizes.append(fs.getFileStatus(hadoop_path).getLen())
    return sum(sizes) * len(input_files) // len(sizes) if sizes else 0


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return an Arrow-compatible URI for an existing path, with mount tables resolved."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return re.sub("^s3a:", "s3:", fs.resolvePath(hadoop_path).toUri().toASCIIString())


@contextmanager
def staging_table(rows: DataFrame, folder: str, name: str) -> Iterator[DataFrame]:
    """Write ``rows`` to a staging table in ``folder``, yield it as a DataFrame, then drop it.

    A table of the same name left by an interrupted run is overwritten. Only the table written by
    this call is dropped.
    """
    spark = rows.sparkSession
    path = f"{folder}/{STAGING_PREFIX}{name}"
    rows.write.mode("overwrite").parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        drop_own_folder(spark, path)


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory or file, which the caller must have created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, which must not exist yet."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
