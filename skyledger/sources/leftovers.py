"""Find orphaned files left in a store by interrupted writes. This module is read-only.

A process cleans up only its own files, so those of a killed process remain until removed manually.
Orphans are identified only by name and marker files, regardless of which process created them. An
in-progress write looks the same, so inspect a store only while no job is writing to it.
"""

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.concurrency import run_concurrently
from skyledger.schemas import LONG, STRING, struct
from skyledger.shipping import register_pickle_by_value
from skyledger.sources import files, journal
from skyledger.sources.amendments import AMENDMENTS_SUFFIX
from skyledger.sources.store import TABLE_NAMES, ReportStore

register_pickle_by_value(__name__)

_FOLDERS_SCHEMA = struct(table_name=STRING, kind=STRING, folder=STRING)
_LEFTOVERS_SCHEMA = struct(table_name=STRING, kind=STRING, path=STRING, n_bytes=LONG)
# Directories where Spark stages a job's output until it commits.
_UNCOMMITTED_DIR_PATTERN = re.compile(r"_temporary|\.spark-staging-.*")


def list_leftovers(store: ReportStore) -> DataFrame:
    """List orphaned files with their ``table_name``, ``kind``, ``path`` and ``n_bytes``.

    The kinds are ``write-ahead copy``, ``uncommitted output`` and ``staging table``. All are safe
    to delete. Pending journal entries are excluded, as they are still needed to read partially
    overwritten tables.
    """
    root = store.root.rstrip("/")
    root_uri = files.resolve_arrow_uri(store.spark, store.root)
    arrow_schema = to_arrow_schema(_LEFTOVERS_SCHEMA)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_root = FileSystem.from_uri(root_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            selector = FileSelector(f"{fs_root}/{row['folder']}", recursive=True)
            file_records = [
                row
                | {"path": root + file.path.removeprefix(fs_root), "n_bytes": file.size}
                for file in fs.get_file_info(selector)
                if file.is_file
            ]
            yield pa.RecordBatch.from_pylist(file_records, arrow_schema)

    folders_df = store.spark.createDataFrame(
        list(_find_orphaned_folders(store)), _FOLDERS_SCHEMA
    )
    return folders_df.mapInArrow(list_files, _LEFTOVERS_SCHEMA)


def summarise_leftovers(store: ReportStore) -> DataFrame:
    """Return ``n_rows``, ``has_leftovers``, ``leftover_files`` and ``leftover_bytes`` per table.

    Includes all existing report tables. Any other table with orphaned files, such as a streaming
    state table, is included with a null ``n_rows``.
    """
    existing_tables = [
        name
        for name in files.list_child_names(store.spark, store.root)
        if name in TABLE_NAMES
    ]
    table_dfs = run_concurrently(
        store.spark, [store.table(name).read for name in existing_tables]
    )
    count_dfs = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in zip(existing_tables, table_dfs)
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, True), count_dfs, list_leftovers(store)
    )
    return combined_df.groupBy("table_name").agg(
        F.max("n_rows").alias("n_rows"),
        (F.count("path") > 0).alias("has_leftovers"),
        F.count("path").alias("leftover_files"),
        F.zeroifnull(F.sum("n_bytes")).alias("leftover_bytes"),
    )


def _find_orphaned_folders(store: ReportStore) -> Iterator[tuple[str, str, str]]:
    for name in files.list_child_names(store.spark, store.root):
        table, is_journal_entry, _ = name.removeprefix(files.STAGING_PREFIX).partition(
            journal.JOURNAL_INFIX
        )
        table = table.removesuffix(AMENDMENTS_SUFFIX)
        path = f"{store.root}/{name}"
        if name.startswith(files.STAGING_PREFIX):
            yield table, "staging table", name
        elif not is_journal_entry:
            for child in filter(
                _UNCOMMITTED_DIR_PATTERN.fullmatch,
                files.list_child_names(store.spark, path),
            ):
                yield table, "uncommitted output", f"{name}/{child}"
        elif not journal.is_pending(store.spark, path):
            yield table, "write-ahead copy", name
