"""A write-ahead journal for crash-safe overwrites of Parquet directories.

Spark's overwrite deletes old files before the new ones are in place. New rows are therefore first
written to a journal entry, a directory next to the table, and sealed with a marker file. The table
is not modified until the marker exists; after that, an interrupted overwrite can always be replayed
from the entry.

A process deletes only the entries it created. Another process's entry is marked as applied and left
on disk, and unsealed entries are left too; neither is read again.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import files

JOURNAL_INFIX = ".journal-"

_SEALED, _APPLIED = "_sealed", "_applied"
# Journal entries that this process has started and not yet deleted, keyed by table.
_own_copies: dict[tuple[str, str], list[str]] = {}


@dataclass(frozen=True)
class JournalEntry:
    """Staged ``rows`` that overwrite a whole table (static mode) or their partitions (dynamic)."""

    folder: str
    rows: DataFrame

    @property
    def mode(self) -> str:
        """Spark's partition overwrite mode, parsed from the directory name's suffix."""
        return self.folder.rpartition("-")[2]

    def apply(self, overwrite_fn: Callable[[DataFrame, str], None]) -> None:
        """Run the overwrite and mark the entry as applied."""
        overwrite_fn(self.rows, self.mode)
        files.create_file(self.rows.sparkSession, f"{self.folder}/{_APPLIED}")


def begin_overwrite(
    table_path: str,
    rows: DataFrame,
    mode: str,
    write_fn: Callable[[DataFrame, str], None],
) -> JournalEntry:
    """Write ``rows`` to a new journal entry next to the table using ``write_fn``, then seal it."""
    spark, (parent, prefix) = rows.sparkSession, _get_parent_and_prefix(table_path)
    entry_dir = f"{parent}/{prefix}{uuid.uuid4().hex}-{mode}"
    _own_copies.setdefault((parent, prefix), []).append(entry_dir)
    write_fn(rows, entry_dir)
    files.create_file(spark, f"{entry_dir}/{_SEALED}")
    return JournalEntry(entry_dir, spark.read.schema(rows.schema).parquet(entry_dir))


def delete_own_entries(spark: SparkSession, table_path: str) -> None:
    """Delete this process's journal entries for a table.

    The table must have no pending overwrite; see :func:`find_pending_entry`.
    """
    for entry_dir in _own_copies.pop(_get_parent_and_prefix(table_path), []):
        # Delete the sealed marker first so a partially deleted entry is never treated as complete.
        files.drop_own_folder(spark, f"{entry_dir}/{_SEALED}")
        files.drop_own_folder(spark, entry_dir)


def find_pending_entry(
    spark: SparkSession, table_path: str, schema: StructType
) -> JournalEntry | None:
    """Return an interrupted run's pending entry, if any. A single writer leaves at most one."""
    parent, prefix = _get_parent_and_prefix(table_path)
    for name in files.list_child_names(spark, parent):
        if name.startswith(prefix) and is_pending(spark, f"{parent}/{name}"):
            return JournalEntry(
                f"{parent}/{name}",
                spark.read.schema(schema).parquet(f"{parent}/{name}"),
            )
    return None


def is_pending(spark: SparkSession, folder: str) -> bool:
    """Return whether an entry is sealed but not yet applied, and so holds live table data."""
    child_names = files.list_child_names(spark, folder)
    return _SEALED in child_names and _APPLIED not in child_names


def _get_parent_and_prefix(table_path: str) -> tuple[str, str]:
    parent, separator, table_name = table_path.rstrip("/").rpartition("/")
    return parent or separator or ".", table_name + JOURNAL_INFIX
