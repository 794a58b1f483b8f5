"""Checkpoints and scratch tables for intermediate results that survive executor loss.

Everything is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/skyledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but use Parquet for compactness, column pruning and accurate size.

    The size matters in iterative self-joins. A checkpoint inherits its plan's size estimate, which
    is squared on every iteration until computing the estimate takes longer than the job itself.
    """
    return ScratchTables(prefix).write(rows)


class ScratchTables:
    """Tracks a computation's temporary tables so they can be dropped when no longer needed."""

    def __init__(self, prefix: str, options: Mapping[str, str] | None = None):
        self._purpose = prefix
        self._options = options or {}
        self._written: list[str] = []

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new table and return a DataFrame that reads from it."""
        path = new_temp_path(rows.sparkSession, self._purpose)
        rows.write.options(**self._options).parquet(path)
        self._written.append(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, then drop every table previously written by this instance."""
        table = self.write(rows)
        self.drop(rows.sparkSession, keep_newest=1)
        return table

    def drop(self, spark: SparkSession, keep_newest: int = 0) -> None:
        """Delete the tables written by this instance, except the latest ``keep_newest``."""
        while len(self._written) > keep_newest:
            files.drop_own_folder(spark, self._written.pop(0))
