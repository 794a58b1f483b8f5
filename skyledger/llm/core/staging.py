"""Staging for intermediate tables that are roughly as large as the corpus."""

from pyspark.sql import DataFrame

from skyledger.workspace import ScratchTables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small: a row can be megabytes, and readers load a whole row group into memory.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


class Staging(ScratchTables):
    """Scratch tables that clean up their upstream shuffle files as soon as they are written.

    By default Spark keeps shuffle files until a later garbage collection, so a multi-pass job
    would need enough disk space for the shuffles of all passes at once.
    """

    def __init__(self, purpose: str):
        super().__init__(purpose, _PARQUET_WRITE_OPTIONS)

    def write(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().write(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
