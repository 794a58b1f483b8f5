"""The typed readings table, which is much larger than any report table."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from skyledger.functions.periods import date_parts
from skyledger.schemas import STATION
from skyledger.sources.tables import Table

# Spark splits a skewed month only at map task boundaries, and a map task's entire input may belong
# to one month. Hashing stations into buckets lets Spark split that task's output further, which
# limits how much each write task has to sort.
_NUM_SPLITS = 4


class ReadingsTable(Table):
    """A table that drops derived date columns for the shuffle and sort, then recomputes them."""

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        projected_df = rows.select(*self.schema.names).drop(*date_parts(F.col("ts")))
        salted_df = projected_df.withColumn(
            "share", F.pmod(F.xxhash64(STATION), F.lit(_NUM_SPLITS))
        )
        return salted_df.hint("rebalance", self.partition_by[0], "share").drop("share")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_df = rows.sortWithinPartitions(*self.full_key).withColumns(
            date_parts(F.col("ts"))
        )
        return sorted_df.select(*self.schema.names).write.partitionBy(
            *self.partition_by
        )
