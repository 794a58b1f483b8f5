"""Per-key running totals that tolerate heavily skewed keys.

The caller splits each key's ordered rows into small ranges, numbered in a ``slice`` column. Each
window covers a single slice, and the total of the preceding slices is joined in from a lookup
table with one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup


def sum_by_slice(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Sum each of ``value_cols`` by key and slice."""
    return df.groupBy(key, "slice").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )


def with_prefix_sums(
    df: DataFrame, slice_totals: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``x_before``, the per-key exclusive prefix sum, for each value column x in ``slice_totals``."""
    value_cols = [name for name in slice_totals.columns if name not in (key, "slice")]
    key_window = Window.partitionBy(key).orderBy("slice")
    slice_window = Window.partitionBy(key, "slice").orderBy(*order_cols)
    offsets = slice_totals.select(
        key,
        "slice",
        *[
            _exclusive_prefix_sum(name, key_window).alias(f"{name}_before")
            for name in value_cols
        ],
    )
    return join_lookup(df, offsets, [key, "slice"], order_cols[0]).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + _exclusive_prefix_sum(name, slice_window)
            for name in value_cols
        }
    )


def _exclusive_prefix_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(col_name)
