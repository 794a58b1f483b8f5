"""Exact medians without holding a group's values in memory.

Spark's ``median`` keeps every distinct value of a group in one aggregation buffer. That is
unbounded for a dense station's month, let alone for a region or the whole network.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.workspace import checkpoint

NUM_BINS = 1024


def value_bin(value: Column) -> Column:
    """Map any number to an order-preserving bin. Within ±100, values 0.1 apart never share a bin."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * NUM_BINS)


def mark_upper_half(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``lower_middle`` and ``upper_middle``, whose minima are a group's two middle values.

    Each column equals ``value`` at or above its middle rank and is null below it. Each group is
    sorted in a single task, so use this only for small groups, such as a day's distinct values.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    cum_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle_cols = {
        "lower_middle": F.when(F.col("_past_half") >= 0, F.col(value)),
        "upper_middle": F.when(F.col("_past_half") > 0, F.col(value)),
    }
    ranked = counts.withColumn(
        "_past_half", 2 * cum_weight - F.sum(weight).over(_unbounded_frame(window))
    )
    return ranked.withColumns(middle_cols).drop("_past_half")


def median_from_marks() -> Column:
    """Return the aggregate that computes the median from the :func:`mark_upper_half` columns."""
    return (F.min("lower_middle") + F.min("upper_middle")) / 2


def describe_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Compute ``n_values``, ``lowest``, ``highest``, ``mean`` and the exact ``median`` per group.

    Groups can be any size: values are aggregated into a histogram, and only a group's bins are
    shuffled to a single task. The bins containing the two middle ranks are repeatedly split into
    about ``NUM_BINS`` sub-bins until each holds one distinct value. Sensor values are quantised,
    so one pass is enough for them. ``df`` is never scanned more than twice.

    ``weight`` names a column of frequency weights. Null values are skipped. Nullable keys must be
    wrapped in a struct. ``middle_sum``, twice the median in the values' own type, allows exact
    integer comparisons.
    """
    values = df.filter(F.col(value).isNotNull()).select(
        *keys,
        F.col(value).alias("value"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    binned = values.withColumn("bin", value_bin(F.col("value")))
    median_bins = checkpoint(_find_median_bins(binned, keys))
    needs_split = F.col("low") < F.col("high")
    candidates = None
    while not (unresolved_bins := median_bins.filter(needs_split)).isEmpty():
        if candidates is None:
            candidates = checkpoint(
                _count_values_in_bins(binned, keys, unresolved_bins)
            )
        refined_bins = _refine_median_bins(candidates, keys, unresolved_bins)
        median_bins = checkpoint(
            median_bins.filter(~needs_split).unionByName(refined_bins)
        )

    return median_bins.groupBy(*keys).agg(
        *[
            F.max(name).alias(name)
            for name in ("n_values", "lowest", "highest", "mean")
        ],
        F.sum("low").alias("middle_sum"),
        (F.sum("low") / 2).alias("median"),
    )


def _find_median_bins(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two rows per group, one per middle rank, with its bin and the group's statistics."""
    bins = values.groupBy(*keys, "bin").agg(
        *_bin_aggregates(),
        F.sum(F.col("value").cast("double") * F.col("weight")).alias("total"),
    )
    window = Window.partitionBy(*keys).orderBy("bin")
    count = F.sum("n").over(_unbounded_frame(window))
    bin_stats = bins.withColumns(
        {
            "n_values": count,
            "lowest": F.min("low").over(_unbounded_frame(window)),
            "highest": F.max("high").over(_unbounded_frame(window)),
            "mean": F.sum("total").over(_unbounded_frame(window)) / count,
            "below": F.sum("n").over(window) - F.col("n"),
        }
    )
    ranks = F.expr("array((n_values + 1) div 2, n_values div 2 + 1)")
    return _select_bin_at_rank(
        bin_stats.select("*", F.posexplode(ranks).alias("side", "rank"))
    ).drop("total")


def _count_values_in_bins(
    values: DataFrame, keys: Sequence[str], median_bins: DataFrame
) -> DataFrame:
    """Sum the weights per value in the median bins. Later passes need only these counts."""
    counts = values.groupBy(*keys, "bin", "value").agg(F.sum("weight").alias("weight"))
    bin_keys = median_bins.select(*keys, value_bin(F.col("low")).alias("bin"))
    return join_lookup(counts, bin_keys, [*keys, "bin"], "value", how="left_semi").drop(
        "bin"
    )


def _refine_median_bins(
    counts: DataFrame, keys: Sequence[str], median_bins: DataFrame
) -> DataFrame:
    """Replace each median bin with the sub-bin that contains its middle rank."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_values = join_lookup(counts, median_bins, keys, spread_by="value").filter(
        value.between(low, high)
    )
    # The minimum gets its own sub-bin, so even a bin of infinite width shrinks.
    sub_bin = F.when(value == low, -1.0).otherwise(
        F.rint((value - low) / (high - low) * NUM_BINS)
    )
    group_cols = [name for name in median_bins.columns if name not in ("low", "high")]
    sub_bins = bin_values.groupBy(*group_cols, sub_bin.alias("bin")).agg(
        *_bin_aggregates()
    )
    window = Window.partitionBy(*keys, "side").orderBy("bin")
    return _select_bin_at_rank(
        sub_bins.withColumn("below", F.sum("n").over(window) - F.col("n"))
    )


def _bin_aggregates() -> list[Column]:
    return [
        F.sum("weight").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _select_bin_at_rank(bins: DataFrame) -> DataFrame:
    """Keep the bin that contains ``rank``, and make ``rank`` relative to the start of that bin."""
    return (
        bins.withColumn("rank", F.col("rank") - F.col("below"))
        .filter(F.col("rank").between(1, F.col("n")))
        .drop("bin", "n", "below")
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
