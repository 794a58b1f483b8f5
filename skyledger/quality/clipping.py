"""Monthly mean temperature that is robust to sensor outliers (iterative sigma clipping)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.operators.medians import value_bin
from skyledger.schemas import STATION_MONTH
from skyledger.shipping import register_pickle_by_value
from skyledger.workspace import checkpoint

register_pickle_by_value(__name__)

# Prevents floating-point error from discarding a value that lies exactly on a clipping bound.
_TOLERANCE = 1e-9
_RESULT_TYPES = {
    "settled": "boolean",
    "new_rounds": "int",
    "floor": "double",
    "ceiling": "double",
    "n_binned": "long",
    "n_kept": "long",
    "temp_avg": "double",
    "temp_stddev": "double",
}


def clipped_monthly_mean(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute monthly means, clipping at ``sigmas`` standard deviations until convergence.

    Spark aggregates each month into a histogram, which is clipped bin by bin within a task. Only
    when a bound falls *between* the values of one bin does Spark filter the readings by that bound
    and rebuild the histogram. Sensor values are quantized, so they need only one pass.
    """
    values = readings.where(F.col("temp_c").isNotNull())
    initial_state = {"n_rounds": F.lit(0), "n_values": F.lit(None).cast("long")}
    monthly_stats = checkpoint(
        _clip_histograms(values.withColumns(initial_state), sigmas)
    )
    converged = F.col("settled")
    while not monthly_stats.where(~converged).isEmpty():
        bounds = monthly_stats.where(~converged).select(
            *STATION_MONTH, *initial_state, "floor", "ceiling"
        )
        remaining = join_lookup(values, bounds, STATION_MONTH, spread_by="ts").where(
            F.col("temp_c").between(F.col("floor"), F.col("ceiling"))
        )
        monthly_stats = checkpoint(
            monthly_stats.where(converged).unionByName(
                _clip_histograms(remaining, sigmas)
            )
        )

    return monthly_stats.select(
        *STATION_MONTH,
        "n_rounds",
        "n_kept",
        (F.col("n_values") - F.col("n_kept")).alias("n_discarded"),
        "temp_avg",
        "temp_stddev",
    )


def _clip_histograms(values: DataFrame, sigmas: float) -> DataFrame:
    """Run one clipping pass; ``n_rounds`` and ``n_values`` carry state from earlier passes."""

    @F.pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def clip(histograms: pd.DataFrame) -> pd.DataFrame:
        results = [
            _sigma_clip_bins(*bins, sigmas)
            for bins in histograms.itertuples(index=False)
        ]
        return pd.DataFrame(results, columns=list(_RESULT_TYPES))

    bin_aggs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    group_keys = [*STATION_MONTH, "n_rounds", "n_values"]
    return (
        values.groupBy(*group_keys, value_bin(F.col("temp_c")))
        .agg(*[agg_func("temp_c").alias(name) for name, agg_func in bin_aggs.items()])
        .groupBy(*group_keys)
        .agg(F.collect_list(F.struct(*bin_aggs)).alias("bins"))
        .withColumn("outcome", clip(F.struct(*[f"bins.{name}" for name in bin_aggs])))
        .select(*group_keys, "outcome.*")
        .withColumns(
            {
                "n_rounds": F.col("n_rounds") + F.col("new_rounds"),
                "n_values": F.coalesce("n_values", "n_binned"),
            }
        )
    )


def _sigma_clip_bins(
    counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
    sigmas: float,
) -> tuple:
    """Discard whole bins until clipping converges or a bound falls inside a bin."""
    keep = np.ones(len(counts), dtype=bool)
    n_rounds = 0
    while True:
        mean = np.average(means[keep], weights=counts[keep])
        stddev = np.sqrt(
            np.average(
                variances[keep] + (means[keep] - mean) ** 2, weights=counts[keep]
            )
        )
        margin = sigmas * stddev + _TOLERANCE
        lower = max(mins[keep].min(), mean - margin)
        upper = min(maxs[keep].max(), mean + margin)
        has_outliers = keep & ((mins < lower) | (maxs > upper))
        partially_clipped = has_outliers & (maxs >= lower) & (mins <= upper)
        converged = not has_outliers.any()
        n_rounds += not converged
        if converged or partially_clipped.any():
            return (
                converged,
                n_rounds,
                lower,
                upper,
                counts.sum(),
                counts[keep].sum(),
                mean,
                stddev,
            )
        keep &= ~has_outliers
