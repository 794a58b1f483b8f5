"""Standardised precipitation index (SPI): a drought measure comparable across climates."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.climate.gamma import gamma_cdf, fit_shape, normal_quantile
from skyledger.schemas import STATION, STATION_MONTH
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.history import without_nan

register_pickle_by_value(__name__)

SPAN_MONTHS = (3, 12)
SPI_LIMIT = 3.09
MIN_DISTINCT_SUMS = 5


def drought_index(rain: DataFrame, spans: Sequence[int] = SPAN_MONTHS) -> DataFrame:
    """Compute ``spi`` for each rolling period of ``span_months`` months with no missing rain total.

    A period's ``rain_sum`` is compared with the station's ``n_years`` periods ending in the same
    calendar month. Zero sums are modelled as a point mass, and a gamma distribution is fitted to
    the rest. ``spi`` is the normal quantile of the sum's cumulative probability: -2 is extremely
    dry and 2 extremely wet. It is null if the positive sums have fewer than five distinct values
    at six decimals, or if any is infinite. Negative totals are treated as missing.

    All window functions share one shuffle by station and process one row per month and span.
    """
    season_window = Window.partitionBy(STATION, "span_months", "month")
    positive_sum = F.when(F.col("rain_sum") > 0, F.col("rain_sum"))
    stats_df = _rolling_rain_sums(rain, spans).withColumns(
        {
            "n_years": F.count("*").over(season_window),
            "dry_share": F.avg(positive_sum.isNull().cast("double")).over(
                season_window
            ),
            "n_distinct": F.size(
                F.collect_set(F.round(positive_sum, 6)).over(season_window)
            ),
            "ratio": F.try_divide("rain_sum", F.avg(positive_sum).over(season_window)),
        }
    )
    log_gap = F.avg(_log_gap_term(F.col("ratio"))).over(season_window)
    valid_log_gap = F.when(F.col("n_distinct") >= MIN_DISTINCT_SUMS, log_gap)
    spi = F.pandas_udf(_compute_spi, "double")("ratio", "log_gap", "dry_share")
    return stats_df.withColumn("log_gap", valid_log_gap).select(
        *STATION_MONTH, "span_months", "rain_sum", "n_years", spi.alias("spi")
    )


def _rolling_rain_sums(rain: DataFrame, spans: Sequence[int]) -> DataFrame:
    station_window = Window.partitionBy(STATION).orderBy(
        F.col("year") * 12 + F.col("month")
    )

    def rolling_sum(span: int) -> Column:
        frame = station_window.rangeBetween(1 - span, 0)
        total = F.when(
            F.count("*").over(frame) == span, F.sum("rain_total").over(frame)
        )
        return F.struct(F.lit(span).alias("span_months"), total.alias("rain_sum"))

    return (
        without_nan(rain)
        .where(F.col("rain_total") >= 0)
        .withColumn("runs", F.array(*map(rolling_sum, spans)))
        .select(*STATION_MONTH, "month", F.inline("runs"))
        .where(F.col("rain_sum").isNotNull())
    )


def _log_gap_term(ratio: Column) -> Column:
    """Return a positive sum's contribution to log(mean) - mean(log).

    Uses a Taylor series near ``ratio`` = 1 to avoid catastrophic cancellation.
    """
    delta = ratio - 1
    taylor_series = delta**2 / 2 - delta**3 / 3 + delta**4 / 4
    return F.when(F.abs(delta) < 1e-3, taylor_series).when(
        ratio > 0, delta - F.log(ratio)
    )


def _compute_spi(
    ratio: pd.Series, log_gap: pd.Series, dry_share: pd.Series
) -> pd.Series:
    can_fit = (log_gap > 0).to_numpy()
    ratios, log_gaps, p_dry = (
        column.to_numpy()[can_fit] for column in (ratio, log_gap, dry_share)
    )
    probability = p_dry + (1 - p_dry) * gamma_cdf(fit_shape(log_gaps), ratios)
    spi = np.full(len(can_fit), np.nan)
    spi[can_fit] = normal_quantile(probability, SPI_LIMIT)
    return pd.Series(spi)
