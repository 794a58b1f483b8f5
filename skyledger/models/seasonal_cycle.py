"""Fit each station's annual and diurnal temperature cycles by least-squares harmonic regression."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import is_plausible_temperature
from skyledger.functions.periods import year_angle
from skyledger.operators import rollups
from skyledger.schemas import STATION, STATION_HOUR
from skyledger.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

HARMONIC_TERMS = ("year_cos", "year_sin", "day_cos", "day_sin")
_FITTED_COLUMNS = ("base", *HARMONIC_TERMS, "rmse")
# The harmonics' covariance matrix is treated as singular unless all its eigenvalues exceed this.
_SINGULAR_VARIANCE = 1e-13


def seasonal_temperature_model(
    readings: DataFrame, min_months: int = 6, min_hours: int = 4
) -> DataFrame:
    """Fit hourly means as ``base`` plus annual and diurnal harmonics; null if the fit is not unique.

    A station's data must cover ``min_months`` months of the year and ``min_hours`` hours of the
    day. Spark aggregates it to means and covariances, which leaves a 4x4 linear system per station.
    """
    year_phase = year_angle(F.col("obs_date"))
    day_phase = F.col("hour") * (2 * math.pi / 24)
    harmonics = dict(
        zip(
            HARMONIC_TERMS,
            (F.cos(year_phase), F.sin(year_phase), F.cos(day_phase), F.sin(day_phase)),
        )
    )
    variables = [*HARMONIC_TERMS, "temp_mean"]
    upper_triangle = [
        F.covar_pop(variables[row], variables[column])
        for row, column in zip(*np.triu_indices(len(variables)))
    ]
    solve_udf = F.pandas_udf(
        _solve_normal_equations, ", ".join(f"{name} double" for name in _FITTED_COLUMNS)
    )
    return (
        rollups.summarise(
            readings.where(is_plausible_temperature(F.col("temp_c"))), STATION_HOUR
        )
        .withColumns(harmonics)
        .groupBy(STATION)
        .agg(
            F.count("*").alias("n_hours"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, month(obs_date))"))).alias(
                "months"
            ),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"),
            F.array(*map(F.avg, variables)).alias("means"),
            F.array(*upper_triangle).alias("covariances"),
        )
        .where((F.col("months") >= min_months) & (F.col("hours") >= min_hours))
        .withColumn("fit", solve_udf("means", "covariances"))
        .select(STATION, "n_hours", "fit.*")
    )


def _solve_normal_equations(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
    """Solve the normal equations for a batch of stations in one vectorized operation."""
    n_variables = len(HARMONIC_TERMS) + 1
    mean_vectors = np.reshape(means.to_list(), (-1, n_variables))
    cov = np.zeros((len(mean_vectors), n_variables, n_variables))
    rows, columns = np.triu_indices(n_variables)
    upper_triangles = np.reshape(covariances.to_list(), (-1, len(rows)))
    cov[:, rows, columns] = cov[:, columns, rows] = upper_triangles
    cov_xx = cov[:, :-1, :-1]
    cov_xy = cov[:, :-1, -1]
    var_y = cov[:, -1, -1]

    is_full_rank = np.linalg.eigvalsh(cov_xx)[:, 0] > _SINGULAR_VARIANCE
    coefficients = np.full(cov_xy.shape, np.nan)
    coefficients[is_full_rank] = np.linalg.solve(
        cov_xx[is_full_rank], cov_xy[is_full_rank, :, None]
    )[..., 0]
    intercept = mean_vectors[:, -1] - (coefficients * mean_vectors[:, :-1]).sum(axis=1)
    mse = np.maximum(var_y - (coefficients * cov_xy).sum(axis=1), 0)
    return pd.DataFrame(
        np.column_stack([intercept, coefficients, np.sqrt(mse)]),
        columns=_FITTED_COLUMNS,
    )
