"""Regional temperature series that are robust to warm or cold stations being added or removed.

Each value is modelled as a monthly level plus a station offset (two-way fixed effects). Given the
levels, a station's optimal offset is its mean residual, so the offsets can be eliminated. That
leaves one equation per month, to which each station contributes additively. Blocks of stations are
therefore aggregated in parallel, and each region's system grows only with its number of months.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skyledger.network.regions import assign_region_blocks
from skyledger.schemas import REGION, STATION
from skyledger.shipping import register_pickle_by_value
from skyledger.sources.history import filter_valid_monthly_means

register_pickle_by_value(__name__)

_TOTAL_COLUMNS = [
    "n_stations",
    "temp_sum",
    "residual_sum",
    "station_share",
    "mean_share",
]
_EQUATIONS_SCHEMA = (
    "region_id long, months array<int>, coupling array<double>, totals array<double>"
)
_SERIES_SCHEMA = "region_id long, year_month int, n_stations long, plain_mean double, temp_level double"


def regional_temperature_series(
    monthly_df: DataFrame, stations: DataFrame, block_size: int = 5000
) -> DataFrame:
    """Return each region's least-squares monthly ``temp_level`` and the simple mean of its stations.

    To make the levels unique, the offsets of stations connected by shared months must sum to 0.
    """
    return (
        filter_valid_monthly_means(monthly_df)
        .join(assign_region_blocks(stations, block_size), STATION)
        .select(REGION, "block", STATION, "year_month", "temp_avg")
        .groupBy(REGION, "block")
        .applyInPandas(_build_block_equations, _EQUATIONS_SCHEMA)
        .groupBy(REGION)
        .applyInPandas(_solve_region, _SERIES_SCHEMA)
    )


def _build_block_equations(block: pd.DataFrame) -> pd.DataFrame:
    pivoted = block.pivot(index=STATION, columns="year_month", values="temp_avg")
    observed = pivoted.notna().to_numpy(dtype=float)
    values = pivoted.fillna(0).to_numpy()
    weights = observed / observed.sum(axis=1, keepdims=True)
    station_means = (weights * values).sum(axis=1, keepdims=True)
    terms = [
        observed,
        values,
        values - observed * station_means,
        weights,
        weights * station_means,
    ]
    equations = {
        REGION: block[REGION].iloc[0],
        "months": pivoted.columns.to_numpy(),
        "coupling": (weights.T @ observed).ravel(),
        "totals": np.column_stack([term.sum(axis=0) for term in terms]).ravel(),
    }
    return pd.DataFrame([equations])


def _solve_region(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    coupling, totals = pd.DataFrame(), pd.DataFrame()
    for block in (row for batch in batches for row in batch.itertuples()):
        region_id, months = block.region_id, block.months
        block_coupling = pd.DataFrame(
            block.coupling.reshape(len(months), -1), months, months
        )
        block_totals = pd.DataFrame(
            block.totals.reshape(len(months), -1), months, _TOTAL_COLUMNS
        )
        coupling = block_coupling.add(coupling, fill_value=0)
        totals = block_totals.add(totals, fill_value=0)

    coupling_matrix = coupling.loc[totals.index, totals.index].fillna(0).to_numpy()
    # The system has one free constant per connected component. Adding the component's sum-to-zero
    # constraint on the offsets to each of its equations makes the system non-singular.
    connected = _transitive_closure(coupling_matrix > 0)
    lhs = (
        np.diag(totals["n_stations"])
        - coupling_matrix
        + connected * totals["station_share"].to_numpy()
    )
    rhs = (
        totals["residual_sum"].to_numpy() + connected @ totals["mean_share"].to_numpy()
    )
    yield pd.DataFrame(
        {
            REGION: region_id,
            "year_month": totals.index,
            "n_stations": totals["n_stations"].astype("int64"),
            "plain_mean": totals["temp_sum"] / totals["n_stations"],
            "temp_level": np.linalg.solve(lhs, rhs),
        }
    )


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Compute the transitive closure as a 0/1 matrix by repeated squaring."""
    reachable = adjacency.astype(float)
    while not np.array_equal(expanded := np.sign(reachable @ reachable), reachable):
        reachable = expanded
    return reachable
