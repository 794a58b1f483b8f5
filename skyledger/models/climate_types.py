"""Cluster stations into climate types by their annual temperature profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import STATION
from skyledger.sources.history import filter_valid_monthly_means
from skyledger.workspace import checkpoint

_MONTH_COLUMNS = [f"month_{month}" for month in range(1, 13)]
# Normals are clipped to this magnitude, for clustering only, so squared distances cannot overflow.
_MAX_ABS_NORMAL = 1e100
# Stop restarting k-means once its cost is at most this fraction of the total sum of squares.
_GOOD_SHARE = 0.3
_MOST_STARTS = 20
_MOST_ITERATIONS = 300


def station_climate_clusters(temp: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means on each station's twelve monthly normals, numbering clusters from cold to warm.

    ``distance`` is the Euclidean distance in degrees from the station to its cluster centroid.
    """
    # Round so that identical profiles stay identical regardless of summation order.
    normals = [
        F.round(F.avg(F.when(F.col("month") == month, F.col("temp_avg"))), 12).alias(
            name
        )
        for month, name in enumerate(_MONTH_COLUMNS, start=1)
    ]
    has_all_months = F.size(F.array_compact(F.array(*_MONTH_COLUMNS))) == len(
        _MONTH_COLUMNS
    )
    limit = F.lit(_MAX_ABS_NORMAL)
    clipped = F.transform(
        F.array(*_MONTH_COLUMNS), lambda x: F.greatest(F.least(x, limit), -limit)
    )
    profiles_df = checkpoint(
        filter_valid_monthly_means(temp)
        .groupBy(STATION)
        .agg(*normals)
        .filter(has_all_months)
        .withColumn(
            "annual_mean", sum(map(F.col, _MONTH_COLUMNS)) / len(_MONTH_COLUMNS)
        )
        .withColumn("bounded", clipped)
    ).withColumn("features", array_to_vector("bounded"))
    k = min(n_clusters, profiles_df.select("bounded").distinct().count())
    if k < 2:
        single_cluster_columns = {"cluster": F.lit(0), "distance": F.lit(0.0)}
        return profiles_df.select(STATION, "annual_mean").withColumns(
            single_cluster_columns
        )

    clustered_df = _fit_best_kmeans(profiles_df, k).transform(profiles_df)
    means = [F.avg(name).alias(name) for name in ("annual_mean", *_MONTH_COLUMNS)]
    centroids = clustered_df.groupBy("prediction").agg(*means).collect()
    centroids.sort(key=lambda row: row.annual_mean)
    cluster_rank = F.array_position(
        F.lit([row.prediction for row in centroids]), F.col("prediction")
    )
    centroid = {
        name: F.lit([row[name] for row in centroids])[F.col("cluster")]
        for name in _MONTH_COLUMNS
    }
    distance = F.sqrt(
        sum(F.pow(F.col(name) - centroid[name], 2) for name in _MONTH_COLUMNS)
    )
    return clustered_df.withColumn("cluster", (cluster_rank - 1).cast("int")).select(
        STATION, "annual_mean", "cluster", distance.alias("distance")
    )


def _fit_best_kmeans(profiles_df: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model among the restarts that converged with k non-empty clusters."""
    variances = [
        F.var_pop(F.col("bounded")[month]) for month in range(len(_MONTH_COLUMNS))
    ]
    total_cost = profiles_df.agg(sum(variances) * F.count("*")).first()[0]
    converged_models = []
    for seed in range(_MOST_STARTS):
        model = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=_MOST_ITERATIONS, tol=1e-9
        ).fit(profiles_df)
        summary = model.summary
        if (
            summary.numIter < _MOST_ITERATIONS
            and sum(map(bool, summary.clusterSizes)) == k
        ):
            converged_models.append(model)
            if summary.trainingCost <= _GOOD_SHARE * total_cost:
                break
    if not converged_models:
        raise RuntimeError(
            f"None of {_MOST_STARTS} k-means starts converged with {k} clusters"
        )
    return min(converged_models, key=lambda model: model.summary.trainingCost)
