"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.partitioning import repartition_by_key_range
from skyledger.shipping import register_pickle_by_value
from skyledger.workspace import ScratchTables

register_pickle_by_value(__name__)

# The root of a large component accumulates all its edges, so edges are salted to avoid skew.
_SALT_BUCKETS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum reachable node, given edges ``a``, ``b``.

    Nodes may be of any orderable type. The minimum node of each component has no output row.
    """
    directed_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    scratch = ScratchTables("components")
    while True:
        directed_edges = scratch.supersede(_small_star(_large_star(directed_edges)))
        if _is_star_forest(directed_edges):
            return directed_edges.withColumnRenamed("other", "component")


def contract_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edge count while preserving components; works best if neighbours have close ids.

    Each task receives a bounded range of edges and replaces each local component with a star.
    :func:`connected_components` then needs only a few iterations to merge across partitions.
    """
    directed_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return repartition_by_key_range(directed_edges, ["a", "b"]).mapInArrow(
        _contract_to_stars, directed_edges.schema
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (
        edges := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
    ):
        return
    nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    (a, b), parent = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    is_leaf = nodes != nodes[parent]
    yield pa.record_batch([nodes[is_leaf], nodes[parent[is_leaf]]], names=["a", "b"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    rewired_edges = _with_min_neighbour(edges).select(source_node, "lowest")
    return rewired_edges.toDF("node", "other").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    salted_df = edges.withColumn("salt", F.pmod(F.hash("other"), F.lit(_SALT_BUCKETS)))
    min_neighbours_df = (
        salted_df.groupBy("node", "salt")
        .agg(F.min("other").alias("lowest"))
        .withColumn("lowest", F.min("lowest").over(Window.partitionBy("node")))
    )
    return salted_df.join(min_neighbours_df, ["node", "salt"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("other", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points_down").alias("leaf"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("leaf") == 1) & (F.col("n") > 1)).isEmpty()
