"""Run signature tree joins as Spark tasks. A *cluster* is a connected component within one tree."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm.core import ragged
from skyledger.llm.core.batches import Columns, arrow_schema, cut, generate_unique_ids
from skyledger.llm.similarity.signature_tree import SignatureTree

# A set's weight is its token count plus a fixed overhead, so capping the total weight bounds both
# dimensions of a tree's bitmaps.
MAX_TREE_WEIGHT = 1 << 18
_SET_OVERHEAD_WEIGHT = 256

_CLUSTERS_SCHEMA = """
    cluster long, tree long, weight long, digests array<binary>,
    sizes array<long>, sets array<binary>,
    prefix array<struct<token: long, smallest: long, reach: long>>
"""
_SET_COLUMNS = ("sizes", "sets")
_JOIN_GROUP_SORT_KEYS = [("side", "ascending"), ("cluster", "ascending")]
_LINKS_SCHEMA = "a binary, b binary, n_shared long, n_union long"


def build_clusters(sets: DataFrame, threshold: Fraction, tree_weight: int) -> DataFrame:
    """Sort the distinct sets to co-locate similar ones, split them into trees, and self-join each.

    A cluster's ``prefix`` lists its members' rarest tokens, for prefix filtering. Two sets can
    match only if their first shared token is in both prefixes and each set's size is within the
    other's ``reach``: the largest partner size for which the tokens from that position onward
    could still meet the threshold.
    """
    candidates = sets.filter(F.col("digest").isNotNull()).select(
        "digest", "family", "size", "shared"
    )
    sort_keys = ["family", "size", "digest"]
    sorted_sets = (
        candidates.distinct()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = arrow_schema(_CLUSTERS_SCHEMA)

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        id_generator = generate_unique_ids()
        for batch in batches:
            for chunk in cut(_set_weights(batch["shared"]), tree_weight):
                yield pa.record_batch(
                    _self_join_tree(batch[chunk], threshold, id_generator),
                    schema=schema,
                )

    return sorted_sets.mapInArrow(cluster_partition, _CLUSTERS_SCHEMA)


def link_clusters(
    clusters: DataFrame, seats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges ``a``, ``b`` between the labels of matching clusters in each join group.

    ``seats`` assigns the clusters to join groups.
    """
    join_groups = _build_join_groups(
        clusters.select("cluster", "label", *_SET_COLUMNS), seats
    )
    return join_groups.applyInArrow(
        lambda group: _join_cluster_group(group, threshold), "a long, b long"
    )


def find_similar_pairs(
    clusters: DataFrame, seats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct matching pairs within a cluster or join group as digests ``a``, ``b``."""
    schema = arrow_schema(_LINKS_SCHEMA)

    def join_within_clusters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes in enumerate(batch["sizes"]):
                links = _links(batch[row : row + 1], np.arange(len(sizes)), threshold)
                yield from pa.table(links, schema=schema).to_batches()

    def join_across_clusters(group: pa.Table) -> pa.Table:
        group = group.sort_by(_JOIN_GROUP_SORT_KEYS)
        return pa.table(_links(group, _side_per_set(group), threshold), schema=schema)

    cluster_sets = clusters.select("cluster", "digests", *_SET_COLUMNS)
    intra_pairs = cluster_sets.filter(F.size("sizes") > 1).mapInArrow(
        join_within_clusters, _LINKS_SCHEMA
    )
    inter_pairs = _build_join_groups(cluster_sets, seats).applyInArrow(
        join_across_clusters, _LINKS_SCHEMA
    )
    canonical_order = {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    return intra_pairs.union(inter_pairs.withColumns(canonical_order).distinct())


def _build_join_groups(cluster_sets: DataFrame, seats: DataFrame) -> GroupedData:
    """Join clusters to their assignments and group the rows by join group.

    Hot clusters are replicated in two stages, so no single task has to produce all their copies.
    """
    replicas = seats.select("cluster", "copy").distinct().join(cluster_sets, "cluster")
    return seats.join(replicas, ["cluster", "copy"]).groupBy("host", "party", "partner")


def _side_per_set(group: pa.Table) -> np.ndarray:
    return np.repeat(group["side"].to_numpy(), pc.list_value_length(group["sizes"]))


def _set_weights(sets: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(sets).to_numpy().astype(np.int64) // 8 + _SET_OVERHEAD_WEIGHT
    )


def _self_join_tree(
    sets: pa.RecordBatch, threshold: Fraction, id_generator: Iterator[int]
) -> Columns:
    tree = SignatureTree(
        *ragged.unpack(sets["shared"], np.int64), sets["size"].to_numpy()
    )
    labels = tree.components(threshold, np.arange(len(sets)))
    sets = sets.take(np.argsort(labels, kind="stable"))
    bounds = ragged.bounds_from_lengths(np.unique(labels, return_counts=True)[1])
    cluster_ids = np.fromiter(id_generator, np.int64, len(bounds) - 1)
    return {
        "cluster": cluster_ids,
        "tree": np.full(len(cluster_ids), cluster_ids[0]),
        "weight": ragged.row_sums(_set_weights(sets["shared"]), bounds),
        "digests": ragged.to_list_array(sets["digest"], bounds),
        "sizes": ragged.to_list_array(sets["size"], bounds),
        "sets": ragged.to_list_array(sets["shared"], bounds),
        "prefix": _build_cluster_prefixes(sets, bounds, threshold),
    }


def _build_cluster_prefixes(
    sets: pa.RecordBatch, cluster_bounds: np.ndarray, threshold: Fraction
) -> pa.Array:
    numerator, denominator = threshold.as_integer_ratio()
    tokens, bounds = ragged.unpack(sets["shared"], np.int64)
    set_indices = ragged.owners(bounds)
    sizes = sets["size"].to_numpy()[set_indices]
    remaining = bounds[set_indices + 1] - np.arange(len(tokens))
    entries = {
        "cluster": ragged.owners(cluster_bounds)[set_indices],
        "token": tokens,
        "size": sizes,
        "reach": remaining * (numerator + denominator) // numerator - sizes,
    }
    prefixes = (
        pa.table(entries)
        .filter(denominator * remaining >= numerator * sizes)
        .group_by(["cluster", "token"], use_threads=False)
        .aggregate([("size", "min"), ("reach", "max")])
        .sort_by("cluster")
    )
    return ragged.to_struct_list_array(
        np.searchsorted(prefixes["cluster"].to_numpy(), np.arange(len(cluster_bounds))),
        token=prefixes["token"].to_numpy(),
        smallest=prefixes["size_min"].to_numpy(),
        reach=prefixes["reach_max"].to_numpy(),
    )


def _join_cluster_group(group: pa.Table, threshold: Fraction) -> pa.Table:
    group = group.sort_by(_JOIN_GROUP_SORT_KEYS)
    bounds = ragged.bounds_from_lengths(pc.list_value_length(group["sizes"]).to_numpy())
    sets = pc.list_flatten(group["sets"])
    sizes = pc.list_flatten(group["sizes"])
    tree = SignatureTree(
        *ragged.unpack(sets, np.int64), sizes.to_numpy(), _side_per_set(group)
    )
    old_labels = group["label"].to_numpy()
    new_labels = tree.components(threshold, old_labels[ragged.owners(bounds)])[
        bounds[:-1]
    ]
    return pa.table({"a": old_labels, "b": new_labels}).filter(old_labels != new_labels)


def _links(
    clusters: pa.Table | pa.RecordBatch, labels: np.ndarray, threshold: Fraction
) -> Columns:
    digests, sizes, sets = (
        pc.list_flatten(clusters[name]) for name in ("digests", *_SET_COLUMNS)
    )
    sizes = sizes.to_numpy()
    a, b, n_shared = SignatureTree(*ragged.unpack(sets, np.int64), sizes).links(
        threshold, labels
    )
    n_union = sizes[a] + sizes[b] - n_shared
    return {
        "a": digests.take(a),
        "b": digests.take(b),
        "n_shared": n_shared,
        "n_union": n_union,
    }
