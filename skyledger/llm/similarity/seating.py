"""Assign clusters to join groups, each of which is processed as a new signature tree.

An assignment (*seat*) maps a ``cluster`` to the join group keyed by ``host``, ``party`` and
``partner``, where it is compared with the clusters that have a different ``side``. ``copy``
identifies a replica of the cluster, which serves a bounded number of a host's join groups.
Assignments hold no set data, and cluster pairs are never enumerated per token.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.core.staging import Staging
from skyledger.operators.joins import join_lookup
from skyledger.session import shuffle_partitions

_JOIN_GROUPS_PER_REPLICA = 256
_PREFIX_ENTRY_COLUMNS = ("weight", "cluster", "label", "tree", "smallest", "reach")


def likely_seats(clusters: DataFrame, tree_weight: int, staging: Staging) -> DataFrame:
    """Assign each cluster to one or two likely matches, in join groups of about ``tree_weight``."""
    neighbours = staging.write(_find_likely_neighbours(_explode_prefixes(clusters)))
    group_counts = neighbours.groupBy("host").agg(
        F.ceil(F.sum("weight") / tree_weight).alias("parties")
    )
    assignments = join_lookup(neighbours, group_counts, ["host"], "guest").select(
        "host",
        F.pmod(F.xxhash64("host", "guest"), "parties").alias("party"),
        F.explode(F.array("host", "guest")).alias("cluster"),
    )
    return assignments.distinct().selectExpr(
        "*",
        "party AS partner",
        "cluster AS side",
        f"party div {_JOIN_GROUPS_PER_REPLICA} AS copy",
    )


def exhaustive_seats(
    clusters: DataFrame, tree_weight: int, staging: Staging
) -> DataFrame:
    """Assign join groups that cover every candidate pair of clusters with different labels.

    All clusters that could match on a token get the same ``host`` key, their minimum cluster hash.
    The many tokens of a shared passage therefore map to one host, and a cluster is shuffled once
    for all of them. A host's clusters form a single tree, or are hash-partitioned into *tiles* of
    about ``tree_weight``. A tile acts as an upper-level node of that tree: two tiles are joined
    unless their sizes or labels rule out a new match.
    """
    members = staging.write(
        _find_cross_label_entries(_explode_prefixes(clusters))
        .groupBy("host", "cluster", "label", "weight")
        .agg(
            *_bounds(), F.bool_and(F.col("label") == F.col("dominant")).alias("settled")
        )
    )
    tiled = staging.write(_assign_tiles(members, tree_weight))
    common_label = F.when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    tiles = tiled.groupBy("host", "tile").agg(*_bounds(), common_label)
    a, b = (tiles.select("host", F.struct("*").alias(name)) for name in "ab")
    tile_pairs = (
        a.join(b, "host")
        .filter("a.tile <= b.tile AND a.reach >= b.smallest AND b.reach >= a.smallest")
        .filter("coalesce(a.label != b.label, true)")
        .selectExpr("host", "a.tile AS party", "b.tile AS partner")
        .withColumn("tile", F.explode(F.array_distinct(F.array("party", "partner"))))
    )
    return tile_pairs.join(tiled, ["host", "tile"]).selectExpr(
        "host",
        "party",
        "partner",
        "cluster",
        "if(party = partner, cluster, tile) AS side",
        f"(party + partner - tile) div {_JOIN_GROUPS_PER_REPLICA} AS copy",
    )


def _bounds() -> list[Column]:
    return [F.min("smallest").alias("smallest"), F.max("reach").alias("reach")]


def _assign_tiles(members: DataFrame, tree_weight: int) -> DataFrame:
    """Add the ``tile`` column.

    Two kinds of cluster get dedicated tiles, which are never joined with tiles of the same kind:
    ``settled`` clusters, which belong to a large, already connected group, and clusters that can
    only match a smaller set.
    """
    kind = 2 * F.col("settled").cast("int") + (F.col("reach") < F.col("smallest")).cast(
        "int"
    )
    classified = members.withColumn("kind", kind)
    fits_in_task = F.sum("weight").over(Window.partitionBy("host")) <= 2 * tree_weight
    weights = classified.groupBy("host", "kind").agg(F.sum("weight").alias("weight"))
    n_tiles = F.when(~fits_in_task, F.ceil(F.col("weight") / tree_weight)).alias(
        "tiles"
    )
    tile_counts = weights.select("host", "kind", n_tiles).dropna()
    tile = F.zeroifnull(4 * F.pmod(F.hash("cluster"), "tiles") + F.col("kind"))
    joined = join_lookup(classified, tile_counts, ["host", "kind"], "cluster", "left")
    return joined.withColumn("tile", tile)


def _explode_prefixes(clusters: DataFrame) -> DataFrame:
    return clusters.select("cluster", "label", "tree", "weight", F.inline("prefix"))


def _is_candidate_pair(left: Column, right: Column) -> Column:
    return (
        (left["tree"] != right["tree"])
        & (left["label"] != right["label"])
        & (left["reach"] >= right["smallest"])
        & (right["reach"] >= left["smallest"])
    )


def _find_likely_neighbours(entries: DataFrame) -> DataFrame:
    """Select up to two neighbours (``host``) per cluster from its tokens' top-ranked clusters.

    Ranking by weight merges the fragments of a large group, and ranking by ``reach - smallest``
    picks up the group's peripheral members. Each token's clusters are hashed into buckets
    (``zone``). A cluster uses its bucket's top cluster if the two could match, and otherwise falls
    back to the token's top cluster. This spreads a large group across many hosts.
    """
    bucket = F.pmod(F.xxhash64("tree"), F.lit(shuffle_partitions(entries.sparkSession)))
    scores = F.posexplode(F.array("weight", F.col("reach") - F.col("smallest")))
    bucketed = entries.select("*", scores.alias("kind", "merit")).select(
        "token",
        "kind",
        bucket.alias("zone"),
        F.struct("merit", *_PREFIX_ENTRY_COLUMNS).alias("guest"),
    )
    top_clusters = (
        bucketed.groupBy("token", "kind", "zone")
        .agg(F.max("guest").alias("zone_head"))
        .withColumn(
            "head", F.max("zone_head").over(Window.partitionBy("token", "kind"))
        )
    )
    use_bucket_top = _is_candidate_pair(F.col("guest"), F.col("zone_head"))
    return (
        bucketed.join(top_clusters, ["token", "kind", "zone"])
        .withColumn(
            "host", F.when(use_bucket_top, F.col("zone_head")).otherwise(F.col("head"))
        )
        .filter(_is_candidate_pair(F.col("guest"), F.col("host")))
        .select(F.col("guest.cluster").alias("guest"), "guest.weight", "kind", "host")
        .groupBy("guest", "weight", "kind")
        .agg(F.max("host")["cluster"].alias("host"))
    )


def _find_cross_label_entries(entries: DataFrame) -> DataFrame:
    """Return the prefix entries that could connect two labels.

    Each entry gets its token's ``host`` key and most frequent label (``dominant``).
    """
    agg_specs = {
        "winner": (F.min, F.xxhash64("cluster")),
        "first_tree": (F.min, "tree"),
        "last_tree": (F.max, "tree"),
        "least_size": (F.min, "smallest"),
        "most_reach": (F.max, "reach"),
    }
    cross_label_tokens = (
        entries.groupBy("token", "label")
        .agg(
            F.count("*").alias("n"),
            *[agg_fn(col).alias(name) for name, (agg_fn, col) in agg_specs.items()],
        )
        .groupBy("token")
        .agg(
            F.max_by("label", "n").alias("dominant"),
            F.count("*").alias("labels"),
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()],
        )
        .filter("labels > 1 AND first_tree < last_tree")
    )
    size_filter = "reach >= least_size AND smallest <= most_reach"
    candidates = join_lookup(entries, cross_label_tokens, ["token"], "cluster").filter(
        size_filter
    )
    return candidates.withColumnRenamed("winner", "host")
