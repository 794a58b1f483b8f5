"""Exact Jaccard self-join on word shingles using signature trees, returning groups or all pairs.

1. Shingles unique to one document are counted, then dropped. This filters out most documents.
2. Identical sets are deduplicated. The rest are sorted by minimum hash, split into trees of bounded
   size, and self-joined within each tree. This produces clusters of connected sets.
3. Each cluster is joined with one or two others that share a prefix token with it. This merges even
   a very large near-duplicate group with work linear in its size.
4. All clusters that could still match on a token form a new tree, which is pruned during traversal.
   A tree too large for one task is partitioned into tiles, which are joined pairwise.

Steps 2 and 3 only affect how early a match is found; step 4 makes the result exact. A set is
shuffled once per shared passage in its prefix and per tile of that passage, not once per other set.
When listing all pairs, step 3 is skipped and no two clusters are treated as already connected.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.core import documents
from skyledger.llm.core.staging import Staging
from skyledger.llm.similarity.clusters import (
    MAX_TREE_WEIGHT,
    build_clusters,
    link_clusters,
    find_similar_pairs,
)
from skyledger.llm.similarity.seating import exhaustive_seats, likely_seats
from skyledger.llm.similarity.shingles import build_shingle_sets
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75


@dataclass(frozen=True)
class JaccardJoin:
    """The result of :func:`jaccard_join`.

    Documents with identical shingle sets form an equivalence *class*, identified by its lowest id.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``class_id``, ``class_size``
    and ``n_links``, the number of other documents it matches, including those in its own class.
    ``links`` has one row per matching pair of classes: ``class_a``, ``class_b``, the intersection
    and union sizes ``n_shared`` and ``n_union``, and ``similarity``. The smaller id comes first.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tree_weight: int = MAX_TREE_WEIGHT,
) -> DataFrame:
    """Group documents into connected components with Jaccard similarity at least ``similarity``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text is a single shingle, and long texts are not truncated. Returns one
    row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``component_size``, ``kept`` (true for the document with that id) and ``text_hash``.

    Null or blank text has no shingles and forms a singleton group. Duplicate rows match each other
    and get identical results. Ties on id are broken by the lower ``text_hash``, and null ids sort
    last. Empty input produces empty output, and other columns are ignored. ``tree_weight`` bounds
    per-task memory and does not affect the result.
    """
    threshold = _parse_threshold(similarity, shingle_words)
    staging = Staging("near-copies")
    sets = build_shingle_sets(docs, shingle_words, threshold, staging)
    clusters = staging.write(build_clusters(sets, threshold, tree_weight))
    labelled = clusters.withColumn("label", F.col("cluster"))
    for assign_join_groups in (likely_seats, exhaustive_seats):
        assignments = staging.write(assign_join_groups(labelled, tree_weight, staging))
        if assignments.isEmpty():
            continue
        edges = staging.write(link_clusters(labelled, assignments, threshold))
        if not edges.isEmpty():
            labelled = _relabel(labelled, connected_components(edges))
    return staging.supersede(_assign_document_components(sets, labelled, staging))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per :func:`find_near_duplicates` group."""
    return documents.select_kept_documents(
        docs, find_near_duplicates(docs, similarity, shingle_words)
    )


def jaccard_join(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tree_weight: int = MAX_TREE_WEIGHT,
) -> JaccardJoin:
    """Return every matching pair in the :func:`find_near_duplicates` groups, with exact similarity.

    Exact duplicates are never expanded into pairs, but a group of distinct near duplicates can
    produce a quadratic number of pairs. If only the groups are needed,
    :func:`find_near_duplicates` is much cheaper.

    Null or blank text forms a singleton class with no matches, and duplicate rows share a class.
    Null ids sort last, so ``class_id`` is null only if every member's id is null. Long texts are
    not truncated, empty input produces empty output, and other columns are ignored.
    """
    threshold = _parse_threshold(similarity, shingle_words)
    staging = Staging("similar-sets")
    sets = build_shingle_sets(docs, shingle_words, threshold, staging)
    clusters = staging.write(build_clusters(sets, threshold, tree_weight))
    assignments = exhaustive_seats(
        clusters.withColumn("label", F.col("cluster")), tree_weight, staging
    )
    links = staging.write(
        find_similar_pairs(clusters, staging.write(assignments), threshold)
    )

    classes = staging.write(
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    )
    for side in "ab":
        links = links.join(classes.toDF(side, f"class_{side}", f"size_{side}"), side)
    output_staging = Staging("jaccard-join")
    links = output_staging.write(links)
    members = output_staging.write(_build_class_members(sets, classes, links))
    staging.drop(docs.sparkSession)
    class_ids = F.array_sort(F.array("class_a", "class_b"))
    pairs = links.select(
        class_ids[0].alias("class_a"),
        class_ids[1].alias("class_b"),
        "n_shared",
        "n_union",
    )
    return JaccardJoin(
        members, pairs.withColumn("similarity", F.expr("n_shared / n_union"))
    )


def _parse_threshold(similarity: float, shingle_words: int) -> Fraction:
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must lie in (0, 1], and a shingle needs a word."
        )
    return threshold


def _build_class_members(
    sets: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    neighbour_sizes = links.selectExpr("stack(2, a, size_b, b, size_a) AS (digest, n)")
    degrees = neighbour_sizes.groupBy("digest").agg(F.sum("n").alias("n_outside"))
    rows = sets.select("doc_id", F.col("size").alias("n_shingles"), "digest")
    class_stats = classes.join(degrees, "digest", "left")
    candidates = join_lookup(
        rows.filter("digest IS NOT NULL"), class_stats, ["digest"], "doc_id"
    )
    class_size = F.coalesce("class_size", F.lit(1))
    return candidates.unionByName(
        rows.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        class_size.alias("class_size"),
        (class_size - 1 + F.zeroifnull("n_outside")).alias("n_links"),
    )


def _relabel(clusters: DataFrame, components: DataFrame) -> DataFrame:
    label_mapping = components.withColumnRenamed("node", "label")
    joined = join_lookup(clusters, label_mapping, ["label"], "cluster", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _assign_document_components(
    sets: DataFrame, clusters: DataFrame, staging: Staging
) -> DataFrame:
    rows = sets.select(
        "doc_id", F.col("size").alias("n_shingles"), "text_hash", "digest"
    )
    labels = clusters.select(F.explode("digests").alias("digest"), "label")
    members = staging.write(rows.join(labels, "digest"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    groups = members.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    singletons = rows.filter("digest IS NULL").withColumns(
        {"first": sort_key, "n": F.lit(1)}
    )
    grouped = join_lookup(members, groups, ["label"], "doc_id").drop("label")
    return grouped.unionByName(singletons).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("n").alias("component_size"),
        (F.col("first") == sort_key).alias("kept"),
        "text_hash",
    )
