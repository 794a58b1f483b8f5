"""Tests for the Jaccard similarity join and signature tree against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.core import ragged
from skyledger.llm.similarity import join
from skyledger.llm.similarity.join import drop_near_duplicates, find_near_duplicates
from skyledger.llm.similarity.signature_tree import SignatureTree
from tests.comparison import get_sample_folder
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
)

DEFAULT_THRESHOLD = Fraction(3, 4)


def brute_force_groups(sets: list[set], threshold: Fraction) -> list[int]:
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= threshold * (len(a) + len(b) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def compute_expected_rows(
    rows: list[tuple], width: int = 5, threshold: Fraction = DEFAULT_THRESHOLD
) -> list[tuple]:
    doc_words = [corpus.words_of(corpus.ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in doc_words
    ]
    labels = brute_force_groups(shingle_sets, threshold)
    ids = [row[0] for row in rows]
    labelled_ids = sorted(
        ((n, label) for n, label in zip(ids, labels) if n is not None), reverse=True
    )
    min_id_by_label = {label: n for n, label in labelled_ids}
    return sort_rows(
        (n, len(x), min_id_by_label.get(label))
        for n, x, label in zip(ids, shingle_sets, labels)
    )


def found(spark, rows: list[tuple], *args) -> list[tuple]:
    components_df = find_near_duplicates(documents(spark, rows), *args)
    return collect_tuples(components_df, "doc_id", "n_shingles", "component_id")


def build_signature_tree(sets: list[set]) -> SignatureTree:
    sizes = np.array([len(tokens) for tokens in sets])
    return SignatureTree(
        np.concatenate([list(x) for x in sets]),
        ragged.bounds_from_lengths(sizes),
        sizes,
    )


def generate_near_duplicates(seed: int, count: int, vocab_size: int) -> list[tuple]:
    """Generate texts by editing a few words of earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(length, length, vocab_size).split() for length in (8, 25, 40, 60)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words) + 1)
            replacement = generate_text(
                rng.randrange(10**6), rng.randrange(3), vocab_size
            )
            words[pos : pos + rng.randrange(3)] = replacement.split()
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    st.sampled_from([Fraction(1, 2), DEFAULT_THRESHOLD, Fraction(1)]),
)
def test_tree_components_match_brute_force(sets, threshold):
    labels = build_signature_tree(sets).components(threshold, np.arange(len(sets)))
    assert labels.tolist() == brute_force_groups(sets, threshold)


@pytest.mark.parametrize("group_size", [2, 1024])
def test_tree_prunes_most_dissimilar_or_already_connected_pairs(group_size):
    starts = [100 * (i // group_size) for i in range(1024)]
    tree = build_signature_tree(
        [{*range(start, start + 30), -1 - n} for n, start in enumerate(starts)]
    )
    assert (
        len(set(tree.components(DEFAULT_THRESHOLD, np.arange(1024))))
        == 1024 // group_size
    )
    assert tree.pairs_examined < 1024 * 1023 / 2 / 10


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    words = generate_text(1, 100).split()
    lengths = {7: 40, 3: 52, 9: 68, 1: 90}
    rows = [(doc_id, " ".join(words[:length])) for doc_id, length in lengths.items()]
    assert found(spark, rows) == [(1, 86, 1), (3, 48, 3), (7, 36, 3), (9, 64, 3)]


@pytest.mark.parametrize(
    "vocabulary, width, threshold, tree_weight",
    [
        (5000, 5, DEFAULT_THRESHOLD, 1),
        (5000, 3, DEFAULT_THRESHOLD, 1500),
        (12, 2, Fraction(4, 5), 1500),
    ],
)
def test_finds_all_matches_across_trees(
    spark, vocabulary, width, threshold, tree_weight
):
    rows = generate_near_duplicates(width, 220, vocabulary)
    expected = compute_expected_rows(rows, width, threshold)
    assert 10 < len({row[2] for row in expected}) < 200
    assert found(spark, rows, float(threshold), width, tree_weight) == expected


def test_large_clusters_of_exact_and_near_duplicates(spark, as_if_large):
    rows = [(n, f"{generate_text(1, 60)} own{n}") for n in range(100, 250)]
    rows += [
        (n, generate_text(2, 30)) for n in range(300, 400)
    ] + generate_near_duplicates(1, 60, 5000)
    assert found(spark, rows) == compute_expected_rows(rows)


def test_templated_pages_have_bounded_replication_and_no_missed_matches(
    spark, monkeypatch
):
    rng = random.Random(1)
    boilerplate = [generate_text(seed, 20) for seed in range(24)]
    rows = [(doc_id, " ".join(rng.sample(boilerplate, 6))) for doc_id in range(2000)]
    monkeypatch.setattr(join, "link_clusters", Mock(wraps=join.link_clusters))
    monkeypatch.setattr(join.Staging, "drop", Mock())
    expected = compute_expected_rows(rows)
    assert len({row[2] for row in expected}) < len(rows)
    assert found(spark, rows, 0.75, 5, 1 << 16) == expected
    assert join.link_clusters.call_args.args[1].count() < 12 * len(rows)


def test_sample_and_edge_case_rows_match_brute_force(spark):
    sample = pq.read_table(f"{get_sample_folder('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    rows = [*make_edge_case_rows(), *enumerate(sample, start=100)]
    assert found(spark, rows) == compute_expected_rows(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs = corpus.with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "label", "size", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [-7, 1, 2, 3, 4, 4, 8, 9, 10, 2**62, None, None]
    assert collect_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )
