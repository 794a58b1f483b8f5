"""Tests for Jaccard join links and per-document link counts against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm.similarity.clusters import MAX_TREE_WEIGHT
from skyledger.llm.similarity.join import jaccard_join
from skyledger.llm.similarity.signature_tree import SignatureTree
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    words_of,
)


def generate_near_duplicates() -> list[tuple]:
    """Generate texts by successive small edits so many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = [generate_text(50 + seed, 40 + 30 * seed) for seed in range(6)]
    for _ in range(200):
        words = rng.choice(texts).split()[rng.choice([0, 0, 4]) :]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        texts.append(" ".join(words))
    return list(enumerate([*texts, "a b c d e f g", "A b c d e f g h"], start=100))


def brute_force_links(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    def extract_shingles(text: str | None) -> frozenset:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - 4, bool(words)))
        return frozenset(tuple(words[start : start + 5]) for start in starts)

    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 4 * overlap >= 3 * (len(left) + len(right) - overlap)

    def sort_nulls_last(ids) -> list:
        return sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))

    docs = [(row[0], extract_shingles(row[1])) for row in rows]
    classes = {
        shingles: sort_nulls_last(i for i, other in docs if other == shingles)
        for _, shingles in docs
        if shingles
    }
    members = []
    for doc_id, shingles in docs:
        ids, n_links = classes.get(shingles, [doc_id]), sum(
            is_similar(shingles, other) for _, other in docs
        )
        members.append(
            (doc_id, len(shingles), ids[0], len(ids), n_links - bool(shingles))
        )
    links = [
        (
            *sort_nulls_last([classes[left][0], classes[right][0]]),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(classes, 2)
        if is_similar(left, right)
    ]
    return sort_rows(members), sort_rows((*row, row[2] / row[3]) for row in links)


@pytest.mark.parametrize("tree_weight", [1500, MAX_TREE_WEIGHT])
def test_finds_each_link_exactly_once(spark, tree_weight):
    rows = [*generate_near_duplicates(), *make_edge_case_rows()]
    docs = with_conflicting_columns(
        documents(spark, rows), "digest", "class_id", "a", "size"
    )
    result, (members, links) = jaccard_join(
        docs, tree_weight=tree_weight
    ), brute_force_links(rows)
    assert len(links) > 300 and (306, 307, 3, 4, 0.75) in links
    assert collect_tuples(result.links, "*") == links
    assert collect_tuples(result.members, "*") == members


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_no_links(spark, rows):
    result = jaccard_join(documents(spark, rows))
    assert (
        collect_tuples(result.members, "*"),
        collect_tuples(result.links, "*"),
    ) == brute_force_links(rows)


@pytest.mark.parametrize("n_sets", [1, 2, 3, 129, 200])
def test_padding_leaves_add_no_comparisons(n_sets):
    tokens = np.tile(np.arange(20), n_sets)
    offsets = 20 * np.arange(n_sets + 1)
    tree = SignatureTree(tokens, offsets, np.full(n_sets, 21))
    links = tree.links(Fraction(3, 4), np.arange(n_sets))
    assert sorted(links.T.tolist()) == [
        [*pair, 20] for pair in combinations(range(n_sets), 2)
    ]
    assert tree.pairs_examined <= 1.5 * links.shape[1] + 10
