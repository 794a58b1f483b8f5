"""Tests for repeated passage removal against brute-force n-gram counting."""

from collections import Counter

import pytest

from skyledger.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    words_of,
)


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    doc_words = [words_of(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(x[i : i + window]) for i in range(len(x) - window + 1)]
        for x in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams):
        repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        results.append(
            (
                row[0],
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sort_rows(results)


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    results = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = sort_rows(
        (row.doc_id, row.n_removed, words_of(row.text)) for row in results
    )
    assert actual == brute_force_deduplicate(rows, window)
    assert (
        0 < sum(row.n_removed for row in results) < sum(row.n_words for row in results)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_finds_minimum_length_match_at_every_offset_pair(spark):
    rows = []
    for pair in range(21 * 21):
        for side, offset in enumerate(divmod(pair, 21)):
            passages = (
                f"{generate_text(pair, 35)} own{side} {generate_text(1000 + pair, 34)}"
            )
            rows.append((len(rows), f"lead{side} " * offset + passages))
    assert_matches_brute_force(spark, rows, 35)


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (4, 9), (12, 2)])
def test_finds_random_matches_across_many_blocks(
    spark, as_if_large, window, vocabulary
):
    rows = [(n, generate_text(n, n, vocabulary)) for n in range(70)]
    assert_matches_brute_force(
        spark, rows + [(99, generate_text(99, 14))] * 300, window
    )


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "Keep\n\nx y  z\tthis é"), (2, " x y z"), (3, "X y z"), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows), "block", "removed")
    assert collect_tuples(
        remove_repeated_passages(docs, 3), "doc_id", "text", "removed"
    ) == [
        (1, "Keep\n\nthis é", [(1, 4)]),
        (2, " ", [(0, 3)]),
        (3, "X y z", []),
        (None, "", []),
    ]
