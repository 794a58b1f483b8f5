"""Tests for exact deduplication: row selection and groups that span batches and partitions."""

import random
from collections import Counter

from skyledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_tuples,
    with_conflicting_columns,
    words_of,
)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (5, "a b"),
        (3, "ab"),
        (4, "a\tb"),
        (6, "Ab"),
        (7, "a b"),
        (8, None),
        (9, " "),
    ]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert collect_tuples(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (3, 4, 3, False),
        (4, 4, 3, True),
        (5, 4, 3, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 9, 2, False),
        (9, 9, 2, True),
    ]


def test_merges_duplicate_groups_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    prefix = "a heading longer than any splitter " * 3
    groups = [0] * 300 + [1] * 90 + [rng.randrange(2, 80) for _ in range(210)]
    rng.shuffle(groups)
    rows = [
        (i, f"{prefix}{group}{' ' * rng.randrange(3)}")
        for i, group in enumerate(groups)
    ]
    keep_ids = {
        groups[i]: i for i, text in sorted(rows, key=lambda row: (len(row[1]), -row[0]))
    }
    sizes = Counter(groups)
    expected = [
        (i, keep_ids[group], sizes[group], i == keep_ids[group])
        for i, group in enumerate(groups)
    ]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert collect_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(expected)


def test_keeps_one_of_many_identical_rows(spark, as_if_large):
    result_df = find_exact_duplicates(documents(spark, [(None, "same")] * 50))
    assert Counter(collect_tuples(result_df, "keep_id", "group_size", "kept")) == {
        (None, 50, True): 1,
        (None, 50, False): 49,
    }


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    conflicting_columns = ("key", "doc", "place", "kept", "content", "text_hash", "a.b")
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), *conflicting_columns
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    normalized_texts = sorted(
        "".join(words_of(row.text)) for row in deduped_df.collect()
    )
    assert normalized_texts == sorted(
        {"".join(words_of(text)) for _, text, _ in make_edge_case_rows()}
    )
