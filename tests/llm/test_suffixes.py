"""Tests for the suffix array and byte-level deduplication against brute-force references."""

import math
import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from skyledger.llm.core import ragged
from skyledger.llm.suffixes.dedup import remove_repeated_bytes
from skyledger.llm.suffixes.fragments import copy_spans, split_into_fragments
from skyledger.llm.suffixes.sorting import SuffixArray
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)

CHUNKS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"abababab", b"bbbbbbbbb", b"\x00" * 8]
)
STRINGS = st.lists(st.lists(CHUNKS, max_size=14).map(b"".join), max_size=5)
# Enough suffixes to span several sort batches, with shared prefixes that diverge at every depth.
OVERLAPPING_EXCERPTS = [
    generate_text(n % 9, 60, 30).encode()[n % 83 :][: n % 101] for n in range(1200)
]


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    ranked_docs = [
        (math.inf if n is None else n, n, (text or "").encode()) for n, text, *_ in rows
    ]
    first_seen_rank, results = {}, []
    for rank, doc_id, text in sorted(ranked_docs, key=lambda row: row[0]):
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if first_seen_rank.setdefault(text[start : start + window], rank) < rank:
                removal_mask[start : start + window] = True
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(text)), removal_mask.item)
            if is_removed
        ]
        retained = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        results.append(
            (
                doc_id,
                retained,
                len(text),
                int(removal_mask.sum()),
                [(x[0], x[-1] + 1) for x in runs],
            )
        )
    return sort_rows(results)


def removed(spark, rows: list[tuple], *args) -> list[tuple]:
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "part", "block", "bytes"
    )
    return sort_rows(
        (
            row.doc_id,
            bytes(row.kept),
            row.n_bytes,
            row.n_removed,
            [*map(tuple, row.removed)],
        )
        for row in remove_repeated_bytes(docs, *args).collect()
    )


@settings(max_examples=400, deadline=None)
@given(STRINGS, st.sampled_from([1, 6, 7, 8, 14, 50, 200]))
@example(OVERLAPPING_EXCERPTS, 50)
def test_suffix_order_and_lcp_match_naive_sort(strings, depth):
    suffix_array = SuffixArray(*ragged.unpack(pa.array(strings, pa.binary())), depth)
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    prefixes = [suffixes[start][:depth] for start in suffix_array.order]
    assert sorted(suffix_array.order) == list(range(len(suffixes)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert suffix_array.common_prefixes.tolist() == expected_lcp
    assert suffix_array.n_sorted_directly == sum(
        suffix < suffix[1:] for suffix in suffixes
    )


@settings(max_examples=200, deadline=None)
@given(STRINGS, st.integers(1, 40))
def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor(
    strings, window
):
    def get_windows(string: bytes) -> list[bytes]:
        return [
            string[start : start + window] for start in range(len(string) - window + 1)
        ]

    spans = split_into_fragments(pa.array(strings, pa.binary()), window)
    fragments = copy_spans(spans.data, spans.starts, spans.lengths).to_pylist()
    anchor_by_window = {}
    assert [
        (n, x)
        for n, fragment in zip(spans.owners, fragments)
        for x in get_windows(fragment)
    ] == [(n, x) for n, string in enumerate(strings) for x in get_windows(string)]
    for anchor, fragment in zip(spans.anchors, fragments):
        assert all(
            anchor_by_window.setdefault(x, anchor) == anchor
            for x in get_windows(fragment)
        )


def test_removes_only_repeats_of_at_least_50_bytes_from_later_documents(spark):
    passage = generate_text(1, 20)[:50]
    rows = [
        (5, f"<{passage}>{passage}"),
        (7, f"[{passage}]"),
        (9, passage[1:]),
        (9, passage[:49]),
    ]
    assert collect_tuples(
        remove_repeated_bytes(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows([rows[0], (7, "[]"), *rows[2:]])


def test_partial_utf8_character_is_preserved_in_bytes_and_replaced_in_text(spark):
    docs = documents(
        spark, [(1, f"{generate_text(1, 20)}é"), (2, f"{generate_text(1, 20)}è!")]
    )
    row = remove_repeated_bytes(docs).filter("doc_id = 2").first()
    assert (bytes(row.kept), row.text) == (b"\xa8!", "�!")


@pytest.mark.parametrize(
    ("window", "part_fragments"), [(50, 1024), (50, 3), (9, 2), (1, 50)]
)
def test_overlapping_passages_and_skewed_anchors(
    spark, as_if_large, window, part_fragments
):
    rng = random.Random(window)
    base_text = generate_text(1, 60, 30) + "é😀" * 20 + "-" * 120

    def sample_excerpt() -> str:
        return base_text[rng.randrange(len(base_text)) :][: rng.randrange(110)]

    rows = [
        (
            rng.randrange(90),
            sample_excerpt() + generate_text(n, n % 4) + sample_excerpt(),
        )
        for n in range(150)
    ]
    assert removed(spark, rows, window, part_fragments) == brute_force_repeats(
        rows, window
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [*make_edge_case_rows(), (12, "x" * 300_000 + "y"), (3, "la " * 30)]
    assert removed(spark, rows) == brute_force_repeats(rows, 50)
