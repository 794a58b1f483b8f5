"""Tests for batch hashing and grouping, using Python equality as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.core import hashing
from skyledger.llm.core.words import split_words
from tests.llm.corpus import words_of

# Include small integers to force collisions in the high bits, which are rare with real hashes.
HASHES = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("a\x00é \n\x0c\x1c", max_size=40), min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(HASHES)
def test_grouping_is_exact_for_any_hashes(values):
    hashes = np.array(values, np.uint64)
    doc_indices = np.arange(len(values)) // 5
    pairs = list(zip(values, doc_indices))
    assert hashing.ascending(hashes).tolist() == hashes.argsort(kind="stable").tolist()
    assert hashing.count_occurrences(hashes, doc_indices).tolist() == [
        Counter(pairs)[x] for x in pairs
    ]
    assert hashing.first_occurrence_indices(hashes, doc_indices).tolist() == sorted(
        set(map(pairs.index, pairs))
    )
