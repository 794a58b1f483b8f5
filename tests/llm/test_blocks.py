"""Tests for task sizing and intermediate file cleanup in block-based counting operators."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.core import blocks
from skyledger.llm.core.staging import Staging
from skyledger.llm.core.words import split_words
from skyledger.llm.suffixes import fragments
from skyledger.workspace import get_checkpoint_dir
from tests.llm import corpus


def test_task_count_scales_with_corpus_and_counts_are_exact(
    spark, as_if_large, monkeypatch
):
    def extract_unigrams(block: blocks.Block) -> blocks.Grams:
        words = split_words(block.docs["text"])
        return blocks.Grams.of(words.hashes, words.windows(1), words.windows(1) + 1)

    def get_word_totals(block: blocks.Block) -> dict:
        return {"n": block.totals("words", extract_unigrams(block))}

    monkeypatch.setattr(blocks, "BLOCKS_PER_TASK", 2)
    texts = [corpus.generate_text(seed, 600, vocabulary=900) for seed in range(22)]
    store = blocks.BlockStore(
        corpus.documents(spark, list(enumerate(texts))), Staging("words")
    )
    result_df = store.map(
        get_word_totals, "n long", store.count("words", extract_unigrams)
    )
    counts = Counter(" ".join(texts).split())
    assert result_df.rdd.getNumPartitions() == 11
    assert sorted(result_df.toArrow()["n"].to_pylist()) == sorted(
        map(counts.get, counts.elements())
    )


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.repeated_bytes])
def test_queries_clean_up_intermediate_files(spark, tmp_path, query):
    scratch_dir = Path(urlparse(get_checkpoint_dir(spark)).path) / "skyledger"
    existing_paths = set(scratch_dir.glob("*"))
    text = corpus.generate_text(1, 60)
    result_df = query(spark, corpus.write_documents(tmp_path, [(1, text), (2, text)]))
    assert corpus.collect_tuples(result_df.filter("doc_id = 2"), "kept_sha256") == [
        (corpus.digest(""),)
    ]
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


@pytest.mark.parametrize("window", [1, 7, 50])
def test_fragments_are_independent_of_hash_chunk_size(monkeypatch, window):
    texts = pa.array(
        [corpus.generate_text(1, 300), "", "ab" * 200, corpus.generate_text(2, 40)]
    )
    expected = fragments.split_into_fragments(texts, window)
    monkeypatch.setattr(fragments, "_STRETCH_BYTES", 13)
    np.testing.assert_equal(
        vars(fragments.split_into_fragments(texts, window)), vars(expected)
    )
