"""Tests for token alignment against a byte-level alignment of the libraries' full-text encodings."""

import subprocess
import sys
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.alignment import tokenizers
from skyledger.llm.alignment.counts import count_links
from skyledger.llm.alignment.overlaps import PASSAGE_BYTES, align_tokens, split_passages
from skyledger.llm.bpe.vocabulary import DEFAULT_BPE_FILE, resolve_tokenizer_path
from tests.comparison import get_sample_folder
from tests.llm import corpus
from tests.llm.corpus import documents, sort_rows, collect_tuples

FRAGMENTS = [
    *"ast' \n\t\r1!é漢\xa0\x00😀▁",
    "  ",
    " " * 17,
    "'ll",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), min_size=1
).map("".join)


@pytest.fixture(scope="module")
def sides():
    return tokenizers.load_bpe_tokenizer(), tokenizers.load_sentencepiece_tokenizer()


@pytest.fixture(scope="module")
def rows():
    sample = pq.read_table(f"{get_sample_folder('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    edge_cases = [
        "a▁b",
        " ",
        "end ",
        "  two  gaps  ",
        "<|endoftext|><s></s><unk>",
        "漢😀",
    ]
    return [*corpus.make_edge_case_rows(), *enumerate(sample + edge_cases, start=100)]


@cache
def libraries() -> tuple:
    bpe = Tokenizer.from_file(str(resolve_tokenizer_path(None, DEFAULT_BPE_FILE)))
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(
        str(resolve_tokenizer_path(None, tokenizers.DEFAULT_SENTENCEPIECE_FILE))
    )


def encode(text: str) -> list[list[int]]:
    bpe, spm = libraries()
    return [bpe.encode(f" {text}", add_special_tokens=False).ids, spm.encode(text)]


def align_by_bytes(text: str | None) -> tuple:
    """Return both token ID sequences, the links between token positions, and the aligned groups."""
    if not text or "▁" in text:
        return [], [], [], ""
    (bpe, spm), (a_ids, b_ids) = libraries(), encode(text)
    a_sizes = [len(bpe.id_to_token(i)) for i in a_ids]
    b_sizes = [
        spm.is_byte(i) or len(spm.id_to_piece(i).replace("▁", " ").encode())
        for i in b_ids
    ]
    byte_to_token = [
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    ]
    boundaries = sorted({0} | set(accumulate(a_sizes)) & set(accumulate(b_sizes)))
    groups = [
        [
            ids[pos[start] : pos[end - 1] + 1]
            for ids, pos in zip((a_ids, b_ids), byte_to_token)
        ]
        for start, end in pairwise(boundaries)
    ]
    serialized = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )
    return a_ids, b_ids, sorted(set(zip(*byte_to_token, strict=True))), serialized


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@example(texts=["▁  "])
def test_per_word_encoding_matches_full_text_encoding(sides, texts):
    actual = [
        tokenizer.encode(pa.array([f" {text}" for text in texts])).to_pylist()
        for tokenizer in sides
    ]
    assert [list(pair) for pair in zip(*actual)] == [encode(text) for text in texts]


@settings(max_examples=400, deadline=None)
@given(
    words=st.lists(
        TEXTS | st.sampled_from("\x85\u1680\u2003\u3000"), min_size=2, max_size=6
    )
)
def test_per_passage_encoding_matches_full_text_encoding(sides, words):
    text = " ".join(words)
    passages = pa.array(split_passages(f" {text}".encode(), 1))
    assert [
        tokenizer.encode(passages).flatten().to_pylist() for tokenizer in sides
    ] == encode(text)


def test_link_counts_are_independent_of_passage_size(spark, sides):
    texts = [
        corpus.generate_text(7, 400, vocabulary=30),
        corpus.generate_text(8, 400) + " a▁b",
        "one",
    ]
    docs = documents(spark, list(enumerate(texts)))
    unsplit_counts, split_counts = (
        collect_tuples(
            count_links(align_tokens(docs, *sides, passage_bytes=size)).documents, "*"
        )
        for size in (PASSAGE_BYTES, 200)
    )
    assert split_counts == unsplit_counts
    assert max(map(len, split_passages(texts[0].encode(), 200))) < 210


def test_tokenizers_unpickle_without_package_installed(sides, tmp_path):
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=cloudpickle.dumps(sides), cwd=tmp_path, check=True)


@pytest.mark.parametrize("size", [PASSAGE_BYTES, 3000])
def test_links_and_groups_match_reference(spark, sides, rows, size):
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "tally", "groups", "n_a"
    )
    actual = [
        (row.doc_id, row.a_ids, row.b_ids, [*map(tuple, row.links)], row.groups)
        for row in align_tokens(docs, *sides, passage_bytes=size).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], *align_by_bytes(row[1])) for row in rows
    )


def test_corpus_counts_and_digests_match_reference(spark, as_if_large, tmp_path, rows):
    aligned = [(row[0], *align_by_bytes(row[1])) for row in rows]
    counts = Counter(
        (a_ids[i], b_ids[j]) for _, a_ids, b_ids, links, _ in aligned for i, j in links
    )
    max_counts, expected = defaultdict(int), []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, a_ids, b_ids, links, groups in aligned:
        n_best = sum(
            counts[a_ids[i], b_ids[j]] == max_counts[b_ids[j]] for i, j in links
        )
        scores = len(links), n_best, sum(counts[a_ids[i], b_ids[j]] for i, j in links)
        digest = groups and sha256(groups.encode()).hexdigest()
        expected.append(
            (doc_id, len(a_ids), len(b_ids), groups.count("|"), *scores, digest)
        )
    result_df = queries.token_alignment(spark, corpus.write_documents(tmp_path, rows))
    assert collect_tuples(result_df, "*") == sort_rows(expected)


def test_marks_all_tied_pairs_as_best_and_preserves_extra_columns(spark, sides):
    aligned_df = align_tokens(
        documents(spark, [(1, "12"), (2, "13"), (3, "13")]), *sides, ["b_ids"]
    )
    result = count_links(
        corpus.with_conflicting_columns(aligned_df.filter("doc_id < 3"), "n_best")
    )
    (space_id, one_id, _), (twelve_id,), (thirteen_id,) = (
        encode("12")[1],
        encode("12")[0],
        encode("13")[0],
    )
    assert collect_tuples(
        result.pairs.filter(f"b_id = {one_id}"), "a_id", "count", "best"
    ) == sort_rows([(twelve_id, 1, True), (thirteen_id, 1, True)])
    scores = [(row.b_ids[:2], row.n_best) for row in result.documents.collect()]
    assert scores == [([space_id, one_id], 3)] * 2
