"""Tests for BPE encoding, decoding and token counting against the ``tokenizers`` library."""

import os
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.bpe import counting, encoding, merging
from skyledger.llm.bpe.lexicon import Lexicon, compile_lexicon
from skyledger.llm.bpe.pieces import build_splitter
from skyledger.llm.bpe.vocabulary import DEFAULT_BPE_FILE, load_vocabulary
from tests.comparison import get_sample_folder
from tests.llm.corpus import (
    digest,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    write_documents,
)

FRAGMENTS = [
    *"astrevmld' \n\t1!é漢  \x1c\x85²😀<|",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_BPE_FILE)
    )


@pytest.fixture(scope="module")
def rows():
    sample = pq.read_table(f"{get_sample_folder('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    edge_cases = [
        "it's  <|endoftext|>'s <|endof",
        "text|> we'",
        "ll  ",
        " a" * 1024,
        " a" * 1025,
    ]
    return [*make_edge_case_rows(), *enumerate(sample + edge_cases, start=100)]


def encode_with_reference(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_batch_splitting_and_merging_match_reference(vocabulary, library, texts):
    pieces, offsets = build_splitter(vocabulary).split(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        doc_pieces, expected = pieces[start:end].to_pylist(), encode_with_reference(
            library, text
        )
        assert [
            i for piece in doc_pieces for i in merging.encode_piece(piece, vocabulary)
        ] == expected
        assert sum(
            merging.count_tokens(piece, vocabulary) for piece in doc_pieces
        ) == len(expected)


def test_long_piece_is_merged_exactly_with_bounded_memory(vocabulary, library):
    text = generate_text(1, 20_000).replace(" ", "") + "a" * 5001
    tracemalloc.start()
    count = merging.count_tokens(text.encode(), vocabulary)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = encode_with_reference(library, text)
    assert (count, list(merging.encode_piece(text.encode(), vocabulary))) == (
        len(expected),
        expected,
    )
    assert peak_bytes < 25 * len(text)


def test_round_trip_digests_match_reference(spark, tmp_path, library, rows):
    def compute_expected(text: str | None) -> tuple:
        ids = encode_with_reference(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        return len(ids), digest(",".join(map(str, ids))), digest(decoded)

    result_df = queries.encoding_round_trip(spark, write_documents(tmp_path, rows))
    assert collect_tuples(result_df, "*") == sort_rows(
        (row[0], *compute_expected(row[1])) for row in rows
    )


WORDS = st.text("abc", min_size=1, max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 3), min_size=1).map(tuple)),
    st.lists(WORDS),
)
def test_lexicon_lookup_matches_only_compiled_entries(entries, extra_pieces):
    lookup_keys = [*entries, *extra_pieces]
    actual = Lexicon(compile_lexicon(entries)).look_up(
        pa.array(lookup_keys, pa.binary())
    )
    assert actual.to_pylist() == [list(entries.get(piece, ())) for piece in lookup_keys]


def test_lexicon_shares_suffixes_and_supports_memory_mapping(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    compile_lexicon(entries).tofile(tmp_path / "lexicon")
    lexicon = Lexicon.mapped(str(tmp_path / "lexicon"))
    # The start and accepting states, plus one each after a stem, "i", "in", "e" and a full suffix.
    assert lexicon.n_states == 7
    assert lexicon.look_up(pa.array([b"bing", b"bin", b"ced"])).to_pylist() == [
        [2, 8],
        [],
        [3, 9],
    ]


@pytest.mark.parametrize("lexicon_pieces", [0, 300, encoding.MAX_LEXICON_PIECES])
def test_ids_and_round_trip_are_independent_of_lexicon_size(
    spark, vocabulary, library, rows, lexicon_pieces
):
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded", "piece")
    decoded_df = encoding.decode(
        encoding.encode(docs, vocabulary, lexicon_pieces), vocabulary
    )
    expected = [
        (row[0], encode_with_reference(library, row[1]), row[1] or "") for row in rows
    ]
    assert collect_tuples(decoded_df, "doc_id", "ids", "decoded") == sort_rows(expected)
    fused_df = encoding.encode_and_decode(docs, vocabulary, lexicon_pieces)
    assert collect_tuples(fused_df, "doc_id", "ids", "decoded") == sort_rows(expected)


def test_selects_most_frequent_pieces_for_lexicon(spark, vocabulary, rows):
    splitter = build_splitter(vocabulary)
    counts = Counter(splitter.split(pa.array([row[1] for row in rows]))[0].to_pylist())
    expected = sorted(counts, key=lambda piece: (-counts[piece], piece))[:500]
    assert (
        encoding.find_frequent_pieces(documents(spark, rows), splitter, 500) == expected
    )


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, vocabulary, library):
    truncated_ids = encode_with_reference(library, "a😀")[:-1] + encode_with_reference(
        library, "b"
    )
    ids_df = spark.createDataFrame(
        [(truncated_ids,), ([-1, 64, None, 10**6],), (None,)], "ids array<int>"
    )
    decoded = [row.decoded for row in encoding.decode(ids_df, vocabulary).collect()]
    assert decoded == [library.decode(truncated_ids), "a", ""]


def test_token_counts_match_reference(spark, vocabulary, library, rows):
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "over_limit")
    lengths = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(library, text)))
        for doc_id, text, *_ in rows
    ]
    result_df = counting.with_token_counts(docs, vocabulary)
    expected = sort_rows((*row, row[2] > 1024) for row in lengths)
    assert (
        collect_tuples(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
