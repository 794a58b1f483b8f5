"""A common interface to different tokenizer libraries: batch encoding and id-to-bytes lookup.

Texts are encoded with a leading space. Each batch is pre-tokenized at boundaries that no token can
span, so the library encodes each distinct word only once. Models are serialized and sent to the
executors with each task.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer as LibraryTokenizer

from skyledger.llm.bpe.merging import PieceCache
from skyledger.llm.bpe.pieces import build_splitter
from skyledger.llm.bpe.vocabulary import (
    DEFAULT_BPE_FILE,
    load_vocabulary,
    resolve_tokenizer_path,
)
from skyledger.llm.core import ragged

DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Tokenizer:
    """A library-agnostic tokenizer. ``spellings`` maps each token id to its bytes."""

    spellings: pa.Array
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    encode_words: Callable[[np.ndarray], list]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts without special tokens. Each text must be empty or start with a space."""
        words, bounds = self.split(texts)
        encoded = words.dictionary_encode()
        distinct_word_ids = self.encode_words(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        ids_per_word = pa.array(distinct_word_ids, pa.list_(pa.int32())).take(
            encoded.indices
        )
        return ragged.to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[bounds]
        )


def load_bpe_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE ``tokenizers`` file.

    Defaults to ``DEFAULT_BPE_FILE`` in ``$TOKENIZER_DIR``.
    """
    vocabulary = replace(load_vocabulary(path), specials={})
    model = LibraryTokenizer.from_file(
        str(resolve_tokenizer_path(path, DEFAULT_BPE_FILE))
    ).model
    alphabet = "".join(map(model.id_to_token, vocabulary.byte_ids))

    def encode_word(word: bytes) -> tuple[int, ...]:
        tokens = model.tokenize(word.decode("latin-1").translate(alphabet))
        return tuple([token.id for token in tokens])

    cache = PieceCache(encode_word)
    split = build_splitter(vocabulary).split
    return Tokenizer(
        pa.array(vocabulary.tokens),
        split,
        lambda words: [cache[word] for word in words],
    )


def load_sentencepiece_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``sentencepiece`` model.

    Defaults to ``DEFAULT_SENTENCEPIECE_FILE`` in ``$TOKENIZER_DIR``.
    """
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(path, DEFAULT_SENTENCEPIECE_FILE))
    )
    pieces = [
        model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
        for token_id in range(len(model))
    ]
    token_bytes = [
        (
            bytes([int(piece.strip("<>"), 16)])
            if model.is_byte(token_id)
            else piece.encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    adds_prefix_space = (
        b"".join(token_bytes[token_id] for token_id in model.encode("a")) == b" a"
    )
    if not adds_prefix_space or any(
        re.search(b"[^ ] ", token) for token in token_bytes
    ):
        raise ValueError("The model must add a leading space, and keep words apart.")

    def encode_words(words: np.ndarray) -> list:
        return model.encode([word[1:].decode() for word in words], num_threads=1)

    return Tokenizer(pa.array(token_bytes), _split_at_gaps, encode_words)


def _split_at_gaps(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of spaces, except at the last byte of a text.

    A lone trailing space would be encoded as an empty string.
    """
    data, bounds = ragged.unpack(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    # The model treats its space marker as a space, so a run of spaces may start with the marker.
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1] & (data[:-1] != _SPACE_MARKER.encode()[-1])
    )
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    return ragged.pack(data, word_offsets), np.searchsorted(word_offsets, bounds)
