"""Tokenisation and token feature extraction for toxicity tagging."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.core import hashing, ragged
from skyledger.llm.core.words import Words, in_range, is_code_point_start

# Prefixes of these byte lengths approximate a word's stem, so its tag generalises to unseen forms.
STEM_BYTES = (4, 5, 6, 7)
_SUFFIX_BYTES = 4
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


def tokenise(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, preserving code point offsets."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, bounds = ragged.unpack(normalised)
    is_token_byte = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    return Words(data, bounds, *ragged.runs(is_token_byte, bounds))


def spellings(tokens: Words) -> np.ndarray:
    """Return a hash matrix with a column per token and rows for the full token and each stem."""
    stem_ends = [np.minimum(tokens.ends, tokens.starts + size) for size in STEM_BYTES]
    stem_hashes = [
        hashing.hash_spans(tokens.data, tokens.starts, end) for end in stem_ends
    ]
    return np.array([tokens.hashes, *map(hashing.salted, stem_hashes, STEM_BYTES)])


def features(tokens: Words) -> np.ndarray:
    """Return :func:`spellings` plus hash rows for the suffix and the previous and next tokens."""
    suffix_starts = np.maximum(tokens.starts, tokens.ends - _SUFFIX_BYTES)
    suffix_hashes = hashing.salted(
        hashing.hash_spans(tokens.data, suffix_starts, tokens.ends), 0
    )
    prev_hashes, next_hashes = np.zeros((2, len(tokens)), np.uint64)
    has_next = has_next_token(tokens)
    prev_hashes[1:], next_hashes[:-1] = (
        tokens.hashes[:-1] * has_next,
        tokens.hashes[1:] * has_next,
    )
    context_hashes = hashing.salted(prev_hashes, 1), hashing.salted(next_hashes, 2)
    return np.vstack([spellings(tokens), suffix_hashes, *context_hashes])


def has_next_token(tokens: Words) -> np.ndarray:
    """Return, for every token except the last, whether the next token is in the same text."""
    return tokens.owners[1:] == tokens.owners[:-1]


def to_character_offsets(
    tokens: Words, text_ids: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the batch to code point offsets within the given texts."""
    continuation_bytes = np.flatnonzero(~is_code_point_start(tokens.data))
    text_starts = tokens.text_bounds[text_ids]
    n_skipped = np.searchsorted(continuation_bytes, byte_offsets) - np.searchsorted(
        continuation_bytes, text_starts
    )
    return byte_offsets - text_starts - n_skipped


def overlaps_spans(tokens: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of tokens that overlap any of their text's ``spans``, given in code points."""
    char_offsets = ragged.bounds_from_lengths(is_code_point_start(tokens.data))
    text_bounds = char_offsets[tokens.text_bounds]
    text_ids = spans.value_parent_indices().to_numpy()
    starts, ends = (
        text_bounds[text_ids]
        + offsets.to_numpy().clip(0, np.diff(text_bounds)[text_ids])
        for offsets in spans.flatten().flatten()
    )
    covered_cumsum = ragged.bounds_from_lengths(
        ragged.coverage_mask(starts, ends, char_offsets[-1])
    )
    return (
        covered_cumsum[char_offsets[tokens.ends]]
        > covered_cumsum[char_offsets[tokens.starts]]
    )
