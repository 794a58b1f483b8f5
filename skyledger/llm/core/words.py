"""Whitespace tokenisation of a batch of texts, with words represented as UTF-8 byte spans."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from skyledger.llm.core import hashing, ragged


@dataclass
class Words:
    """A tokenised batch of texts, where word i is ``data[starts[i]:ends[i]]``.

    ``text_bounds`` holds the byte offsets of the texts, and ``bounds`` holds their word offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.owners(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hashing.hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return ragged.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    data, offsets = ragged.unpack(texts)
    return Words(data, offsets, *ragged.runs(~is_space(data), offsets))


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return (data >= ord(low)) & (data <= ord(high))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80
