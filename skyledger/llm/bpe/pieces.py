r"""Pre-tokenize texts into *pieces*: words, numbers, punctuation and whitespace.

BPE merges never cross piece boundaries. The output matches the standard byte-level pattern,
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
but is computed for a whole batch at once, without creating a Python string per piece.
"""

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.bpe.vocabulary import Vocabulary
from skyledger.llm.core import ragged
from skyledger.llm.core.words import is_code_point_start

_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
# One example per character class (letter, number, punctuation, whitespace), indexed by class id.
_CLASS_EXAMPLES = "a1!\n"
_SPACE_CLASS = _CLASS_EXAMPLES.index("\n")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced, as the splitter requires."""
    return F.make_valid_utf8("text")


def build_splitter(vocabulary: Vocabulary) -> "Splitter":
    """Build a splitter that recognizes the vocabulary's special tokens."""
    longest_first = sorted(
        map(bytes.decode, vocabulary.specials), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    return Splitter(special_pattern, _build_character_classes())


@dataclass(frozen=True)
class Splitter:
    """Splits texts into pieces. A special token string is always a separate piece."""

    special: re.Pattern
    classes: np.ndarray

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as a flat binary array, along with each text's offsets into it."""
        data, byte_bounds = ragged.unpack(texts)
        joined = data.tobytes().decode()
        offsets = np.append(np.flatnonzero(is_code_point_start(data)), len(data))
        bounds = np.searchsorted(offsets, byte_bounds)
        special_spans = _match_spans(
            match
            for start, end in pairwise(bounds.tolist())
            for match in self.special.finditer(joined, start, end)
        )
        hard_boundaries = np.zeros(len(joined) + 1, bool)
        hard_boundaries[bounds] = hard_boundaries[special_spans] = True
        is_boundary = self._cuts(joined, hard_boundaries)
        is_boundary[
            ragged.concat_ranges(
                special_spans[0] + 1, special_spans[1] - special_spans[0] - 1
            )
        ] = False
        piece_bounds = np.flatnonzero(is_boundary)
        return ragged.pack(data, offsets[piece_bounds]), np.searchsorted(
            piece_bounds, bounds
        )

    def _cuts(self, text: str, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a piece starts. No rule crosses a hard boundary."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self.classes[code_points]
        class_changes = classes[1:] != classes[:-1]
        is_boundary = hard_boundaries.copy()
        is_boundary[1:-1] |= class_changes

        # Split off the last character of a whitespace run; a plain space joins the next piece.
        whitespace_ends = np.flatnonzero(
            class_changes & (classes[:-1] == _SPACE_CLASS) & ~hard_boundaries[1:-1]
        )
        is_boundary[whitespace_ends] = True
        is_boundary[whitespace_ends + 1] = code_points[whitespace_ends] != ord(" ")

        starts, ends = _match_spans(_CONTRACTION_PATTERN.finditer(text))
        is_contraction = (
            is_boundary[starts]
            & ~hard_boundaries[starts + 1]
            & ~hard_boundaries[ends - 1]
        )
        is_boundary[starts[is_contraction] + 1] = False
        is_boundary[ends[is_contraction]] = True
        return is_boundary


def _match_spans(matches: Iterable[re.Match]) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T


@cache
def _build_character_classes() -> np.ndarray:
    """Classify each code point by probing ``tokenizers``, as classes vary by Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    non_ascii = "".join(
        map(chr, [*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)])
    )
    chunks = [
        non_ascii[start : start + 4096] for start in range(0, len(non_ascii), 4096)
    ]
    runs = [
        chunk[start:end] for chunk in chunks for _, (start, end) in pre_tokenize(chunk)
    ]
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for run in [*map(chr, range(0x80)), *runs]:
        matches_class = [
            len(pre_tokenize(example + run[0])) == 1 for example in _CLASS_EXAMPLES
        ]
        classes[ord(run[0]) : ord(run[-1]) + 1] = matches_class.index(True)
    return classes
