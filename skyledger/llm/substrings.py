"""Remove repeated passages, using difference-cover anchors to find candidates.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
forward by the same amount, less than the period, to land on residues in the set. Short n-grams
(*anchors*) are hashed only at those positions in a document, about a quarter of the total. Two
equal windows then contain an anchor at the same offset, so a window without a repeated anchor is
guaranteed to be unique.

Each repeated anchor is extended in both directions to every window that contains it, and those
windows are then counted. Counting, rather than comparing the anchor's occurrences pairwise, keeps
the cost linear when millions of documents share a passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.core import ragged
from skyledger.llm.core.batches import Columns
from skyledger.llm.core.blocks import Block, BlockStore, Grams
from skyledger.llm.core.staging import Staging
from skyledger.llm.core.words import Words, split_words

WINDOW_WORDS = 35

# Perfect difference sets by period: each non-zero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, lasting: Staging | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, so no tie-breaking is needed. Repeats within a document and in
    duplicate rows count too. Returns one row per input row with ``doc_id``, the remaining ``text``
    with its original formatting, ``n_words``, ``n_removed``, and the ``removed`` spans as
    zero-based, end-exclusive word offsets. Null text is treated as empty, null ids are passed
    through, and texts are never truncated. Empty input gives empty output, and other columns are
    ignored.

    The result reads from a copy of the corpus staged in ``lasting``, which the caller may drop once
    the result has been consumed.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    # A longer period gives fewer anchors, but they are shorter and more likely to repeat by chance.
    search = _RepeatedPassageSearch(
        window,
        max(period for period in DIFFERENCE_COVERS if period <= 1 + window * 2 // 3),
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = BlockStore(texts, lasting or Staging("passages"))
    anchor_counts = blocks.count("anchors", search.anchors)
    window_counts = blocks.count("windows", search.windows, anchor_counts)
    return blocks.map(search.remove, _RESULT_SCHEMA, anchor_counts.union(window_counts))


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The three per-block passes. Each replays the earlier passes using their stored counts."""

    window: int
    period: int

    def anchors(self, block: Block) -> Grams:
        return self._anchors(split_words(block.docs["text"]))[1]

    def windows(self, block: Block) -> Grams:
        return self._extensions(block, split_words(block.docs["text"]))[1]

    def remove(self, block: Block) -> Columns:
        words = split_words(block.docs["text"])
        starts, windows = self._extensions(block, words)
        repeated_starts = starts[block.totals("windows", windows) > 1]
        removed_mask = ragged.coverage_mask(
            repeated_starts, repeated_starts + self.window, len(words)
        )
        span_starts, span_ends, span_bounds = ragged.runs(removed_mask, words.bounds)
        doc_offsets = words.bounds[ragged.owners(span_bounds)]
        return {
            "doc_id": block.docs["doc_id"],
            "text": _remove_word_spans(words, span_starts, span_ends),
            "n_words": words.counts,
            "n_removed": ragged.row_sums(removed_mask, words.bounds),
            "removed": ragged.to_struct_list_array(
                span_bounds,
                start=span_starts - doc_offsets,
                end=span_ends - doc_offsets,
            ),
        }

    def _anchors(self, words: Words) -> tuple[np.ndarray, Grams]:
        anchor_length = self.window - self.period + 1
        starts = words.windows(anchor_length)
        residues = (starts - words.bounds[words.owners[starts]]) % self.period
        starts = starts[np.isin(residues, DIFFERENCE_COVERS[self.period])]
        return starts, Grams.of(words.hashes, starts, starts + anchor_length)

    def _extensions(self, block: Block, words: Words) -> tuple[np.ndarray, Grams]:
        anchor_starts, anchors = self._anchors(words)
        repeated_starts = anchor_starts[block.totals("anchors", anchors) > 1]
        is_candidate = ragged.coverage_mask(
            np.maximum(repeated_starts - self.period + 1, 0),
            repeated_starts + 1,
            len(words),
        )
        starts = words.windows(self.window)
        starts = starts[is_candidate[starts]]
        return starts, Grams.of(words.hashes, starts, starts + self.window)


def _remove_word_spans(
    words: Words, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_bounds[words.owners[span_starts] + 1])
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[ragged.concat_ranges(byte_starts, byte_lengths)] = False
    bounds = ragged.bounds_from_lengths(ragged.row_sums(keep_mask, words.text_bounds))
    return ragged.pack(words.data[keep_mask], bounds).view(pa.string())
