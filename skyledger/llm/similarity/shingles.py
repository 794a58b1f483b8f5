"""Build each document's word shingle set, pruned to the shingles a similarity join needs."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.core import documents, hashing, ragged
from skyledger.llm.core.batches import Columns
from skyledger.llm.core.blocks import Block, BlockStore, Grams
from skyledger.llm.core.staging import Staging
from skyledger.llm.core.words import split_words

_SETS_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, family long, shared binary"
)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, staging: Staging
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash`` and its shingle set's ``size``.

    ``digest`` is null if the document shares too few shingles with the rest of the corpus to meet
    the threshold. Otherwise ``digest`` identifies the set, ``shared`` holds the hashes of the
    shingles that also occur in another document, rarest first, and ``family`` is the minimum of
    those hashes (a MinHash), which similar documents are likely to share.
    """
    blocks = BlockStore(docs.select(*documents.document_key_columns(), "text"), staging)
    frequencies = blocks.count(
        "shingles", lambda block: _extract_shingles(block, width)[0]
    )
    return staging.supersede(
        blocks.map(
            partial(_prune_shingle_sets, width, threshold), _SETS_SCHEMA, frequencies
        )
    )


def _extract_shingles(block: Block, width: int) -> tuple[Grams, np.ndarray]:
    """Return each document's distinct shingles and the per-document offsets into them."""
    words = split_words(pc.ascii_lower(block.docs["text"]))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ragged.concat_ranges(words.bounds[:-1], counts)
    doc_indices = words.owners[starts]
    ngrams = Grams.of(
        words.hashes, starts, np.minimum(starts + width, words.bounds[doc_indices + 1])
    )
    distinct_indices = hashing.first_occurrence_indices(ngrams.keys, doc_indices)
    bounds = np.searchsorted(distinct_indices, ragged.bounds_from_lengths(counts))
    return Grams(ngrams.keys[distinct_indices], ngrams.routes[distinct_indices]), bounds


def _prune_shingle_sets(width: int, threshold: Fraction, block: Block) -> Columns:
    shingles, bounds = _extract_shingles(block, width)
    frequencies = block.totals("shingles", shingles)
    sizes = np.diff(bounds)
    doc_indices = ragged.owners(bounds)
    n_shared = ragged.row_sums(frequencies > 1, bounds)
    is_candidate = (sizes > 0) & (
        threshold.denominator * n_shared >= threshold.numerator * sizes
    )

    shared_indices = np.flatnonzero(is_candidate[doc_indices] & (frequencies > 1))
    tokens = shingles.keys[shared_indices]
    tokens = tokens[
        np.lexsort((tokens, frequencies[shared_indices], doc_indices[shared_indices]))
    ].view(np.int64)
    token_bounds = ragged.bounds_from_lengths(n_shared * is_candidate)
    min_hashes = np.zeros(len(sizes), np.int64)
    min_hashes[is_candidate] = np.minimum.reduceat(
        tokens, token_bounds[:-1][is_candidate]
    )
    hash_sums = [
        ragged.row_sums(hashes, bounds) for hashes in (shingles.keys, shingles.routes)
    ]
    digests = ragged.pack(
        np.column_stack(hash_sums).ravel(), 2 * np.arange(len(bounds))
    )
    return {
        "doc_id": block.docs["doc_id"],
        "text_hash": block.docs["text_hash"],
        "size": sizes,
        "digest": pc.if_else(is_candidate, digests, None),
        "family": min_hashes,
        "shared": ragged.pack(tokens, token_bounds),
    }
