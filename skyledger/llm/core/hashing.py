"""Vectorized 64-bit hashing of byte spans and word sequences."""

import numpy as np

from skyledger.llm.core import ragged

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Two unrelated odd multipliers, giving two independent hashes of the same sequence.
KEY_BASE = 0x9E3779B97F4A7C15
ROUTE_BASE = 0xD1342543DE82EF95


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def salted(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Rehash each hash with a small integer salt."""
    return mix(hashes + np.asarray(salts).astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return mix(
            uint64_view[offsets] & _BYTE_MASKS[np.minimum(span_ends - offsets, 8)]
        )

    hashes = hash_chunks(starts, ends)
    lengths = ends - starts
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_indices = ragged.concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_hashes = salted(
        hash_chunks(starts[span_indices] + 8 * chunk_indices, ends[span_indices]),
        chunk_indices,
    )
    hashes[long_spans] += ragged.row_sums(
        tail_hashes, ragged.bounds_from_lengths(n_tail_chunks)
    )
    return salted(hashes, lengths)


def hash_sequences(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = KEY_BASE
) -> np.ndarray:
    """Compute a polynomial hash of each span of hashed ``symbols``, in constant time per span."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(base, len(symbols)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 1 << 64), len(symbols))[starts]
    return salted(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers, ends - starts
    )


def ascending(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` at half the cost by packing indices into the hashes' low bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    nearly_sorted = hashes[order]
    return (
        order
        if (nearly_sorted[:-1] <= nearly_sorted[1:]).all()
        else order[nearly_sorted.argsort(kind="stable")]
    )


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def scatter_run_values(
    values: np.ndarray, bounds: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Repeat each run's value for all its elements and restore the original, unsorted order."""
    scattered = np.empty(len(order), values.dtype)
    scattered[order] = np.repeat(values, np.diff(bounds))
    return scattered


def count_occurrences(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return each hash's count within its group. ``group_ids`` must be sorted ascending."""
    order = ascending(hashes)
    bounds = find_run_bounds(hashes[order], group_ids[order])
    return scatter_run_values(np.diff(bounds), bounds, order)


def first_occurrence_indices(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the sorted indices of each hash's first occurrence within its group.

    ``group_ids`` must be sorted ascending.
    """
    order = ascending(hashes)
    is_first = np.zeros(len(hashes), bool)
    is_first[order[find_run_bounds(hashes[order], group_ids[order])[:-1]]] = True
    return np.flatnonzero(is_first)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
