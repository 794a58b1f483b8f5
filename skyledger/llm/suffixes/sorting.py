"""Suffix array construction for a batch of strings by two-stage sorting (Itoh and Tanaka, 1999).

A suffix is *S-type* if it sorts before its successor (the suffix starting one byte later), and
*L-type* otherwise. Only S-type suffixes are sorted directly. Within a *bucket* of suffixes with the
same first byte, the L-type suffixes come first and in the order of their successors, so a single
ascending scan of the buckets induces their order.

A suffix never extends past the end of its own string. Comparisons stop once they cover ``depth``
bytes, which is enough to group equal substrings of that length and keeps the cost linear on
periodic text.
"""

import numpy as np

from skyledger.llm.core import hashing, ragged

# A sort key packs a suffix's next seven bytes and a final length byte, which is 8 if more remain.
_KEY_BYTES, _GOES_ON = 7, 8
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * size) for size in range(8)], np.uint64
)
# Compare adjacent suffixes in chunks small enough for the working arrays to stay in the CPU cache.
_SUFFIXES_PER_CHUNK = 15_000


class SuffixArray:
    """A suffix array over the strings in ``data`` delimited by ``bounds``.

    ``order`` holds the suffix start offsets, sorted ascending by their first ``depth`` bytes.
    ``common_prefixes`` is the LCP array: the length of each suffix's longest common prefix with the
    previous suffix in ``order``, capped at ``depth``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, depth: int):
        self._data, self._depth = data, depth
        lengths = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        self._lengths = np.minimum(lengths, _GOES_ON).astype(np.uint8)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._keys = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
            np.uint64
        )
        self._keys &= _KEY_MASKS.take(lengths, mode="clip")
        self._keys |= self._lengths

        # All suffixes in a run of equal bytes share the type of the last, which is easy to classify.
        run_ends = np.flatnonzero((data != padded[1:-7]) | (self._lengths == 1))
        is_s_type_run = (data[run_ends] < padded[run_ends + 1]) & (
            self._lengths[run_ends] > 1
        )
        self._run_lengths = np.zeros(len(data), np.int32)
        self._run_lengths[run_ends] = np.diff(run_ends, prepend=-1)
        s_suffixes = np.flatnonzero(
            np.repeat(is_s_type_run, self._run_lengths[run_ends])
        )

        self.n_sorted_directly = len(s_suffixes)
        self.order = self._induce(self._sort_directly(s_suffixes))
        self.common_prefixes = self._compare_neighbours()

    def least_among_equals(self, values: np.ndarray) -> np.ndarray:
        """Return each position's minimum of ``values`` over suffixes equal in ``depth`` bytes."""
        group_starts = np.flatnonzero(self.common_prefixes < self._depth)
        group_minima = np.minimum.reduceat(values[self.order], group_starts)
        return hashing.scatter_run_values(
            group_minima, np.append(group_starts, len(values)), self.order
        )

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by successive keys, continuing only with the suffixes that are still tied."""
        tied_indices = np.arange(len(suffixes))
        group_ids = np.zeros(len(suffixes), np.int64)
        for offset in range(0, self._depth, _KEY_BYTES):
            keys = self._keys[offset:].take(suffixes.take(tied_indices))
            # Duplicates of a long passage usually stay tied, so their groups can skip the sort.
            to_sort = (
                _splittable_tie_indices(keys, group_ids) if offset else slice(None)
            )
            order = (
                _argsort_within_ties(group_ids[to_sort], keys[to_sort])
                if offset
                else np.argsort(keys)
            )
            positions = tied_indices[to_sort]
            suffixes[positions], keys[to_sort] = (
                suffixes[positions[order]],
                keys[to_sort][order],
            )

            tied_with_prev = np.zeros(len(keys) + 1, bool)
            tied_with_prev[1:-1] = _is_unresolved_tie(keys[:-1], keys[1:]) & (
                group_ids[:-1] == group_ids[1:]
            )
            unresolved = np.flatnonzero(tied_with_prev[:-1] | tied_with_prev[1:])
            tied_indices = tied_indices.take(unresolved)
            group_ids = np.cumsum(~tied_with_prev.take(unresolved))
        return suffixes

    def _induce(self, s_suffixes: np.ndarray) -> np.ndarray:
        """Scan the buckets in ascending order, enqueuing each suffix's predecessor if L-type."""
        data = self._data
        order = np.empty(len(self._data), np.int64)
        bucket_bounds = ragged.bounds_from_lengths(np.bincount(data, minlength=256))
        s_bucket_bounds = ragged.bounds_from_lengths(
            np.bincount(data[s_suffixes], minlength=256)
        )
        heads = bucket_bounds[:-1].copy()
        # A string's first suffix has no predecessor. It gets 0, which never compares greater.
        prev_byte = np.roll(np.where(self._lengths > 1, data, 0), 1)

        def enqueue(suffixes: np.ndarray) -> None:
            first_bytes = data[suffixes]
            counts = np.bincount(first_bytes, minlength=256)
            order[ragged.concat_ranges(heads, counts)] = suffixes[
                np.argsort(first_bytes, kind="stable")
            ]
            heads[:] += counts

        enqueue(np.flatnonzero(self._lengths == 1))
        for byte in np.flatnonzero(np.diff(bucket_bounds)):
            run_suffixes = self._rest_of_runs(order[bucket_bounds[byte] : heads[byte]])
            bucket_s_suffixes = s_suffixes[
                s_bucket_bounds[byte] : s_bucket_bounds[byte + 1]
            ]
            order[heads[byte] : bucket_bounds[byte + 1]] = np.concatenate(
                [run_suffixes, bucket_s_suffixes]
            )
            bucket = order[bucket_bounds[byte] : bucket_bounds[byte + 1]]
            enqueue(bucket[prev_byte[bucket] > byte] - 1)
        return order

    def _rest_of_runs(self, run_ends: np.ndarray) -> np.ndarray:
        """Return the suffixes a bucket induces into itself, ordered by distance from the run end."""
        counts = self._run_lengths[run_ends] - 1
        run_ends = run_ends[counts > 0]
        counts = counts[counts > 0]
        distances = ragged.concat_ranges(np.ones_like(run_ends), counts)
        return (np.repeat(run_ends, counts) - distances)[
            np.argsort(distances, kind="stable")
        ]

    def _compare_neighbours(self) -> np.ndarray:
        lcp = np.zeros(len(self.order), np.int64)
        for start in range(1, len(lcp), _SUFFIXES_PER_CHUNK):
            chunk = self.order[start - 1 : start + _SUFFIXES_PER_CHUNK]
            lcp[start : start + _SUFFIXES_PER_CHUNK] = self._common_to_neighbours(chunk)
        return lcp

    def _common_to_neighbours(self, suffixes: np.ndarray) -> np.ndarray:
        """Compute adjacent LCPs by skipping equal keys, then matching bytes in the next key."""
        previous = suffixes[:-1]
        current = suffixes[1:]
        keys = self._keys.take(suffixes)
        n_skipped = np.zeros(len(current), np.int64)
        tied_indices = np.flatnonzero(_is_unresolved_tie(keys[:-1], keys[1:]))
        for offset in range(_KEY_BYTES, self._depth, _KEY_BYTES):
            n_skipped[tied_indices], keys = offset, self._keys[offset:]
            tied_indices = tied_indices[
                _is_unresolved_tie(
                    keys.take(previous[tied_indices]), keys.take(current[tied_indices])
                )
            ]
        n_matched = _common_prefix_length(
            self._keys.take(previous + n_skipped), self._keys.take(current + n_skipped)
        )
        return np.minimum(n_skipped + n_matched, self._depth)


def _is_unresolved_tie(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    return (keys == other_keys) & (keys.astype(np.uint8) == _GOES_ON)


def _common_prefix_length(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the number of leading text bytes that each pair of keys has in common."""
    diff_bits = (keys ^ other_keys).byteswap()
    n_equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
    return np.minimum(n_equal_bytes, np.minimum(keys.astype(np.uint8), _KEY_BYTES))


def _splittable_tie_indices(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the indices of all members of tie groups that have more than one distinct key."""
    is_splittable = np.zeros(len(group_ids) + 1, bool)
    is_splittable[
        group_ids[1:][(group_ids[:-1] == group_ids[1:]) & (keys[:-1] != keys[1:])]
    ] = True
    return np.flatnonzero(is_splittable.take(group_ids))


def _argsort_within_ties(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Emulate ``lexsort`` with two vectorised sorts: by key, then by packed (group id, key rank)."""
    key_order = np.argsort(keys)
    rank_bits = len(keys).bit_length()
    packed = group_ids.take(key_order) << rank_bits | np.arange(len(keys))
    packed.sort()
    return key_order.take(packed & (1 << rank_bits) - 1)
