"""Split texts into overlapping fragments so that equal windows share the same *anchor*.

A *window* is a substring of the target length. Its anchor is its minimizer: the minimum hash of its
substrings of half that length. Equal windows therefore have equal anchors wherever they occur.
Adjacent windows usually share an anchor too, and each such run forms one fragment. Anchors only
determine where bytes are compared, so a hash collision costs an extra comparison but never produces
a wrong result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.core import hashing, ragged

# Hash windows in chunks small enough for the working arrays to stay in the CPU cache.
_STRETCH_BYTES = 15_000


@dataclass(frozen=True)
class Fragments:
    """Fragment i is ``lengths[i]`` bytes of text ``owners[i]``, starting at ``data[starts[i]]``."""

    data: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_into_fragments(texts: pa.Array, window: int) -> Fragments:
    """Split the texts into fragments that together contain each window exactly once."""
    data, bounds = ragged.unpack(texts)
    minimizers = _minimizer_hashes(data, window)
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[bounds] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = ragged.owners(np.searchsorted(boundaries, bounds))
    in_bounds = boundaries[:-1] < start_limits[text_indices]
    starts = boundaries[:-1][in_bounds]
    lengths = np.diff(boundaries)[in_bounds] + window - 1
    return Fragments(
        data, text_indices[in_bounds], starts, lengths, hashing.mix(minimizers[starts])
    )


def copy_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy possibly overlapping byte spans into a binary array with one value per span."""
    views = pa.LargeListViewArray.from_arrays(starts, lengths, data)
    return ragged.pack(views.flatten().to_numpy(), ragged.bounds_from_lengths(lengths))


def _minimizer_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """For the window at each position, return the minimum hash of its half-length substrings."""
    substring_length = (window + 1) // 2
    minimizers = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _STRETCH_BYTES):
        hashes = _substring_hashes(
            data[start : start + _STRETCH_BYTES + window], substring_length, window
        )
        chunk = minimizers[start : start + _STRETCH_BYTES]
        chunk[:] = _sliding_minimum(hashes, window - substring_length + 1)[: len(chunk)]
    return minimizers


def _substring_hashes(data: np.ndarray, length: int, padding: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, including ``padding`` positions past the end."""
    padded = np.concatenate([data, np.zeros(padding + length + 8, np.uint8)])
    n_hashed = min(length, 8)
    hashes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)) << np.uint64(
        64 - 8 * n_hashed
    )
    while n_hashed < length:
        step = min(n_hashed, length - n_hashed)
        combined = hashes[:-step] * np.uint64(hashing.KEY_BASE)
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, n_hashed = combined, n_hashed + step
    return hashes * np.uint64(hashing.ROUTE_BASE)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
