"""A minimal acyclic finite-state transducer from pieces to token ids, stored as one flat array.

Pieces share states for common prefixes and suffixes. Ids are emitted on the earliest arc that
determines them, which is what allows suffixes to be shared (Mihov and Maurel, "Direct Construction
of Minimal Acyclic Subsequential Transducers", 2001). The array is memory-mapped without
deserialization, so all workers on a machine share the same pages.
"""

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from skyledger.llm.core import ragged

CELL_DTYPE = np.dtype("<i8")

# An arc label is a byte or the end-of-piece marker. State 0 is the accepting state and has no arcs.
_END, _LABELS = 256, 257


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> np.ndarray:
    """Compile an exact mapping of pieces to token ids into the array backing a :class:`Lexicon`."""
    states: dict[tuple, int] = {(): 0}

    def build_state(pieces: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(pieces, lambda piece: piece[depth : depth + 1]):
            group = list(group)
            common_ids = commonprefix([entries[piece] for piece in group])
            target = build_state(group, depth + 1, len(common_ids)) if byte else 0
            arcs.append((byte[0] if byte else _END, target, common_ids[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(sorted(entries), 0, 0)
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    bounds = ragged.bounds_from_lengths([len(output) for output in outputs])
    return np.fromiter(
        chain([root, len(keys)], keys, targets, bounds, *outputs), CELL_DTYPE
    )


class Lexicon:
    """A view over a compiled lexicon: sorted arc keys, target states and each arc's output ids."""

    def __init__(self, cells: np.ndarray):
        self._root, n_arcs = cells[:2]
        sections = np.split(cells[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._bounds, self._ids = sections

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        """Memory-map a compiled lexicon file."""
        return cls(np.asarray(np.memmap(path, CELL_DTYPE, "r")))

    @property
    def n_states(self) -> int:
        """The number of states in the transducer."""
        return int(self._root) + 1

    def look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's ids, or an empty list if unknown. The traversal is vectorized."""
        data, bounds = ragged.unpack(pieces)
        labels = np.insert(data.astype(np.int64), bounds[1:], _END)
        bounds = bounds + np.arange(len(bounds))
        arc_path = np.full(len(labels), -1)
        positions = bounds[:-1] if len(self._keys) else bounds[:0]
        states = np.full(len(positions), self._root)
        while len(positions):
            keys = states * _LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            found = self._keys[arcs] == keys
            arc_path[positions[found]] = arcs[found]
            active = found & (labels[positions] != _END)
            positions = positions[active] + 1
            states = self._targets[arcs[active]]

        path_lengths = np.diff(bounds) * (arc_path[bounds[1:] - 1] >= 0)
        arcs = arc_path[ragged.concat_ranges(bounds[:-1], path_lengths)]
        lengths = self._bounds[arcs + 1] - self._bounds[arcs]
        ids = self._ids[ragged.concat_ranges(self._bounds[arcs], lengths)].astype(
            np.int32
        )
        return ragged.to_list_array(
            ids,
            ragged.bounds_from_lengths(lengths)[
                ragged.bounds_from_lengths(path_lengths)
            ],
        )
