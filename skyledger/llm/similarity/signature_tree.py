"""Exact Jaccard self-join of a bounded number of sets, using dual traversal of a signature tree.

Each leaf holds a bitmap of one set's tokens. Each internal node holds the OR of its children's
bitmaps and the range of their set sizes. The number of bits two nodes share is an upper bound on
the overlap between any two sets under them, so a node pair is pruned when that bound is too low for
their sizes. Every token found in two or more sets has its own bit, so the bound is exact at the
leaves.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from skyledger.llm.core import ragged

_PAIRS_PER_STEP = 128
_MIXED_LABEL = -1


class SignatureTree:
    """A complete binary tree over the sets in input order; node i has children 2i and 2i + 1.

    ``tokens`` and ``bounds`` hold the sets as a ragged array, which may omit tokens unique to one
    set; ``sizes`` gives the full set sizes. Sets with the same value in ``sides`` are not compared,
    which turns the self-join into a join between two trees.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        sides: np.ndarray | None = None,
    ):
        self._sets = len(sizes)
        self._leaves = 1 << (len(sizes) - 1).bit_length()
        bitmaps = _bitmaps(tokens, bounds)
        self._bitmaps = self._fold(bitmaps, np.bitwise_or)
        self._most_bits = self._fold(_count_bits(bitmaps), np.maximum)
        self._smallest = self._fold(sizes, np.minimum)
        self._largest = self._fold(sizes, np.maximum)
        self._side = self._fold(
            np.arange(len(sizes)) if sides is None else sides, _common_label
        )
        self.pairs_examined = 0

    def components(self, threshold: Fraction, labels: np.ndarray) -> np.ndarray:
        """Merge the ``labels`` of matching sets, keeping the lowest label in each component.

        The traversal is depth-first and skips nodes whose sets are already all connected, so a
        near-duplicate group takes roughly one comparison per member.
        """
        labels = labels.copy()
        node_labels = self._fold(labels, _common_label)
        for matches in self._traverse(threshold, node_labels):
            for left, right in matches.T.tolist():
                low, high = sorted((labels[left], labels[right]))
                if low != high:
                    labels[labels == high] = low
            node_labels[:] = self._fold(labels, _common_label)
        return labels

    def links(self, threshold: Fraction, labels: np.ndarray) -> np.ndarray:
        """Return the matching pairs of sets with different ``labels`` as a 3 x n array.

        Each column holds the two set indices and their intersection size.
        """
        results = [np.empty((3, 0), np.int64)]
        for matches in self._traverse(threshold, self._fold(labels, _common_label)):
            left, right = self._bitmaps[matches + self._leaves]
            results.append(np.vstack([matches, _count_bits(left & right)]))
        return np.hstack(results)

    def _traverse(
        self, threshold: Fraction, node_labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of matching set pairs, skipping node pairs whose sets all share a label.

        The caller may update ``node_labels`` in place between batches.
        """
        stack = [np.array([[1], [1]])]
        while stack:
            pairs = stack.pop()
            for group_ids in (node_labels, self._side):
                a, b = group_ids[pairs]
                pairs = pairs[:, (a != b) | (a == _MIXED_LABEL)]
            pairs = pairs[:, self._may_link(*pairs, threshold)]
            if not pairs.size:
                continue
            if pairs[0, 0] < self._leaves:
                children = (
                    2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]
                ).reshape(2, -1)
                children = children[
                    :, (children[0] <= children[1]) & self._has_sets(children[1])
                ]
                split_points = range(
                    _PAIRS_PER_STEP, children.shape[1], _PAIRS_PER_STEP
                )
                stack += np.split(children, split_points, axis=1)
            else:
                yield pairs - self._leaves

    def _has_sets(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes with a non-padding leaf. All nodes must be on one level."""
        last_leaf = self._leaves + self._sets - 1
        return nodes <= last_leaf >> (
            last_leaf.bit_length() - int(nodes[0]).bit_length()
        )

    def _may_link(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Check whether each node pair's upper bound on Jaccard similarity meets the threshold."""
        self.pairs_examined += len(a)
        numerator, denominator = threshold.as_integer_ratio()
        min_size, max_size = self._smallest, self._largest
        shared_bits = _count_bits(self._bitmaps[a] & self._bitmaps[b])
        max_overlap = np.minimum(
            shared_bits, np.minimum(self._most_bits[a], self._most_bits[b])
        )
        return (
            (
                denominator * max_overlap
                >= numerator * (min_size[a] + min_size[b] - max_overlap)
            )
            & (denominator * max_size[a] >= numerator * min_size[b])
            & (denominator * max_size[b] >= numerator * min_size[a])
        )

    def _fold(self, values: np.ndarray, combine) -> np.ndarray:
        """Aggregate ``values`` bottom-up for every node, padding the leaves with the last value."""
        levels = [values[np.minimum(np.arange(self._leaves), self._sets - 1)]]
        while len(levels[-1]) > 1:
            levels.append(combine(levels[-1][0::2], levels[-1][1::2]))
        return np.concatenate([levels[-1], *reversed(levels)])


def _bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    bits = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    bitmaps = np.zeros((len(bounds) - 1, bits.max(initial=0) // 64 + 1), np.uint64)
    flat_indices = ragged.owners(bounds)[is_shared] * bitmaps.shape[1] + bits // 64
    np.add.at(
        bitmaps.ravel(), flat_indices, np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _common_label(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(left == right, left, _MIXED_LABEL)
