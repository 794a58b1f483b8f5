"""Apply BPE merges to a single piece using a heap and a linked list, in O(n log n) for n bytes."""

from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np

from skyledger.llm.bpe.vocabulary import Vocabulary

HeapEntry = tuple[tuple[int, int], int]

_TOMBSTONE = -1
# Lists are faster, but use 170 times the piece's size in memory, versus 20 times for typed arrays.
_MAX_LIST_PIECE_BYTES = 4096
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 120


def count_tokens(piece: bytes, vocabulary: Vocabulary) -> int:
    """Return the piece's token count: its byte length minus the number of merges."""
    return (
        1 if piece in vocabulary.specials else len(piece) - _merge(piece, vocabulary)[1]
    )


def encode_piece(piece: bytes, vocabulary: Vocabulary) -> tuple[int, ...]:
    """Return the token ids for a piece."""
    if piece in vocabulary.specials:
        return (vocabulary.specials[piece],)
    return tuple(
        [symbol for symbol in _merge(piece, vocabulary)[0] if symbol != _TOMBSTONE]
    )


class PieceCache(dict):
    """A per-task cache keyed by piece, filled on demand and cleared when over its size limit."""

    def __init__(self, compute: Callable[[bytes], object]):
        self._compute, self._bytes = compute, 0

    def __missing__(self, piece: bytes):
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _CACHE_ENTRY_BYTES + 4 * len(piece)
        result = self[piece] = self._compute(piece)
        return result


class _PackedHeap:
    """A heap of merge rules with positions in typed arrays: 4 bytes per entry instead of 100."""

    def __init__(self, entries: Iterable[HeapEntry]):
        self._rules = []
        self._places = {}
        self._unsorted = set()
        for entry in entries:
            self.push(entry)

    def __bool__(self) -> bool:
        return bool(self._rules)

    def push(self, entry: HeapEntry) -> None:
        rule, position = entry
        if rule not in self._places:
            self._places[rule] = array("i")
            heappush(self._rules, rule)
        self._places[rule].append(position)
        self._unsorted.add(rule)

    def pop(self) -> HeapEntry:
        rule = self._rules[0]
        positions = self._places[rule]
        if rule in self._unsorted:
            self._unsorted.remove(rule)
            np.frombuffer(positions, np.intc)[::-1].sort()
        if len(positions) == 1:
            del self._places[heappop(self._rules)]
        return rule, positions.pop()


def _merge(piece: bytes, vocabulary: Vocabulary) -> tuple[Sequence[int], int]:
    """Repeatedly merge the lowest-ranked pair, leftmost first, until no merge rule applies.

    Returns the symbols, with one tombstone per merge and one at each end, and the merge count.
    """
    get_rule = vocabulary.merges.get
    is_long = len(piece) > _MAX_LIST_PIECE_BYTES
    make_sequence = partial(array, "i") if is_long else list
    symbols = make_sequence(
        chain([_TOMBSTONE], map(vocabulary.byte_ids.__getitem__, piece), [_TOMBSTONE])
    )
    prev_links = make_sequence(range(-1, len(symbols)))
    next_links = make_sequence(range(1, len(symbols) + 1))
    entries = (
        (rule, left)
        for left, rule in enumerate(map(get_rule, pairwise(symbols)))
        if rule
    )
    if is_long:
        heap = _PackedHeap(entries)
        push = _PackedHeap.push
        pop = _PackedHeap.pop
    else:
        heap = sorted(entries)
        push = heappush
        pop = heappop
    n_merges = 0
    while heap:
        rule, left = pop(heap)
        right = next_links[left]
        # An entry is stale if either of its symbols has been merged since it was pushed.
        if get_rule((symbols[left], symbols[right])) is not rule:
            continue
        merged_id = rule[1]
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        symbols[left], symbols[right] = merged_id, _TOMBSTONE
        next_links[left], prev_links[next_pos] = next_pos, left
        n_merges += 1
        if rule := get_rule((symbols[prev_pos], merged_id)):
            push(heap, (rule, prev_pos))
        if rule := get_rule((merged_id, symbols[next_pos])):
            push(heap, (rule, left))
    return symbols, n_merges
