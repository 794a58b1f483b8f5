"""Weak supervision: derive token-level training labels from text-level labels.

A *cue* is a word or stem that is strongly overrepresented in toxic texts and rare in clean ones.
Cues are selected greedily, highest support first, and a text's weight decays with each selected cue
it contains. This discounts words that merely co-occur with a real cue.
"""

import numpy as np

from skyledger.llm.core import hashing
from skyledger.llm.core.words import Words
from skyledger.llm.toxicity.tokens import spellings

_MIN_TEXTS = 2
# Minimum ratio of a cue's per-word frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 12
# Minimum log-likelihood ratio against the null hypothesis of equal frequency in both classes.
_MIN_EVIDENCE = 6.0
_MIN_SUPPORT = 1.0
_DECAY_FACTOR = 0.5


def label_tokens(tokens: Words, is_toxic_text: np.ndarray) -> np.ndarray:
    """Return a mask of toxic tokens: those that match a cue and occur in a toxic text."""
    hashes = spellings(tokens)
    in_toxic_text = is_toxic_text[tokens.owners]
    if in_toxic_text.all() or not in_toxic_text.any():
        return np.zeros(len(tokens), bool)
    # Deduplicate so that each word counts once per text.
    first_indices = hashing.first_occurrence_indices(tokens.hashes, tokens.owners)
    text_ids = tokens.owners[first_indices]
    candidates = [
        _find_candidate_cues(row, text_ids, is_toxic_text[text_ids])
        for row in hashes[:, first_indices]
    ]
    cues = _select_cues(*map(np.concatenate, zip(*candidates)))
    return in_toxic_text & np.isin(hashes, cues).any(axis=0)


def _find_candidate_cues(
    hashes: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text ID and log-likelihood ratio for each (candidate cue, toxic text) pair."""
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    n_toxic = np.bincount(inverse, is_toxic)
    toxic_rate = is_toxic.mean()
    n_clean = counts - n_toxic
    llr = n_toxic * np.log(np.maximum(n_toxic, 1) / (toxic_rate * counts))
    llr += n_clean * np.log(np.maximum(n_clean, 1) / ((1 - toxic_rate) * counts))
    is_significant = (llr >= _MIN_EVIDENCE) & (
        n_toxic / toxic_rate >= _MIN_LIFT * n_clean / (1 - toxic_rate)
    )
    is_candidate = is_significant[inverse] & is_toxic
    inverse, text_ids = np.unique(
        [inverse[is_candidate], text_ids[is_candidate]], axis=1
    )
    is_frequent = np.bincount(inverse)[inverse] >= _MIN_TEXTS
    return (
        unique_hashes[inverse[is_frequent]],
        text_ids[is_frequent],
        llr[inverse[is_frequent]],
    )


def _select_cues(
    hashes: np.ndarray, text_ids: np.ndarray, llr: np.ndarray
) -> np.ndarray:
    unique_hashes, inverse, text_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_selected = np.zeros(len(unique_hashes), bool)
    text_weights = np.ones(text_ids.max(initial=0) + 1)
    while True:
        support = (
            np.bincount(inverse, text_weights[text_ids] * llr)
            / text_counts
            * ~is_selected
        )
        if support.max(initial=0) < _MIN_SUPPORT:
            return unique_hashes[is_selected]
        is_selected[support.argmax()] = True
        text_weights[text_ids[inverse == support.argmax()]] *= _DECAY_FACTOR
