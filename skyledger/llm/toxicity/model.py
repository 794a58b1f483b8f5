"""The CRF tagger, and the model that turns its marginals into document scores and toxic spans."""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.core import hashing, ragged
from skyledger.llm.core.batches import Columns
from skyledger.llm.core.words import Words
from skyledger.llm.similarity.signature_tree import SignatureTree
from skyledger.llm.toxicity import chain
from skyledger.llm.toxicity.tokens import (
    has_next_token,
    to_character_offsets,
    features,
    tokenise,
    overlaps_spans,
)
from skyledger.llm.toxicity.weak_labels import label_tokens

PASSAGE_WORDS = 200

_TAGGER_PENALTY = 0.1
_CALIBRATION_PENALTY = 0.3
_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with one weight per ``known`` feature, then the bias and transition weights."""

    known: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, tokens: Words, labels: np.ndarray) -> "Tagger":
        """Maximise the L2-regularised likelihood of the token ``labels``, annotated or weak.

        Only features that occur on toxic tokens get a weight, which keeps the model small.
        """
        token_features = features(tokens)
        known = np.unique(token_features[:, labels])
        design = _DesignMatrix(tokens, token_features, known)
        observed_counts = design.totals(labels, labels[1:] & labels[:-1])

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            marginals = design.infer(weights)
            l2_grad = _TAGGER_PENALTY * weights
            loss = (
                marginals.log_partition
                - observed_counts @ weights
                + l2_grad @ weights / 2
            )
            return (
                loss,
                design.totals(marginals.toxic, marginals.both)
                - observed_counts
                + l2_grad,
            )

        initial_weights = np.append(
            np.zeros(len(known)), [np.log((labels.sum() + 1) / (len(labels) + 2)), 0]
        )
        return cls(known, chain.minimise_lbfgs(objective, initial_weights))

    def marginals(self, tokens: Words) -> np.ndarray:
        """Return each token's probability of being toxic, conditioned on its whole text."""
        return (
            _DesignMatrix(tokens, features(tokens), self.known)
            .infer(self.weights)
            .toxic
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger plus a logistic ``calibration`` on each text's toxic mass and length."""

    tagger: Tagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        toxic: np.ndarray,
        spans: pa.ListArray,
        toxic_fraction: float,
        dedup_similarity: float,
    ) -> "ToxicityModel":
        """Fit the model to a sample. ``toxic_fraction`` refers to the corpus, not the sample.

        Token labels come from each text's ``spans``. Texts with null spans get weak labels instead.
        """
        is_annotated = np.asarray(spans.is_valid())
        train_indices = _drop_near_duplicates(tokenise(texts), toxic, dedup_similarity)
        train_indices = np.union1d(train_indices, np.flatnonzero(is_annotated))
        tokens, toxic = tokenise(texts.take(train_indices)), toxic[train_indices]
        span_labels = overlaps_spans(tokens, spans.take(train_indices))
        weak_labels = label_tokens(tokens, toxic)
        tagger = Tagger.fit(
            tokens,
            np.where(
                is_annotated[train_indices][tokens.owners], span_labels, weak_labels
            ),
        )
        doc_features = _document_features(tagger.marginals(tokens), tokens)
        class_sizes = np.where(toxic, toxic.sum(), (~toxic).sum())
        sample_weights = (
            np.where(toxic, toxic_fraction, 1 - toxic_fraction)
            * len(toxic)
            / class_sizes
        )
        # The negative intercept makes the prior favour the non-toxic class.
        prior = np.array([-1.0, 0.0, 0.0])

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = doc_features @ weights
            l2_grad = _CALIBRATION_PENALTY * (weights - prior)
            loss = sample_weights @ (np.logaddexp(0, logits) - toxic * logits)
            gradient = (sample_weights * (_sigmoid(logits) - toxic)) @ doc_features
            return loss + l2_grad @ (weights - prior) / 2, gradient + l2_grad

        return cls(tagger, chain.minimise_lbfgs(objective, prior))

    def judge(self, texts: pa.Array) -> Columns:
        """Predict each text's ``score``, ``passage_score``, ``expected_toxic_words`` and ``spans``."""
        tokens = tokenise(texts)
        marginals = self.tagger.marginals(tokens)
        span_starts, span_ends, span_bounds = ragged.runs(
            marginals > 0.5, tokens.bounds
        )
        text_indices = ragged.owners(span_bounds)
        passage_features = _worst_passage_features(marginals, tokens)
        return {
            "score": _sigmoid(_document_features(marginals, tokens) @ self.calibration),
            "passage_score": _sigmoid(passage_features @ self.calibration),
            "expected_toxic_words": ragged.row_sums(marginals, tokens.bounds),
            "spans": ragged.to_struct_list_array(
                span_bounds,
                start=to_character_offsets(
                    tokens, text_indices, tokens.starts[span_starts]
                ),
                end=to_character_offsets(
                    tokens, text_indices, tokens.ends[span_ends - 1]
                ),
            ),
        }


class _DesignMatrix:
    """A sparse indicator matrix of tokens by known features."""

    def __init__(self, tokens: Words, token_features: np.ndarray, known: np.ndarray):
        feature_indices = pc.index_in(token_features.ravel(), pa.array(known))
        self._tokens = np.flatnonzero(feature_indices.is_valid()) % max(len(tokens), 1)
        self._features = feature_indices.drop_null().to_numpy()
        self._shape = (len(tokens), len(known))
        self._adjacent = has_next_token(tokens)

    def infer(self, weights: np.ndarray) -> chain.Marginals:
        emissions = (
            np.bincount(self._tokens, weights[self._features], self._shape[0])
            + weights[-2]
        )
        return chain.forward_backward(emissions, self._adjacent * weights[-1])

    def totals(self, toxic: np.ndarray, both_toxic: np.ndarray) -> np.ndarray:
        """Return the feature count for each weight: observed for labels, expected for marginals."""
        feature_counts = np.bincount(
            self._features, toxic[self._tokens], self._shape[1]
        )
        return np.append(
            feature_counts, [toxic.sum(), both_toxic[self._adjacent].sum()]
        )


def _document_features(marginals: np.ndarray, tokens: Words) -> np.ndarray:
    """Return :func:`_calibration_features` per text. Squaring suppresses noise in long texts."""
    return _calibration_features(
        ragged.row_sums(marginals**2, tokens.bounds), tokens.counts
    )


def _worst_passage_features(marginals: np.ndarray, tokens: Words) -> np.ndarray:
    """Return calibration features for each text's most toxic window of ``PASSAGE_WORDS`` words."""
    cumulative_mass = np.append(0, np.cumsum(marginals**2))
    max_mass = np.zeros(len(tokens.counts))
    ends = np.minimum(
        np.arange(len(tokens)) + PASSAGE_WORDS, tokens.bounds[tokens.owners + 1]
    )
    np.maximum.at(max_mass, tokens.owners, cumulative_mass[ends] - cumulative_mass[:-1])
    return _calibration_features(max_mass, np.minimum(tokens.counts, PASSAGE_WORDS))


def _calibration_features(toxic_mass: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, and the log-scaled toxic mass and length."""
    return np.column_stack(
        [np.ones(len(toxic_mass)), np.log1p(toxic_mass), np.log1p(n_words / 1000)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _drop_near_duplicates(
    tokens: Words, toxic: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first text in each cluster of near-duplicates with the same label.

    Without deduplication, every word in such a cluster would look predictive of the label.
    Candidates are bucketed by MinHash and verified by exact Jaccard similarity.
    """
    starts = tokens.windows(_DEDUP_SHINGLE_WORDS)
    hashes = hashing.hash_sequences(
        tokens.hashes, starts, starts + _DEDUP_SHINGLE_WORDS
    )
    shingle_sets = [
        *map(np.unique, np.split(hashes, np.searchsorted(starts, tokens.bounds[1:-1])))
    ]
    buckets = defaultdict(list)
    representatives = np.arange(len(toxic))
    for i in np.flatnonzero(tokens.counts >= _DEDUP_SHINGLE_WORDS):
        buckets[toxic[i], shingle_sets[i][0]].append(i)
    for candidates in filter(lambda bucket: len(bucket) > 1, buckets.values()):
        sizes = np.array([len(shingle_sets[i]) for i in candidates])
        tree = SignatureTree(
            np.hstack([shingle_sets[i] for i in candidates]),
            ragged.bounds_from_lengths(sizes),
            sizes,
        )
        representatives[candidates] = tree.components(
            Fraction(threshold).limit_denominator(), representatives[candidates]
        )
    return np.unique(representatives)
