"""Score texts with a word n-gram model trained on the corpus and smoothed by deleted interpolation.

A token's probability is a weighted mean of the maximum-likelihood estimates of every order and the
uniform distribution (Jelinek and Mercer, 1980). The weights depend on the token's *bucket*: the
longest context seen in training, and the bit length of that context's count. They are fitted by
expectation-maximisation on leave-one-out counts: each training document in turn is removed from the
counts and predicted from all the others.

No n-grams are pruned. The counts stay distributed, and only a fixed-resolution histogram is
collected to the driver.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.core import hashing, ragged
from skyledger.llm.core.batches import Columns
from skyledger.llm.core.blocks import Block, BlockStore, Grams
from skyledger.llm.core.staging import Staging
from skyledger.llm.core.words import split_words

NGRAM_ORDER = 3
BASE_PSEUDO_COUNT = 0.1

_MAX_NGRAM_ORDER = 4
_START, _END = hashing.mix(np.array([1, 2], np.uint64) << np.uint64(62))
_NUM_MAGNITUDES = 64
# The histogram quantises each estimate's ratio to the largest estimate in log2 steps of 0.5.
_NUM_LEVELS = 32
_EM_TOLERANCE = 1e-5
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    "base_score double, score double, deleted_score double, perplexity double"
)


@dataclass(frozen=True)
class ScoringResult:
    """The per-document ``scores`` and the fitted interpolation ``weights``.

    ``weights[depth, magnitude, n]`` is the weight of order n (0 is the uniform distribution) when
    ``depth`` is the highest order with a seen context and ``magnitude`` is the bit length of that
    context's count.
    """

    scores: DataFrame
    weights: np.ndarray


def score_documents(
    docs: DataFrame, held_out: Column, order: int = NGRAM_ORDER
) -> ScoringResult:
    """Train a model on the documents that are not ``held_out``, then score all documents.

    Tokens are the ASCII-lowercased words followed by one end token. The scores have one row per
    input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the model's log10 probability as ``score``, and a baseline ``base_score`` from
    a unigram model with additive smoothing. The model memorises its training texts, especially
    low-quality ones, so filter on ``deleted_score`` or its ``perplexity``. Both exclude a
    document's own n-grams from the counts and are comparable across folds.

    A null or blank text consists of the end token alone, and long texts are not truncated.
    Duplicate rows are each counted and get the same score. A null ``held_out`` is treated as true,
    and null ids are passed through. With no training documents, every token is out of vocabulary
    and scores are 0. Empty input gives empty output, and other columns are ignored.
    """
    if not 1 <= order <= _MAX_NGRAM_ORDER:
        raise ValueError(f"The order must lie between 1 and {_MAX_NGRAM_ORDER}.")
    staging = Staging("language-model")
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    blocks = BlockStore(
        docs.select(F.col("doc_id").cast("long"), "text", is_held_out), staging
    )
    counts = [
        blocks.count(str(n), partial(_extract_block_ngrams, n))
        for n in range(order, 0, -1)
    ]
    n_tokens, vocab_size = (
        counts[-1].agg(F.sum("n_counted"), F.sum("n_distinct")).first()
    )
    model = _NgramModel(order, n_tokens or 0, vocab_size or 0)
    ngram_counts = reduce(DataFrame.union, counts)

    block_histograms = blocks.map(
        model.deleted_histogram, "cell long, tokens long", ngram_counts
    )
    histogram = staging.write(
        block_histograms.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    )
    weights = model.fit_weights(
        *map(np.asarray, histogram.toArrow().sort_by("cell").columns)
    )
    scores = blocks.map(partial(model.score, weights), _SCORES_SCHEMA, ngram_counts)
    return ScoringResult(
        staging.supersede(scores),
        weights.reshape(order + 1, _NUM_MAGNITUDES, order + 1),
    )


class _BlockTokens:
    """A block's tokens, with each document left-padded by start tokens used only as context."""

    def __init__(self, block: Block):
        words = split_words(pc.ascii_lower(block.docs["text"]))
        self.bounds = ragged.bounds_from_lengths(words.counts + 1)
        self.owners = ragged.owners(self.bounds)
        self.training = ~block.docs["held_out"].to_numpy(zero_copy_only=False)[
            self.owners
        ]
        self._places = (
            np.arange(len(self.owners)) + (self.owners + 1) * _MAX_NGRAM_ORDER
        )
        self._symbols = np.full(self._places[-1] + 1, _START)
        self._symbols[self._places] = np.insert(words.hashes, words.bounds[1:], _END)

    def grams(self, n: int) -> Grams:
        """Return the n-gram that ends at each token."""
        return Grams.of(
            self._symbols, self._places + 1 - n, self._places + 1, self.training
        )

    def contexts(self, counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
        """Return the count of each n-gram's context, the (n-1)-gram ending at the previous token."""
        context_counts = np.empty_like(counts)
        context_counts[0] = total
        context_counts[1:, 1:] = counts[:-1, :-1]
        # Each document has one start and one end, so start contexts reuse the end token's count.
        context_counts[1:, self.bounds[:-1]] = counts[0, self.bounds[1:] - 1]
        return context_counts


def _extract_block_ngrams(n: int, block: Block) -> Grams:
    return _BlockTokens(block).grams(n)


@dataclass(frozen=True)
class _NgramModel:
    order: int
    train_tokens: int
    vocabulary: int

    def deleted_histogram(self, block: Block) -> Columns:
        """Count training tokens by bucket and by their quantised leave-one-out estimates."""
        tokens = _BlockTokens(block)
        _, counts, context_counts = self._counts(block, tokens)
        is_training = tokens.training
        buckets, estimates = self._estimate(
            counts[:, is_training], context_counts[:, is_training]
        )
        ratios = np.maximum(
            estimates / estimates.max(axis=0), 2 ** (-(_NUM_LEVELS - 1) / 2)
        )
        levels = np.rint(-2 * np.log2(ratios)).astype(np.int64)
        cells = np.ravel_multi_index((buckets, *levels), self._histogram_shape)
        return dict(zip(("cell", "tokens"), np.unique(cells, return_counts=True)))

    def fit_weights(self, cells: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Fit the mixture weights of each bucket. Orders with an unseen context get zero weight."""
        buckets, *levels = np.unravel_index(cells, self._histogram_shape)
        levels = np.column_stack(levels)
        estimates = np.where(levels < _NUM_LEVELS - 1, 2 ** (-levels / 2), 0)
        weights = np.zeros((self._histogram_shape[0], self.order + 1))
        for bucket, bucket_weights in enumerate(weights):
            n_components = bucket // _NUM_MAGNITUDES + 1
            in_bucket = buckets == bucket
            bucket_weights[:n_components] = fit_mixture_weights(
                estimates[in_bucket, :n_components], token_counts[in_bucket]
            )
        return weights

    def score(self, weights: np.ndarray, block: Block) -> Columns:
        tokens = _BlockTokens(block)

        def compute_log_probs(
            counts: np.ndarray, context_counts: np.ndarray
        ) -> np.ndarray:
            buckets, estimates = self._estimate(counts, context_counts)
            token_probs = np.einsum("tn,nt->t", weights[buckets], estimates)
            return ragged.row_sums(np.log10(token_probs), tokens.bounds)

        counts, *leave_one_out = self._counts(block, tokens)
        score = compute_log_probs(counts, tokens.contexts(counts, self.train_tokens))
        deleted_score = compute_log_probs(*leave_one_out)
        smoothed_total = self.train_tokens + BASE_PSEUDO_COUNT * (self.vocabulary + 1)
        base_log_probs = np.log10((counts[0] + BASE_PSEUDO_COUNT) / smoothed_total)
        return {
            "doc_id": block.docs["doc_id"],
            "held_out": block.docs["held_out"],
            "n_tokens": np.diff(tokens.bounds),
            "n_known": ragged.row_sums(counts[0] > 0, tokens.bounds),
            "train_tokens": np.full(len(score), self.train_tokens),
            "base_score": ragged.row_sums(base_log_probs, tokens.bounds),
            "score": score,
            "deleted_score": deleted_score,
            "perplexity": 10 ** (-deleted_score / np.diff(tokens.bounds)),
        }

    def _counts(
        self, block: Block, tokens: _BlockTokens
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the full n-gram counts, then the leave-one-out n-gram and context counts."""
        counts, deleted_counts = np.empty((2, self.order, len(tokens.owners)), np.int64)
        for row in range(self.order):
            ngrams = tokens.grams(row + 1)
            counts[row] = block.totals(str(row + 1), ngrams)
            deleted_counts[row] = (
                counts[row] - ngrams.own_counts(tokens.owners) * tokens.training
            )
        doc_train_tokens = np.diff(tokens.bounds)[tokens.owners] * tokens.training
        return (
            counts,
            deleted_counts,
            tokens.contexts(deleted_counts, self.train_tokens - doc_train_tokens),
        )

    @property
    def _histogram_shape(self) -> tuple[int, ...]:
        return ((self.order + 1) * _NUM_MAGNITUDES, *[_NUM_LEVELS] * (self.order + 1))

    def _estimate(
        self, counts: np.ndarray, context_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its probability under each order, starting at order 0."""
        uniform = np.full(counts.shape[1], 1 / (self.vocabulary + 1))
        depth = np.count_nonzero(context_counts, axis=0)
        magnitude = np.frexp(context_counts[depth - 1, np.arange(len(depth))])[1] * (
            depth > 1
        )
        estimates = np.vstack([uniform, counts / np.maximum(context_counts, 1)])
        return depth * _NUM_MAGNITUDES + magnitude, estimates


def fit_mixture_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by expectation-maximisation.

    Row i represents ``token_counts[i]`` tokens. Each component gets a pseudo-count of one, so no
    weight falls to zero and an empty bucket gets uniform weights.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + 1
        )
        previous = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous).max() < _EM_TOLERANCE:
            return weights
