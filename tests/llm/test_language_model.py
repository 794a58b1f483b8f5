"""Tests for the interpolated n-gram model against a dict-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)

END, START = " end", " start"


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *words_of(ascii_lower(text)), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts) -> tuple[Counter, Counter]:
    """Count all n-grams up to order 3 and their contexts."""
    ngrams = [
        gram[start:]
        for text in texts
        for gram in extract_trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(gram[:-1] for gram in ngrams)


def estimate(
    gram: tuple, ngram_counts: Counter, context_counts: Counter, vocab_size: int
) -> tuple:
    """Return a token's bucket and its probability estimates from order 0 to the bucket's order."""
    suffixes = [gram[start:] for start in (2, 1, 0) if context_counts[gram[start:-1]]]
    magnitude = (
        context_counts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
    )
    probs = [ngram_counts[suffix] / context_counts[suffix[:-1]] for suffix in suffixes]
    return (len(suffixes), magnitude), [1 / (vocab_size + 1), *probs]


def generate_markov_texts() -> list[tuple]:
    """Generate texts in which each word is usually determined by the previous two."""
    rng, rows = random.Random(1), []
    for doc_id in range(100, 220):
        words = [0, rng.randrange(9)]
        for _ in range(40):
            words.append(
                sum(words[-2:]) % 9 if rng.random() < 0.8 else rng.randrange(12)
            )
        rows.append((doc_id, " ".join(f"W{word}" for word in words)))
    return rows


def held_out():
    return F.col("doc_id") % 10 == 0


def test_scores_match_reference(spark, as_if_large):
    rows = [*make_edge_case_rows(), *generate_markov_texts(), (13, "</s> <s> end")]
    docs = with_conflicting_columns(documents(spark, rows), "held_out", "score")
    result = score_documents(docs, held_out())
    ngram_counts, context_counts = count(
        row[1] for row in rows if row[0] is not None and row[0] % 10
    )
    vocab_size = sum(len(gram) == 1 for gram in ngram_counts)
    total = context_counts[()]

    def compute_expected(doc_id, text, *_) -> tuple:
        unigram_counts = [ngram_counts[gram[2:]] for gram in extract_trigrams(text)]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (vocab_size + 1)))
            for c in unigram_counts
        )
        estimates = [
            estimate(gram, ngram_counts, context_counts, vocab_size)
            for gram in extract_trigrams(text)
        ]
        score = sum(
            math.log10(result.weights[bucket][: len(p)] @ p) for bucket, p in estimates
        )
        return (
            doc_id or 0,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            total,
            base_score,
            score,
        )

    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    actual = sorted(result.scores.select(*columns).fillna(0).collect())
    np.testing.assert_allclose(
        actual, sorted(compute_expected(*row) for row in rows), rtol=1e-10
    )
    np.testing.assert_allclose(result.weights.sum(axis=2), 1)


def test_weights_are_fit_by_deleted_interpolation(spark):
    rows = generate_markov_texts()
    result = score_documents(documents(spark, rows), held_out())
    train_texts = [text for doc_id, text in rows if doc_id % 10]
    ngram_counts, context_counts = count(train_texts)
    vocab_size = sum(len(gram) == 1 for gram in ngram_counts)
    probs_by_bucket = defaultdict(list)
    for text in train_texts:
        doc_ngram_counts, doc_context_counts = count([text])
        leave_one_out_counts = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        for gram in extract_trigrams(text):
            bucket, probs = estimate(gram, *leave_one_out_counts, vocab_size)
            probs_by_bucket[bucket].append(probs)
    for bucket, probs in probs_by_bucket.items():
        probs = np.array(probs)
        best_log_prob = np.log(
            probs @ fit_mixture_weights(probs, np.ones(len(probs)))
        ).mean()
        assert (
            np.log(probs @ result.weights[bucket][: probs.shape[1]]).mean()
            > best_log_prob - 0.02
        )

    held_out_totals = (
        result.scores.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert held_out_totals[0] > 0.7 * held_out_totals[1]


def test_perplexity_uses_leave_one_out_counts(spark):
    rows = [
        *generate_markov_texts(),
        (1, generate_text(1, 40)),
        (10, generate_text(2, 40)),
        (2, None),
    ]
    result = score_documents(documents(spark, rows), held_out())
    vocab_size = sum(
        len(gram) == 1 for gram in count(text for i, text in rows if i % 10)[0]
    )
    scores_by_id = {row.doc_id: row for row in result.scores.collect()}
    for doc_id, text in rows[-15:]:
        leave_one_out_counts = count(
            other_text for i, other_text in rows if i % 10 and i != doc_id
        )
        estimates = [
            estimate(gram, *leave_one_out_counts, vocab_size)
            for gram in extract_trigrams(text)
        ]
        score = sum(
            math.log10(result.weights[bucket][: len(p)] @ p) for bucket, p in estimates
        )
        assert scores_by_id[doc_id].deleted_score == pytest.approx(score)
        assert scores_by_id[doc_id].perplexity == pytest.approx(
            10 ** (-score / len(estimates))
        )

    markov_rows = [row for row in scores_by_id.values() if row.doc_id >= 100]
    medians = [
        np.median([row.perplexity for row in markov_rows if row.held_out == fold])
        for fold in (0, 1)
    ]
    assert (
        max(medians)
        < 1.5 * min(medians)
        < min(scores_by_id[noise_id].perplexity for noise_id in (1, 10)) / 10
    )


def test_held_out_texts_do_not_leak_into_training(spark):
    rows = generate_markov_texts()
    modified_rows = [
        (doc_id, text if doc_id % 10 else "w1 " * 50) for doc_id, text in rows
    ]
    original, modified = (
        score_documents(documents(spark, x), held_out()) for x in (rows, modified_rows)
    )
    np.testing.assert_array_equal(original.weights, modified.weights)
    assert original.scores.filter("NOT held_out").exceptAll(modified.scores).isEmpty()


def test_expectation_maximisation_recovers_known_weights():
    weights = fit_mixture_weights(
        np.array([[0.9, 0.1], [0.1, 0.9]]), np.array([700_000, 300_000])
    )
    assert weights == pytest.approx([0.75, 0.25], abs=1e-3)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    row = score_documents(
        documents(spark, [(10, "a b")]), held_out(), order=2
    ).scores.first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == row.score == 0
