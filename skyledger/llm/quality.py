"""Rule-based quality filtering that computes text metrics once and reuses them across policies.

The metrics table holds each document's metrics and a bitmask of the rules it fails. A policy is a
mask over those bits, so applying another policy version or running a rule ablation never rescans
the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.core import hashing, ragged
from skyledger.llm.core.batches import Columns, with_computed_columns
from skyledger.llm.core.words import (
    Words,
    in_range,
    is_space,
    split_words,
    is_code_point_start,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_digits": "ASCII digits",
    "n_capitals": "ASCII capitals",
    "n_lettered_words": "words with an ASCII letter or a character beyond ASCII",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has twice or more",
}


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics. Never reuse a ``bit``: stored bitmasks depend on it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "symbol_heavy", "100 * n_symbols > 20 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
    QualityRule(4, "few_letters", "100 * n_lettered_words < 50 * n_words"),
    QualityRule(
        5, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"
    ),
    QualityRule(6, "digit_heavy", "100 * n_digits > 30 * word_chars"),
    QualityRule(7, "shouting", "100 * n_capitals > 60 * word_chars"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Published versions are immutable."""

    version: int
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return F.col("failures").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, RULES[:2])
CURRENT_POLICY = QualityPolicy(2, RULES[:6])


def with_quality_metrics(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``MEASUREMENTS`` columns and ``failures``, a bitmask of the failed rules.

    Each row is processed independently and without truncation, regardless of its id, including
    duplicate rows. Null or blank text gets 0 for every metric and fails ``too_short``. Other
    columns pass through, unless a new column has the same name and overwrites them. Empty input
    produces empty output.
    """
    ddl = ", ".join(f"{name} long" for name in MEASUREMENTS)
    bits = [F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in rules]
    failures = sum(bits, F.lit(0).cast("long"))
    return with_computed_columns(docs, "text", _compute_metrics, ddl).withColumn(
        "failures", failures
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the names of the failed rules) and ``policy_version``."""
    failed_rules = [
        F.when(_fails_rule(F.lit(rule.bit)), rule.name) for rule in policy.rules
    ]
    return metrics.withColumns(
        {
            "kept": policy.violations() == 0,
            "rejected_by": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, with all columns unchanged."""
    metrics = with_quality_metrics(
        docs.select("text", F.struct("*").alias("doc")), policy.rules
    )
    return apply_policy(metrics, policy).filter("kept").select("doc.*")


def compute_rule_ablations(
    metrics: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute the effect of removing each rule from the policy, or adding it, one at a time.

    ``n_failing`` counts the documents that fail the rule. ``documents_gained`` and ``words_gained``
    give the change in the retained corpus, and are negative when a rule is added. Empty input
    produces empty output.
    """
    failure_counts = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        F.struct(F.lit(rule.bit).alias("bit"), F.lit(rule.name).alias("rule"))
        for rule in rules
    ]
    rule_mask = F.expr("shiftleft(1L, bit)")
    kept_if_toggled = (
        F.col("failures").bitwiseAND(rule_mask.bitwiseXOR(policy.mask)) == 0
    )
    delta = kept_if_toggled.cast("long") - (policy.violations() == 0).cast("long")
    return (
        failure_counts.select("*", F.inline(F.array(*rule_structs)))
        .groupBy(
            "bit", "rule", (rule_mask.bitwiseAND(policy.mask) != 0).alias("in_policy")
        )
        .agg(
            F.sum(_fails_rule(F.col("bit")).cast("long") * F.col("documents")).alias(
                "n_failing"
            ),
            F.sum(delta * F.col("documents")).alias("documents_gained"),
            F.sum(delta * F.col("words")).alias("words_gained"),
        )
    )


def _fails_rule(bit: Column) -> Column:
    return F.bit_get("failures", bit) == 1


def _compute_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    data = words.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return ragged.row_sums(mask, words.text_bounds)

    is_upper = in_range(data, "A", "Z")
    is_letter = is_upper | in_range(data, "a", "z") | (data >= 0x80)
    has_letter = np.logical_or.reduceat(is_letter, words.starts)
    return {
        "n_words": words.counts,
        "word_chars": count_bytes(is_code_point_start(data) & ~is_space(data)),
        "n_symbols": count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_digits": count_bytes(in_range(data, "0", "9")),
        "n_capitals": count_bytes(is_upper),
        "n_lettered_words": ragged.row_sums(has_letter, words.bounds),
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.windows(REPEAT_WINDOW)
    hashes = hashing.hash_sequences(words.hashes, starts, starts + REPEAT_WINDOW)
    repeated = starts[hashing.count_occurrences(hashes, words.owners[starts]) > 1]
    return ragged.row_sums(
        ragged.coverage_mask(repeated, repeated + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def _count_lines(words: Words) -> Columns:
    starts, ends, bounds = ragged.runs(words.data != ord("\n"), words.text_bounds)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    hashes = hashing.hash_spans(words.data, starts, ends)
    is_duplicate = has_word.copy()
    is_duplicate[hashing.first_occurrence_indices(hashes, ragged.owners(bounds))] = (
        False
    )
    return {
        "n_lines": ragged.row_sums(has_word, bounds),
        "n_dup_lines": ragged.row_sums(is_duplicate, bounds),
    }
