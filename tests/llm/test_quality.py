"""Tests for quality metrics, filtering policies and rule ablations."""

import re
from collections import Counter

import pyarrow.parquet as pq

from skyledger.llm import quality
from tests.comparison import get_sample_folder
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    words_of,
)

# Synthetic texts: each one except "clean" fails the quality rule named by its key.
TEXTS = {
    "clean": generate_text(1, 50),
    "too_short": generate_text(2, 49),
    "repeated_phrases": f"{generate_text(3, 26)} {generate_text(4, 49)} {generate_text(3, 26)}",
    "symbol_heavy": generate_text(5, 60).replace(" ", "## "),
    "repeated_lines": "\nmenu\nhome\n".join(
        generate_text(seed, 3) for seed in range(10, 40)
    ),
    "few_letters": " ".join(map(str, range(100, 160))),
    "odd_word_length": " ".join(word * 9 for word in generate_text(6, 60).split()),
    "shouting": generate_text(7, 60).upper(),
}


def ledger(spark):
    rows = [(doc_id, text, name) for doc_id, (name, text) in enumerate(TEXTS.items())]
    return quality.with_quality_metrics(documents(spark, rows))


def test_metrics_match_hand_computed_values(spark):
    text = "a b c\na b c\n \n \nÉ#<x> 12\na b c\r"
    row = quality.with_quality_metrics(documents(spark, [(1, text)])).first()
    assert {name: row[name] for name in quality.MEASUREMENTS} == {
        "n_words": 11,
        "word_chars": 16,
        "n_symbols": 3,
        "n_digits": 2,
        "n_capitals": 0,
        "n_lettered_words": 10,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 9,
    }


def test_metrics_match_python_reference(spark):
    def compute_expected_metrics(text: str) -> tuple:
        words = words_of(text)
        lines = [line for line in text.split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        return (
            len(words),
            len("".join(words)),
            *[
                len(re.findall(pattern, text))
                for pattern in ("[#*$%&|<>]", "[0-9]", "[A-Z]")
            ],
            sum(
                bool(re.search("[A-Za-z]", word)) or not word.isascii()
                for word in words
            ),
            len(lines),
            len(lines) - len(set(lines)),
            len(repeated),
        )

    sample = pq.read_table(f"{get_sample_folder('sf0.01')}/documents.parquet")[
        "text"
    ].to_pylist()
    rows = [*make_edge_case_rows(), *enumerate([*TEXTS.values(), *sample], start=100)]
    actual = collect_tuples(
        quality.with_quality_metrics(documents(spark, rows)),
        "doc_id",
        *quality.MEASUREMENTS,
    )
    assert actual == sort_rows(
        (row[0], *compute_expected_metrics(row[1] or "")) for row in rows
    )


def test_policies_apply_to_same_metrics_without_text_column(spark):
    metrics_df = ledger(spark).drop("text")
    rejection_reasons = dict(
        collect_tuples(quality.apply_policy(metrics_df), "source", "rejected_by")
    )
    assert rejection_reasons == {name: [name] for name in TEXTS} | {
        "clean": [],
        "shouting": [],
    }
    rejected_df = quality.apply_policy(metrics_df, quality.BASE_POLICY).filter(
        "NOT kept"
    )
    assert collect_tuples(rejected_df, "source") == [
        ("repeated_phrases",),
        ("too_short",),
    ]
    assert rejected_df.first().policy_version == 1


def test_repeated_word_ratio_of_exactly_half_passes(spark):
    text = f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}"
    row = quality.with_quality_metrics(documents(spark, [(1, text)])).first()
    assert (row.n_repeat_words, row.failures) == (50, 0)


def test_ablations_match_toggling_each_policy_rule(spark):
    rows = ledger(spark).collect()
    mask = quality.CURRENT_POLICY.mask

    def get_passing_word_counts(policy_mask: int) -> list[int]:
        return [row.n_words for row in rows if not row.failures & policy_mask]

    report = quality.compute_rule_ablations(ledger(spark)).collect()
    assert len(report) == len(quality.RULES)
    for ablation in report:
        baseline = get_passing_word_counts(mask)
        toggled = get_passing_word_counts(mask ^ 1 << ablation.bit)
        assert ablation.in_policy == bool(mask >> ablation.bit & 1)
        assert ablation.n_failing == sum(
            row.failures >> ablation.bit & 1 for row in rows
        )
        assert ablation.documents_gained == len(toggled) - len(baseline)
        assert ablation.words_gained == sum(toggled) - sum(baseline)
    assert quality.compute_rule_ablations(ledger(spark).limit(0)).isEmpty()


def test_conflicting_columns_are_overwritten_by_metrics_and_preserved_by_filter(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "N_WORDS", "kept", "doc", "work"
    )
    assert dict(quality.with_quality_metrics(docs).dtypes)["n_words"] == "bigint"
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_tuples(filtered_df, "doc_id") == [
        (4,),
        (4,),
        (4,),
        (9,),
        (None,),
        (None,),
    ]
