"""Tests for source mixing: per-source targets, sample positions and training order."""

import math
import random
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.mixing import Curriculum, plan_mix, build_training_order
from tests.comparison import get_sample_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
    words_of,
)


def corpus(spark, doc_counts_by_source: dict):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return documents(
        spark, [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    )


def collect_by_source(plan) -> dict:
    rows = plan.groupBy("doc.source").agg(F.max("target"), F.sum("taken")).collect()
    return {
        source: (pytest.approx(target), sampled) for source, target, sampled in rows
    }


def compute_midpoints(sizes: tuple[int, ...]) -> list[float]:
    """Return the expected positions of consecutive documents under a constant schedule."""
    return [
        (end - size / 2) / sum(sizes) for end, size in zip(accumulate(sizes), sizes)
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_capacity(spark):
    # 3000 words are split with weights 5, 2, 1, 5. Source "B" hits its cap immediately,
    # and the null source hits its cap after redistribution.
    plan = plan_mix(corpus(spark, {"B": 10, "a": 60, "é": 60, None: 70}))
    assert collect_by_source(plan) == {
        "B": (200, 200),
        "a": (2800 / 3, 930),
        "é": (1400 / 3, 470),
        None: (1400, 1400),
    }
    sample_counts = plan.groupBy("doc.source").agg(
        F.sort_array(F.collect_set(F.size("positions")))
    )
    assert dict(sample_counts.collect()) == {
        "B": [2],
        "a": [1, 2],
        "é": [0, 1],
        None: [2],
    }


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {"rising": (0, 2), "flat": (1, 1), "late": (0, 0, 4)}
    docs = corpus(spark, {"rising": 20, "flat": 20, "late": 20, "unwanted": 20})
    samples = build_training_order(
        plan_mix(docs, Curriculum(schedules, budget=0.75))
    ).collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    fractions = [(i + 0.5) / 20 for i in range(20)]
    inverse_cdfs = {
        "rising": math.sqrt,
        "flat": float,
        "late": lambda x: (1 + math.sqrt(x)) / 2,
    }
    assert len(samples) == 60
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [row.position for row in samples if row.doc.source == source]
        assert positions == pytest.approx(
            [inverse_cdf(fraction) for fraction in fractions]
        )


def test_sampling_minimises_target_error_for_uneven_document_sizes(spark):
    rng = random.Random(3)
    schedules = {"a": (3, 3), "b": (2, 2), "c": (1, 1)}
    sizes = {
        source: [round(3 ** rng.uniform(0, 7)) for _ in range(4)]
        for source in schedules
    }
    rows = [
        (n, generate_text(n, size), source)
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    plan = plan_mix(
        documents(spark, rows), Curriculum(schedules, 0.6, tolerance=0)
    ).collect()

    remaining = 0.6 * sum(map(sum, sizes.values()))
    weights = {x: w[0] for x, w in schedules.items()}
    for source in sorted(
        sizes, key=lambda source: sum(sizes[source]) / weights[source]
    ):
        target = min(
            remaining / sum(weights.values()) * weights.pop(source),
            2 * sum(sizes[source]),
        )
        remaining -= target
        source_rows = [row for row in plan if row.doc.source == source]
        assert [row.target for row in source_rows] == pytest.approx([target] * 4)

        sampled_words = sum(row.taken for row in source_rows)
        choices = product(*[(0, size, 2 * size) for size in sizes[source]])
        assert abs(sampled_words - target) == min(
            abs(sum(choice) - target) for choice in choices
        )
        positions, sampled_sizes = zip(
            *sorted((pos, row.size) for row in source_rows for pos in row.positions)
        )
        assert positions == pytest.approx(compute_midpoints(sampled_sizes))


def test_positions_have_no_gaps_with_large_document_among_duplicates(spark):
    rows = [(0, generate_text(0, 1000), "a"), *[(1, "word", "a")] * 300]
    for budget in (0.65, 0.88):
        curriculum = Curriculum([(1, 1)], budget)
        plan = plan_mix(documents(spark, rows), curriculum).collect()
        positions, sampled_sizes = zip(
            *sorted((pos, row.size) for row in plan for pos in row.positions)
        )
        assert positions == pytest.approx(compute_midpoints(sampled_sizes))


def test_each_source_is_near_target_on_smallest_sample(spark):
    plan = queries.source_mix(spark, get_sample_folder("sf0.001"))
    for _, target, sampled in (
        plan.groupBy("source_size", "target").sum("taken").collect()
    ):
        assert sampled == pytest.approx(target, rel=0.02)


def test_sequence_numbers_follow_position_with_passthrough_columns(spark, as_if_large):
    docs = corpus(spark, {"a": 40, "b": 40, "c": 40, "d": 40})
    samples = build_training_order(
        plan_mix(docs.union(docs.limit(9)), carry=["text"])
    ).collect()
    assert [row.sequence for row in samples] == list(range(len(samples))) and len(
        samples
    ) > 250
    assert [row.position for row in samples] == sorted(row.position for row in samples)


def test_mix_depends_on_seed_but_not_on_execution_plan(spark, request):
    docs = corpus(spark, {"a": 30, "b": 30, "hot": 240})

    def collect_positions(df, seed=0):
        return collect_tuples(
            plan_mix(df, Curriculum(seed=seed)), "doc.doc_id", "positions"
        )

    baseline = collect_positions(docs)
    assert collect_positions(docs, seed=1) != baseline
    request.getfixturevalue("as_if_large")
    assert collect_positions(docs.repartition(5)) == baseline


def test_plans_all_edge_case_rows_without_python_workers(spark, without_python_workers):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "size", "slice", "doc", "_salt"
    )
    plan = plan_mix(docs)
    rows = plan.collect()
    assert sorted(row.size for row in rows) == sorted(
        len(words_of(row[1])) for row in make_edge_case_rows()
    )
    assert all(
        row.taken <= 2 * row.size and (row.size or not row.positions) for row in rows
    )
    targets = {row.doc.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert build_training_order(plan).select("doc.*").dtypes == docs.dtypes


def test_samples_nothing_from_corpus_without_words(spark):
    assert collect_by_source(plan_mix(documents(spark, [(1, None, "a")]))) == {
        "a": (0, 0)
    }


def test_rejects_invalid_schedule():
    with pytest.raises(ValueError, match="schedule"):
        Curriculum([(1, -1)])
