"""Tests for source divergence against a dense reference implementation using Python integers."""

import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm import divergence
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)


def brute_force_divergence(rows: list[tuple]) -> list[tuple]:
    counts = defaultdict(dict)
    doc_freqs = defaultdict(Counter)
    results = []
    for _, text, source, lang in ((*row, None)[:4] for row in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""].setdefault(source or "", Counter()).update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def normalize(term_counts: Counter, lang: str) -> dict[str, int]:
        smoothed = {
            term: term_counts[term] + 2
            for term, n in doc_freqs[lang].items()
            if n >= 10
        }
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * n // total for term, n in smoothed.items()}

    def score_terms(p: dict, q: dict) -> dict[str, int]:
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    for lang, sources in counts.items():
        q = normalize(sum(sources.values(), Counter()), lang)
        for source, source_counts in sources.items():
            p, other_sources = normalize(source_counts, lang), sources.keys() - {source}
            pairs = {
                name: sum(score_terms(p, normalize(sources[name], lang)).values())
                for name in other_sources
            }
            terms = {
                term: score
                for term, score in score_terms(p, q).items()
                if source_counts[term] and p[term] > q[term]
            }
            for part, items, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    items.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                ]
    return sort_rows(results)


def make_varied_rows() -> list[tuple]:
    rows = [
        (i, generate_text(i, 30, 20 + i % 7 * 9), f"s{i % 7}", "en") for i in range(200)
    ]
    rows += [
        (i, "Zoé_ZOÉ 3d\x7f😀 ～\xa0x-" * (i % 3), "Zé"[i % 2], "fr") for i in range(30)
    ]
    rows += [(i, generate_text(i, 9), f"s{i % 2}", "rare") for i in range(5)]
    return [
        *rows,
        (1, "123 ...", "mute", "en"),
        (2, "😀 ～\xa0x", "tie", "fr"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("cells", [{}, {"tile_sources": 3, "shard_terms": 16}])
def test_source_divergence_matches_brute_force(spark, as_if_large, cells):
    docs = with_conflicting_columns(
        documents(spark, make_varied_rows()), "term", "n", "value", "rank"
    )
    actual = collect_tuples(divergence.source_divergence(docs, **cells), "*")
    assert actual == brute_force_divergence(make_varied_rows())
    assert ("rare", "s0", "pair", "s1", 0, 1) in actual
    assert [row[2] for row in actual if row[1] == "mute"] == ["pair"] * 7


def test_document_frequency_counts_terms_once_per_document(spark):
    docs = documents(
        spark, [(1, "Ab ab,AB9É", "s", "x"), (1, "ab", "s", "x"), (2, "é", None)]
    )
    assert collect_tuples(divergence.term_counts(docs), "*") == [
        ("", "", "é", 1, 1),
        ("x", "s", "ab", 4, 2),
        ("x", "s", "É", 1, 1),
    ]


def test_relative_frequencies_are_exact_for_trillions_of_occurrences(
    spark, monkeypatch
):
    x_count, y_count = 7 * 10**12 + 1, 3 * 10**12
    counts = [("", "a", "x", x_count, 10), ("", "b", "y", y_count, 10)]
    counts_df = spark.createDataFrame(
        counts, ["lang", "source", "term", "n", "documents"]
    )
    monkeypatch.setattr(divergence, "term_counts", lambda docs: counts_df)
    result_df = divergence.source_divergence(
        documents(spark, [(1, "", "a"), (2, "", "b")])
    )
    p, q = (
        1 + 10**9 * (x_count + 2) // (total + 4)
        for total in (x_count, x_count + y_count)
    )
    assert result_df.filter("item = 'x'").first().value == (p - q) ** 2 // (p + q)
