"""Tests for the built-in text queries: SQL equivalence, empty tables and missing text."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.core.documents import is_held_out
from tests.comparison import assert_same_rows, run_sql, get_sample_folder
from tests.llm.corpus import (
    digest,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    write_documents,
)

QUERIES_WITH_SQL = [
    queries.exact_duplicates,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.repeated_bytes,
]
QUERIES_WITHOUT_SQL = [
    queries.encoding_round_trip,
    queries.token_counts,
    queries.language_model_scores,
    queries.source_mix,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.token_alignment,
]
NON_DOCUMENT_QUERIES = [queries.formatted_conversations, queries.source_divergence]


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, queries.source_divergence])
def test_query_matches_sql_definition(spark, tmp_path, query, odd):
    folder = (
        write_documents(tmp_path, make_edge_case_rows())
        if odd
        else get_sample_folder("sf0.01")
    )
    assert_same_rows(
        query(spark, folder).toArrow(), run_sql(queries.sql_definition(query), folder)
    )


@pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL + NON_DOCUMENT_QUERIES
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for name in ("documents", "labels", "conversations"):
        schema = pq.read_schema(f"{get_sample_folder('sf0.001')}/{name}.parquet")
        pq.write_table(pa.Table.from_batches([], schema), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_null_or_empty_text_returns_one_row_per_document(spark, tmp_path, query):
    pq.write_table(
        pa.table({"doc_id": [1, 2], "toxic": [1, 0]}), tmp_path / "labels.parquet"
    )
    rows = query(
        spark, write_documents(tmp_path, [(1, None), (2, None), (3, "")])
    ).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3]
    assert all(value is not None for row in rows for value in row)


def test_hashes_are_computed_from_normalised_and_retained_text(spark, tmp_path):
    rows = [
        (1, f" É\x0bx\n{generate_text(1, 35)} \ty "),
        (2, generate_text(1, 35)),
        (3, None),
    ]
    folder = write_documents(tmp_path, rows)
    passage = generate_text(1, 35).replace(" ", "")
    normalised_hashes = collect_tuples(
        queries.exact_duplicates(spark, folder), "doc_id", "text_sha256"
    )
    assert normalised_hashes == [
        (1, digest(f"Éx{passage}y")),
        (2, digest(passage)),
        (3, digest("")),
    ]
    retained_hashes = collect_tuples(
        queries.repeated_passages(spark, folder), "doc_id", "kept_sha256"
    )
    assert retained_hashes == [(1, digest("É x y")), (2, digest("")), (3, digest(""))]


def test_holdout_split_uses_crc32_of_doc_id_string(spark):
    held_out = spark.range(-50, 50).toDF("doc_id").filter(is_held_out(10)).collect()
    expected = [
        doc_id
        for doc_id in range(-50, 50)
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    assert [row.doc_id for row in held_out] == expected
