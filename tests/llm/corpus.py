"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | dict.fromkeys(["text", "source", "lang"], pa.string())
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(f"w{word_id}" for word_id in word_ids).translate(_DIGITS_TO_LETTERS)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, generate_text(1, 80), "b"),
        (4, generate_text(1, 80), "b"),
        (4, generate_text(2, 70), "b"),
        (None, generate_text(2, 70), None),
        (None, generate_text(3, 60), "a"),
        (None, None, None),
        (-7, "Ünï cödé 😀 \x00 \x1c İ ẞ\r\nsame\nsame\n \n \nsame\r\n", "é"),
        (8, "x" * 100_000, "a"),
        (9, generate_text(4, 30_000), "c"),
        (10, "one", "c"),
        (11, "ONE", "c"),
        (2**62, "la " * 90, "c"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, source[, lang]])`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame(make_documents_table(rows))


def write_documents(output_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(make_documents_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def with_conflicting_columns(df, *columns: str):
    """Add dummy map columns whose names collide with an operator's own columns."""
    return df.selectExpr("*", *[f"map('clash', 1) AS `{column}`" for column in columns])


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, using a null-safe sort order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioubdkmt")
