"""Exact deduplication by sorting on content and comparing adjacent rows in full.

Texts are range-partitioned and sorted by their normalised bytes, so duplicates are adjacent and the
row to keep comes first. The partition key holds only a prefix and a hash of the text, which keeps
the range partitioner's sample small however long the texts are. Equality is still decided on the
full bytes. The key also includes the document id, so a very large duplicate group spreads over many
partitions instead of causing skew. Only the first and last runs of a partition can cross a
partition boundary, and these few runs are merged afterwards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.core import documents
from skyledger.llm.core.batches import arrow_schema, generate_unique_ids
from skyledger.llm.core.staging import Staging

_SORT_PREFIX_BYTES = 64
_RUNS_SCHEMA = (
    "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, text_hash long,"
    "characters long, edge long, content binary"
)


def find_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = documents.WHITESPACE_PATTERN
) -> DataFrame:
    """Group documents whose texts are equal after removing matches of ``ignore_pattern``.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the
    normalised text's ``text_sha256``, and ``text_hash``. The document with the most code points is
    kept, with ties broken by smallest id, nulls last. Identical rows are never kept more than once.
    A null text is treated as empty and matches every blank text. Texts are compared in full
    regardless of length. Empty input gives empty output, and other columns are ignored.
    """
    text = documents.text_or_empty()
    normalised = docs.select(
        *documents.document_key_columns(),
        F.length(text).cast("long").alias("characters"),
        F.regexp_replace(text, ignore_pattern, "").cast("binary").alias("content"),
    )
    content_keys = [
        F.substring("content", 1, _SORT_PREFIX_BYTES),
        F.xxhash64("content"),
    ]
    keep_order = [F.desc("characters"), F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        normalised.repartitionByRange(*content_keys, *keep_order)
        .sortWithinPartitions(*content_keys, "content", *keep_order)
        .withColumn("text_sha256", F.sha2("content", 256))
    )
    runs = sorted_docs.mapInArrow(
        partial(_compare_neighbours, arrow_schema(_RUNS_SCHEMA)), _RUNS_SCHEMA
    )
    return _merge_boundary_runs(Staging("copies").write(runs))


def drop_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = documents.WHITESPACE_PATTERN
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, with all their columns."""
    return documents.select_kept_documents(
        docs, find_exact_duplicates(docs, ignore_pattern)
    )


def _compare_neighbours(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition into runs of equal content.

    Only the current run is buffered between batches, and its texts are dropped to save memory.
    """
    boundary_ids = generate_unique_ids()
    buffer = []
    first_content = None
    last_content = None

    def flush(boundary_content: bytes | None) -> list[pa.RecordBatch]:
        columns = _summarize_runs(
            pa.Table.from_batches(buffer), next(boundary_ids), boundary_content
        )
        buffer.clear()
        return pa.table(columns, schema=schema).to_batches()

    for batch in filter(len, batches):
        content = batch["content"]
        if last_content is None:
            first_content = content[0].as_py()
        is_run_start = np.append(
            content[0].as_py() != last_content, pc.not_equal(content[1:], content[:-1])
        )
        last_content = content[-1].as_py()
        rows = batch.drop_columns("content").append_column(
            "kept", pa.array(is_run_start)
        )
        if last_run_start := np.flatnonzero(is_run_start).max(initial=0):
            buffer.append(rows[:last_run_start])
            yield from flush(first_content)
            first_content = None
        elif is_run_start[0] and buffer:
            yield from flush(first_content)
            first_content = None
        buffer.append(rows[last_run_start:])
    if buffer:
        yield from flush(last_content)


def _summarize_runs(
    rows: pa.Table, boundary_id: int, boundary_content: bytes | None
) -> dict:
    """Add ``keep_id`` and ``group_size`` to complete runs.

    If ``boundary_content`` is given, the first run is at a partition boundary and is tagged with
    ``boundary_id`` so that it can be merged later.
    """
    run_ids = np.cumsum(rows["kept"].to_numpy()) - 1
    return {
        **dict(zip(rows.column_names, rows.columns)),
        "keep_id": rows["doc_id"].filter(rows["kept"]).take(run_ids),
        "group_size": np.bincount(run_ids)[run_ids],
        "edge": pa.array(
            np.full(len(run_ids), boundary_id),
            mask=(run_ids > 0) | (boundary_content is None),
        ),
        "content": pa.chunked_array(
            [[boundary_content], pa.nulls(len(run_ids) - 1, pa.binary())], pa.binary()
        ),
    }


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge equal runs across partition boundaries. Each partition has at most two boundary runs."""
    keep_order = F.struct(
        -F.col("characters"), F.col("doc_id").isNull(), "doc_id", "text_hash", "edge"
    )
    merged = (
        runs.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min(keep_order).alias("leader"),
            F.sum("group_size").alias("whole_size"),
            F.collect_list("edge").alias("edges"),
        )
        .select(F.explode("edges").alias("edge"), "leader", "whole_size")
    )
    return runs.join(F.broadcast(merged), "edge", "left").select(
        "doc_id",
        F.nvl2("edge", "leader.doc_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.col("edge").eqNullSafe(F.col("leader.edge"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )
