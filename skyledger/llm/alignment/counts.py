"""Corpus-wide link counts per token id pair, and document scores based on those counts.

One row per link would produce about 300 rows per kilobyte of text. Instead, each document stores
its pair counts in a packed ``tally`` column, and corpus counts are looked up once per alignment
batch. Even the most frequent pair contributes only one row per batch, which limits skew, and the
pair table never has to fit in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.core import ragged
from skyledger.llm.core.batches import slice_by_bytes
from skyledger.llm.core.staging import Staging
from skyledger.operators.joins import join_lookup

LINK_COUNTS_TYPE = "struct<batch: long, pairs: binary, counts: binary>"

# A pair is packed into one 64-bit integer, with the first id in the upper 32 bits.
_ID_RANGE = 1 << 32
_SCORE_COLUMNS = ("n_best", "count_sum")


@dataclass(frozen=True)
class LinkCounts:
    """The scored ``documents`` and ``pairs``, a translation table between two vocabularies.

    ``pairs`` has ``a_id``, ``b_id``, their link ``count``, and a ``best`` flag that marks the
    highest count for each ``b_id``. Tied pairs are all flagged.
    """

    documents: DataFrame
    pairs: DataFrame


def count_links(aligned: DataFrame) -> LinkCounts:
    """Count the links in the output of ``align_tokens``, which may have been filtered or extended.

    The ``tally`` column is replaced by ``n_best``, the number of the document's links whose pair is
    flagged ``best``, and ``count_sum``, the sum of the corpus counts of all its links. Both are 0
    for documents without tokens. Duplicate rows are each counted, and document ids are not used.
    Other columns are passed through, or overwritten if they share a name with a new column. Empty
    input produces empty output.
    """
    staging = Staging("alignment")
    staged = staging.write(aligned.drop(*_SCORE_COLUMNS))
    batch_counts = staged.select("tally.*").mapInArrow(
        _aggregate_pairs_by_batch, "batch long, pair long, n long"
    )
    batch_counts = staging.write(batch_counts)
    pairs = Staging("token-pairs").write(
        batch_counts.groupBy("pair")
        .agg(F.sum("n").alias("count"))
        .selectExpr(
            "*",
            f"int(pair div {_ID_RANGE}) AS a_id",
            f"int(pair % {_ID_RANGE}) AS b_id",
        )
        .withColumn(
            "best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )
    pair_stats = join_lookup(
        batch_counts.drop("n"), pairs.drop("a_id", "b_id"), ["pair"], "batch"
    )
    output_template = staged.drop("tally").withColumns(
        dict.fromkeys(_SCORE_COLUMNS, F.lit(None).cast("long"))
    )
    by_batch = staged.groupBy(F.col("tally.batch")).cogroup(pair_stats.groupBy("batch"))
    return LinkCounts(
        staging.supersede(
            by_batch.applyInArrow(_score_documents, output_template.schema)
        ),
        pairs.select("a_id", "b_id", "count", "best"),
    )


def pack_link_counts(
    batch_id: int,
    n_documents: int,
    doc_indices: np.ndarray,
    a_ids: np.ndarray,
    b_ids: np.ndarray,
) -> pa.StructArray:
    """Count each document's links by id pair and pack them into a ``LINK_COUNTS_TYPE`` struct."""
    encoded = pa.array(a_ids.astype(np.int64) * _ID_RANGE + b_ids).dictionary_encode()
    doc_pair_keys = (
        doc_indices.astype(np.int64) * _ID_RANGE + encoded.indices.to_numpy()
    )
    unique_keys, counts = np.unique(doc_pair_keys, return_counts=True)
    bounds = np.searchsorted(unique_keys, np.arange(n_documents + 1) * _ID_RANGE)
    pairs = ragged.pack(encoded.dictionary.to_numpy()[unique_keys % _ID_RANGE], bounds)
    fields = [
        np.full(n_documents, batch_id),
        pairs,
        ragged.pack(counts.astype(np.int32), bounds),
    ]
    return pa.StructArray.from_arrays(fields, ["batch", "pairs", "counts"])


def _aggregate_pairs_by_batch(
    tallies: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in tallies
        for part in slice_by_bytes(batch["pairs"], 16 << 20)
    ):
        pairs, bounds = ragged.unpack(chunk["pairs"], np.int64)
        columns = {
            "batch": chunk["batch"].take(ragged.owners(bounds)),
            "pair": pairs,
            "n": ragged.unpack(chunk["counts"], np.int32)[0],
        }
        by_pair = pa.table(columns).group_by(["batch", "pair"], use_threads=False)
        yield from by_pair.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _score_documents(docs: pa.Table, answers: pa.Table) -> pa.Table:
    pairs, bounds = ragged.unpack(pc.struct_field(docs["tally"], "pairs"), np.int64)
    link_counts = ragged.unpack(pc.struct_field(docs["tally"], "counts"), np.int32)[
        0
    ].astype(np.int64)
    pair_stats = answers.take(pc.index_in(pairs, answers["pair"].combine_chunks()))
    for name, weights in zip(_SCORE_COLUMNS, (pair_stats["best"], pair_stats["count"])):
        docs = docs.append_column(
            name, [ragged.row_sums(link_counts * weights.to_numpy(), bounds)]
        )
    return docs.drop_columns("tally")
