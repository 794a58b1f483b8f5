"""Compute corpus-wide n-gram counts and map them back to every occurrence.

A join would shuffle one row per word in the corpus, twice. Instead, documents are staged once in
*blocks* of bounded size. Each block sends its distinct hashes and their local counts to *shards*,
which sum the counts and respond in request order. Requests therefore carry hashes rather than text,
responses carry only counts, and skew is bounded: even an n-gram that makes up a third of the corpus
contributes at most one entry per block. The number of shards scales with the corpus.

One hash routes an n-gram to its shard and a second identifies it within the shard, so the collision
probability for an n-gram stays near 1e-13 regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm.core import hashing, ragged
from skyledger.llm.core.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    slice_by_bytes,
    generate_unique_ids,
)
from skyledger.llm.core.staging import Staging
from skyledger.session import shuffle_partitions

BLOCK_BYTES_CONF = "spark.skyledger.blockBytes"
_BLOCKS_PER_SHARD = 2
# Shuffles use more partitions than the session default if each would exceed this many blocks.
BLOCKS_PER_TASK = 64

# Each count takes one byte in ``small``; counts of 255 or more are stored in full in ``large``.
_COUNT_OVERFLOW_SENTINEL = 255
_COUNT_REQUEST_SCHEMA = (
    "shard long, block long, keys binary, small binary, large binary"
)
_COUNT_RESPONSE_SCHEMA = "shard long, block long, small binary, large binary, n_distinct long, n_counted long"


@dataclass
class Grams:
    """N-gram occurrences. Those not marked ``counted`` receive a total but do not add to it."""

    keys: np.ndarray
    routes: np.ndarray
    counted: np.ndarray | None = None

    @classmethod
    def of(cls, symbols, starts, ends, counted: np.ndarray | None = None) -> "Grams":
        """Build n-grams from the given spans of hashed ``symbols``."""
        keys = hashing.hash_sequences(symbols, starts, ends)
        routes = hashing.hash_sequences(symbols, starts, ends, hashing.ROUTE_BASE)
        return cls(keys, routes, counted)

    @cached_property
    def order(self) -> np.ndarray:
        """The indices that sort occurrences by routing hash, and therefore by shard."""
        return hashing.ascending(self.routes)

    def runs(self, *extra_keys: np.ndarray) -> np.ndarray:
        """Return the bounds, in sorted order, of runs with the same n-gram and ``extra_keys``."""
        return hashing.find_run_bounds(
            *[column[self.order] for column in (self.keys, *extra_keys)]
        )

    def own_counts(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return, for each occurrence, the count of its n-gram within its own document."""
        bounds = self.runs(doc_indices)
        return hashing.scatter_run_values(np.diff(bounds), bounds, self.order)


@dataclass
class Block:
    """A task's view of one block: its documents and any count responses it has received."""

    number: int
    docs: pa.RecordBatch
    shards: int
    answers: pa.Table | None

    def totals(self, topic: str, grams: Grams) -> np.ndarray:
        """Return each occurrence's corpus-wide count. ``grams`` must match those counted."""
        responses = self.answers.filter(pc.field("topic") == topic).sort_by("shard")
        return hashing.scatter_run_values(
            _unpack_counts(responses), grams.runs(), grams.order
        )


class BlockStore:
    """Stages documents, with all their columns, in blocks for repeated passes."""

    def __init__(self, docs: DataFrame, staging: Staging):
        spark = docs.sparkSession
        block_bytes = int(spark.conf.get(BLOCK_BYTES_CONF, str(SLICE_BYTES)))
        self._staging = staging
        self._table = staging.write(_pack_into_blocks(docs, block_bytes))
        self._size = self._table.count()
        self._shards = max(
            self._size // _BLOCKS_PER_SHARD, 2 * shuffle_partitions(spark)
        )

    def map(
        self,
        compute: Callable[[Block], Columns],
        ddl: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``compute`` to each block, optionally with ``responses`` from earlier counts."""
        schema, shards = arrow_schema(ddl), self._shards

        def compute_blocks(
            rows: pa.RecordBatch, block_responses: pa.Table | None
        ) -> Iterator[pa.RecordBatch]:
            for block_id, docs in zip(rows["block"].to_pylist(), rows["docs"]):
                block = Block(
                    block_id,
                    pa.RecordBatch.from_struct_array(docs.values),
                    shards,
                    block_responses,
                )
                yield pa.record_batch(compute(block), schema=schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                yield from compute_blocks(rows, None)

        def map_cogroup(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            return pa.Table.from_batches(compute_blocks(rows, block_responses), schema)

        if responses is None:
            return self._table.mapInArrow(map_partition, ddl)
        cogrouped = self._grouped(self._table, "block").cogroup(
            self._grouped(responses, "block")
        )
        return cogrouped.applyInArrow(map_cogroup, ddl)

    def count(
        self,
        topic: str,
        extract_grams: Callable[[Block], Grams],
        prior_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Count n-grams across all blocks and return the responses for :meth:`Block.totals`.

        Responses for different topics can be unioned. The ``n_counted`` and ``n_distinct`` columns
        sum to the number of counted occurrences and of distinct n-grams among them, respectively.
        """
        schema = arrow_schema(_COUNT_RESPONSE_SCHEMA)
        requests = self.map(
            lambda block: _build_count_requests(block, extract_grams(block)),
            _COUNT_REQUEST_SCHEMA,
            prior_responses,
        )
        responses = self._grouped(requests, "shard").applyInArrow(
            lambda shard_requests: pa.table(
                _build_count_responses(shard_requests), schema=schema
            ),
            _COUNT_RESPONSE_SCHEMA,
        )
        return self._staging.write(responses).withColumn("topic", F.lit(topic))

    def _grouped(self, rows: DataFrame, key: str) -> GroupedData:
        num_partitions = self._size // BLOCKS_PER_TASK
        if num_partitions > shuffle_partitions(rows.sparkSession):
            rows = rows.repartition(num_partitions, key)
        return rows.groupBy(key)


def _pack_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    ddl = f"block long, docs array<{docs.schema.simpleString()}>"
    schema = arrow_schema(ddl)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], block_bytes)
        )
        for block_id, chunk in zip(generate_unique_ids(), chunks):
            nested_docs = ragged.to_list_array(
                chunk.to_struct_array(), np.array([0, len(chunk)])
            )
            yield pa.record_batch(
                {"block": [block_id], "docs": nested_docs}, schema=schema
            )

    return docs.mapInArrow(pack_partition, ddl)


def _build_count_requests(block: Block, grams: Grams) -> Columns:
    runs = grams.runs()
    first_indices = grams.order[runs[:-1]]
    count_all = grams.counted is None
    counts = (
        np.diff(runs)
        if count_all
        else np.diff(ragged.bounds_from_lengths(grams.counted[grams.order])[runs])
    )
    shard_ids = (grams.routes[first_indices] >> 32) * np.uint64(block.shards) >> 32
    bounds = hashing.find_run_bounds(shard_ids)
    return {
        "shard": shard_ids[bounds[:-1]],
        "block": np.full(len(bounds) - 1, block.number),
        "keys": ragged.pack(grams.keys[first_indices], bounds),
        **_pack_counts(counts, bounds),
    }


def _build_count_responses(requests: pa.Table) -> Columns:
    keys, bounds = ragged.unpack(requests["keys"], np.uint64)
    order = hashing.ascending(keys)
    runs = hashing.find_run_bounds(keys[order])
    totals = np.diff(ragged.bounds_from_lengths(_unpack_counts(requests)[order])[runs])
    is_first_row = np.arange(len(requests)) == 0
    return {
        "shard": requests["shard"],
        "block": requests["block"],
        **_pack_counts(hashing.scatter_run_values(totals, runs, order), bounds),
        "n_distinct": is_first_row * np.count_nonzero(totals),
        "n_counted": is_first_row * totals.sum(),
    }


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> Columns:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_SENTINEL)
    return {
        "small": ragged.pack(
            np.minimum(counts, _COUNT_OVERFLOW_SENTINEL).astype(np.uint8), bounds
        ),
        "large": ragged.pack(
            counts[overflow_indices], np.searchsorted(overflow_indices, bounds)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = ragged.unpack(rows["small"])[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_SENTINEL] = ragged.unpack(rows["large"], np.int64)[
        0
    ]
    return counts
