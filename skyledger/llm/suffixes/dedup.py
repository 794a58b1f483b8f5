"""Deduplicate long byte strings with bounded suffix arrays, keeping the first document's copy.

A single suffix array over the corpus would be too large. Instead, texts are split into
:mod:`fragments <skyledger.llm.suffixes.fragments>`, Spark sorts them by anchor, and each range of
anchors gets its own suffix array. Runs of long common prefixes in that array identify the first
document that contains each window.

Anchors are counted first. A fragment whose anchor occurs in no other document is not shuffled,
since there is nothing to compare it with. A hot anchor (``crowded``) with too many fragments for
one suffix array is salted into several *parts*. Most of its windows are a common phrase in an
arbitrary context, so the windows are counted too and the unique ones are trimmed off. Each part's
suffix array then lists its distinct windows. If another part has one of them from an earlier
document, that occurrence is added to the part before its fragments are checked for duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.core import hashing, ragged
from skyledger.llm.core.batches import Columns, arrow_schema, cut
from skyledger.llm.core.blocks import Block, BlockStore, Grams
from skyledger.llm.core.staging import Staging
from skyledger.llm.suffixes.fragments import Fragments, copy_spans, split_into_fragments
from skyledger.llm.suffixes.sorting import SuffixArray
from skyledger.operators.joins import join_lookup

WINDOW_BYTES = 50
FRAGMENTS_PER_PART = 1024

_SUFFIX_ARRAY_BYTES = 1 << 20
# Sort fragments in sequential waves so their shuffle files need not all exist at the same time.
_NUM_WAVES = 2
_MAX_DOC_ID = (1 << 63) - 1
_FRAGMENTS_SCHEMA = (
    "part long, crowded boolean, block long, start long, doc_id long, bytes binary"
)
_FIRST_OCCURRENCES_SCHEMA = "part long, doc_id long, bytes binary"
_SPANS_SCHEMA = "block long, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long,"
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    part_fragments: int = FRAGMENTS_PER_PART,
    lasting: Staging | None = None,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed``,
    the maximal ``removed`` spans as zero-based, end-exclusive UTF-8 byte offsets, and the kept
    bytes decoded as ``text``, with partially removed characters replaced by U+FFFD.

    Substrings never cross document boundaries and are matched against the original input. Repeats
    within a document, or between rows with the same id (such as duplicate rows), do not count. A
    null id is treated as the largest id, null text is treated as empty, and texts are never
    truncated. Empty input gives empty output, and other columns are ignored. ``part_fragments``
    bounds memory per task and does not affect the result.

    The result reads from a copy of the corpus staged in ``lasting``, which the caller may drop once
    the result has been consumed.
    """
    if window < 1 or part_fragments < 1:
        raise ValueError("A window needs at least one byte, and a part one fragment.")
    search = _RepeatedBytesSearch(window, part_fragments)
    lasting, staging = lasting or Staging("suffixes"), Staging("fragments")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    blocks = BlockStore(texts, lasting)
    anchor_counts = blocks.count("anchors", search.anchors)
    fragments = staging.write(
        blocks.map(search.shared_fragments, _FRAGMENTS_SCHEMA, anchor_counts)
    )

    hot_blocks = BlockStore(
        fragments.filter("crowded").withColumnRenamed("bytes", "text"), staging
    )
    window_counts = hot_blocks.count("windows", search.windows)
    trimmed = staging.write(
        hot_blocks.map(search.trim, _FRAGMENTS_SCHEMA, window_counts)
    )
    cross_part_duplicates = _find_cross_part_duplicates(
        staging.write(
            _map_by_part(trimmed, search.first_documents, _FIRST_OCCURRENCES_SCHEMA)
        )
    )

    candidates = (
        fragments.filter("NOT crowded")
        .union(trimmed)
        .unionByName(cross_part_duplicates, True)
    )
    waves = [
        candidates.filter(F.pmod("part", F.lit(_NUM_WAVES)) == wave)
        for wave in range(_NUM_WAVES)
    ]
    spans = [
        lasting.write(_map_by_part(wave, search.repeated_spans, _SPANS_SCHEMA))
        for wave in waves
    ]
    staging.drop(docs.sparkSession)
    deduplicated = blocks.map(
        _remove_byte_spans, _RESULT_SCHEMA, reduce(DataFrame.union, spans)
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


@dataclass(frozen=True)
class _RepeatedBytesSearch:
    """The per-block and per-part passes of the duplicate search."""

    window: int
    part_fragments: int

    def anchors(self, block: Block) -> Grams:
        return self._weighed(split_into_fragments(block.docs["text"], self.window))

    def shared_fragments(self, block: Block) -> Columns:
        fragments = split_into_fragments(block.docs["text"], self.window)
        anchors = self._weighed(fragments)
        totals = block.totals("anchors", anchors)
        is_shared = totals > anchors.own_counts(fragments.owners)
        starts = fragments.starts[is_shared]
        n_parts = -(-totals[is_shared] // self.part_fragments)
        salts = hashing.salted(hashing.mix(starts.astype(np.uint64)), block.number)
        doc_ids = block.docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        return {
            "part": (anchors.keys[is_shared] + salts % n_parts.astype(np.uint64)).view(
                np.int64
            ),
            "crowded": n_parts > 1,
            "block": np.full(len(starts), block.number),
            "start": starts,
            "doc_id": doc_ids[fragments.owners[is_shared]],
            "bytes": copy_spans(fragments.data, starts, fragments.lengths[is_shared]),
        }

    def windows(self, fragments: Block) -> Grams:
        data, starts, _ = self._windows(fragments)
        return Grams.of(hashing.mix(data + np.uint64(1)), starts, starts + self.window)

    def trim(self, fragments: Block) -> Columns:
        """Trim the fragments to the runs of windows that occur more than once."""
        data, starts, bounds = self._windows(fragments)
        is_repeated = fragments.totals("windows", self.windows(fragments)) > 1
        run_starts, run_ends, run_bounds = ragged.runs(is_repeated, bounds)
        row_indices = ragged.owners(run_bounds)
        rows = fragments.docs.drop_columns("text").take(row_indices)
        return {
            **dict(zip(rows.column_names, rows.columns)),
            "start": rows["start"].to_numpy() + run_starts - bounds[row_indices],
            "bytes": copy_spans(
                data, starts[run_starts], run_ends - run_starts + self.window - 1
            ),
        }

    def first_documents(self, fragments: pa.RecordBatch) -> Columns:
        """Return each part's distinct windows, each with its minimum ``doc_id`` in that part."""
        index = _FragmentIndex(fragments, self.window)
        row_indices = ragged.owners(index.window_bounds)
        windows = {
            "part": fragments["part"].take(row_indices),
            "doc_id": fragments["doc_id"].take(row_indices),
            "place": index.suffixes.least_among_equals(np.arange(len(index.data)))[
                index.windows
            ],
        }
        grouped = pa.table(windows).group_by(["part", "place"], use_threads=False)
        first_occurrences = grouped.aggregate([("doc_id", "min")])
        positions = first_occurrences["place"].to_numpy()
        return {
            "part": first_occurrences["part"].to_numpy(),
            "doc_id": first_occurrences["doc_id_min"].to_numpy(),
            "bytes": copy_spans(
                index.data, positions, np.full(len(positions), self.window)
            ),
        }

    def repeated_spans(self, fragments: pa.RecordBatch) -> Columns:
        """Return the block-relative spans of windows that also occur in an earlier document."""
        index = _FragmentIndex(fragments, self.window)
        doc_ids = fragments["doc_id"].to_numpy()
        is_repeated = index.first_ids(doc_ids) < np.repeat(
            doc_ids, np.diff(index.window_bounds)
        )
        run_starts, run_ends, run_bounds = ragged.runs(is_repeated, index.window_bounds)
        row_indices = ragged.owners(run_bounds)
        offsets = (
            fragments["start"].take(row_indices).to_numpy()
            - index.window_bounds[row_indices]
        )
        return {
            "block": fragments["block"].take(row_indices),
            "start": run_starts + offsets,
            "end": run_ends + offsets + self.window - 1,
        }

    def _windows(self, fragments: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fragment bytes, the window starts, and per-fragment bounds into the starts."""
        data, bounds = ragged.unpack(fragments.docs["text"])
        counts = np.diff(bounds) - self.window + 1
        return (
            data,
            ragged.concat_ranges(bounds[:-1], counts),
            ragged.bounds_from_lengths(counts),
        )

    def _weighed(self, fragments: Fragments) -> Grams:
        """Weight anchors by fragment length. Only periodic text produces weights above 1."""
        weights = -(-fragments.lengths // (2 * self.window))
        return Grams(fragments.anchors, hashing.mix(fragments.anchors), weights)


class _FragmentIndex:
    """A suffix array over deduplicated fragments. ``windows`` holds each window's start offset."""

    def __init__(self, fragments: pa.RecordBatch, window: int):
        encoded = fragments["bytes"].dictionary_encode()
        self.data, bounds = ragged.unpack(encoded.dictionary)
        self.suffixes = SuffixArray(self.data, bounds, window)
        self._strings = encoded.indices.to_numpy()
        self._lengths = np.diff(bounds)
        counts = self._lengths[self._strings] - window + 1
        self.windows = ragged.concat_ranges(bounds[self._strings], counts)
        self.window_bounds = ragged.bounds_from_lengths(counts)

    def first_ids(self, doc_ids: np.ndarray) -> np.ndarray:
        """For each window, return the minimum document id of the fragments that contain it."""
        min_id_by_string = np.full(len(self._lengths), _MAX_DOC_ID)
        np.minimum.at(min_id_by_string, self._strings, doc_ids)
        return self.suffixes.least_among_equals(
            np.repeat(min_id_by_string, self._lengths)
        )[self.windows]


def _map_by_part(
    fragments: DataFrame, compute: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``compute`` to the fragments in batches of a few complete parts."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_parts(batches):
            bounds = hashing.find_run_bounds(batch["part"].to_numpy())
            sizes = pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64)
            for part_range in cut(ragged.row_sums(sizes, bounds), _SUFFIX_ARRAY_BYTES):
                chunk = batch[bounds[part_range.start] : bounds[part_range.stop]]
                yield pa.record_batch(compute(chunk), schema=schema)

    sorted_fragments = (
        fragments.drop("crowded").repartition("part").sortWithinPartitions("part")
    )
    return sorted_fragments.mapInArrow(process_partition, ddl)


def _align_batches_to_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry the last part of each sorted batch over to the next, so that no part is split."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        if last_part_start := hashing.find_run_bounds(rows["part"].to_numpy())[-2]:
            yield rows[:last_part_start]
        carryover = [rows[last_part_start:]]
    yield from carryover


def _find_cross_part_duplicates(first_occurrences: DataFrame) -> DataFrame:
    """For each part, return the windows that another part has from an earlier document."""
    shared_windows = (
        first_occurrences.groupBy("bytes")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    duplicates = join_lookup(
        first_occurrences, shared_windows, ["bytes"], "part"
    ).filter("first_id < doc_id")
    return duplicates.select("part", F.col("first_id").alias("doc_id"), "bytes")


def _remove_byte_spans(block: Block) -> Columns:
    data, bounds = ragged.unpack(block.docs["text"])
    spans = (block.answers[name].to_numpy() for name in ("start", "end"))
    removed_mask = ragged.coverage_mask(*spans, len(data))
    starts, ends, span_bounds = ragged.runs(removed_mask, bounds)
    doc_offsets = bounds[ragged.owners(span_bounds)]
    n_removed = ragged.row_sums(ends - starts, span_bounds)
    return {
        "doc_id": block.docs["doc_id"],
        "kept": ragged.pack(
            data[~removed_mask], bounds - ragged.bounds_from_lengths(n_removed)
        ),
        "n_bytes": np.diff(bounds),
        "n_removed": n_removed,
        "removed": ragged.to_struct_list_array(
            span_bounds, start=starts - doc_offsets, end=ends - doc_offsets
        ),
    }
