"""Term-distribution divergence between the sources of a language, and their most distinctive terms.

A single ``bytes.translate`` lowercases a text and replaces its separators with spaces,
``bytes.split`` tokenises it, and a ``Counter`` per document yields both term frequency and document
frequency. Only these sparse counts are shuffled. A *group* is a (language, source) pair.

The distance is the triangular discrimination between smoothed relative frequencies in parts per
billion. All arithmetic uses integers, so results do not depend on summation order.
"""

from collections import Counter
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.core.batches import arrow_schema, slice_by_bytes
from skyledger.llm.core.staging import Staging
from skyledger.operators.joins import join_lookup

MIN_DOCUMENT_FREQUENCY = 10
TOP_TERMS = 10
# Approximate sources per tile and terms per shard. Each task compares two tiles over one shard.
TILE_SOURCES, SHARD_TERMS = 256, 4096

_WHOLE, _PSEUDO_COUNT = 1_000_000_000, 2
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in ascii_letters else ord(" ")
    for byte in range(256)
).lower()
_GROUP_KEYS = ["lang", "source"]
_COUNTS_SCHEMA = "lang string, source string, term string, n long, documents long"
_DISTANCES_SCHEMA = "lang string, one string, other string, value long"
_COMBINE_BUFFER_BYTES = 16 << 20
_ROWS_PER_BATCH = 50_000


def source_divergence(
    docs: DataFrame,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
    top_terms: int = TOP_TERMS,
    tile_sources: int = TILE_SOURCES,
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Compare each source with the others in its language. ``docs`` needs ``lang`` and ``source``.

    A language's vocabulary is the terms that occur in at least ``min_doc_freq`` of its documents.
    The result has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part``
    is ``pair``, the items are all the other sources, with their distance over the vocabulary. Where
    it is ``term``, they are the ``top_terms`` most overrepresented in the source relative to its
    language. Rank 1 is the largest value, and ties are broken by the item's UTF-8 bytes.

    A null text, language or source is treated as the empty string. A group with no terms has a
    uniform distribution, and all distances are 0 in a language with an empty vocabulary. Long texts
    are not truncated, and duplicate rows are each counted. Empty input gives empty output, and
    other columns, including ``doc_id``, are ignored. ``tile_sources`` and ``shard_terms`` bound the
    memory used per task and do not affect the result.
    """
    staging = Staging("divergence")
    term_window = Window.partitionBy("lang", "term")
    vocab_counts = staging.write(
        term_counts(docs)
        .withColumn("n_in_lang", F.sum("n").over(term_window))
        .withColumn("documents", F.sum("documents").over(term_window))
        .filter(F.col("documents") >= min_doc_freq)
    )
    groups = staging.write(_compute_group_sizes(docs, vocab_counts))
    term_freqs = join_lookup(vocab_counts, groups, _GROUP_KEYS, "term").withColumn(
        "p", _scaled_frequency("n", "size")
    )

    overrepresented = term_freqs.withColumn(
        "q", _scaled_frequency("n_in_lang", "lang_size")
    ).filter("p > q")
    term_scores = overrepresented.selectExpr(
        *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )
    distances = _compute_distances(term_freqs, groups, tile_sources, shard_terms)
    top_ranked_terms = _rank_items(term_scores, "term").filter(
        F.col("rank") <= top_terms
    )
    return staging.supersede(_rank_items(distances, "pair").union(top_ranked_terms))


def term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and ``documents`` for each ``lang``, ``source`` and ``term``.

    A term is a run of lowercased ASCII letters and non-ASCII characters. Nulls, duplicates and
    other edge cases are handled as in :func:`source_divergence`.
    """
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in slice_by_bytes(batch["text"], _COMBINE_BUFFER_BYTES):
                chunk = batch[chunk_slice]
                counts = pa.concat_tables(
                    _count_terms(chunk[sub_slice])
                    for sub_slice in slice_by_bytes(chunk["text"])
                )
                yield from _sum_counts(counts).cast(schema).to_batches(_ROWS_PER_BATCH)

    cleaned = docs.select(
        *map(_clean_string_column, _GROUP_KEYS),
        _clean_string_column("text").cast("binary").alias("text"),
    )
    by_term = cleaned.mapInArrow(count_partition, _COUNTS_SCHEMA).groupBy(
        *_GROUP_KEYS, "term"
    )
    return by_term.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _clean_string_column(name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    terms, occurrences, lengths = [], [], []
    for text in docs["text"].to_pylist():
        counter = Counter(text.translate(_TERM_TRANSLATION_TABLE).split())
        terms += counter.keys()
        occurrences += counter.values()
        lengths.append(len(counter))
    doc_indices = np.repeat(np.arange(len(docs)), lengths)
    by_document = {
        **{name: docs[name].take(doc_indices) for name in _GROUP_KEYS},
        "term": pa.array(terms, pa.binary()),
        "n": np.array(occurrences, np.int64),
        "documents": np.ones(len(terms), np.int64),
    }
    return _sum_counts(pa.table(by_document))


def _sum_counts(counts: pa.Table) -> pa.Table:
    by_term = counts.group_by([*_GROUP_KEYS, "term"], use_threads=False)
    sums = by_term.aggregate([("n", "sum"), ("documents", "sum")])
    return sums.rename_columns({"n_sum": "n", "documents_sum": "documents"})


def _compute_group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Compute each group's ``size`` in in-vocabulary tokens, along with per-language totals.

    The totals are the token count ``lang_size``, ``n_sources`` and the vocabulary size ``n_terms``.
    """
    sizes = kept.groupBy(*_GROUP_KEYS).agg(F.sum("n").alias("size"))
    vocab_sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    lang_window = Window.partitionBy("lang")
    return (
        docs.select(*map(_clean_string_column, _GROUP_KEYS))
        .distinct()
        .join(sizes, _GROUP_KEYS, "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
        .withColumn("lang_size", F.sum("size").over(lang_window))
        .withColumn("n_sources", F.count("*").over(lang_window))
    )


def _scaled_frequency(count_expr: str, total_expr: str) -> Column:
    """Return the smoothed relative frequency in parts per billion.

    The product is computed as a decimal because a long overflows at about ten billion occurrences.
    """
    numerator = f"CAST({count_expr} + {_PSEUDO_COUNT} AS DECIMAL(20, 0)) * {_WHOLE}"
    return F.expr(f"1 + {numerator} div ({total_expr} + {_PSEUDO_COUNT} * n_terms)")


def _compute_distances(
    term_freqs: DataFrame, groups: DataFrame, tile_sources: int, shard_terms: int
) -> DataFrame:
    """Compute each group's distance to every other source (``item``) in its language.

    Partial distances are summed over cells of bounded size, one per tile pair and term shard. A
    cell receives the frequencies of the terms its sources use, plus one null-term row per source
    with the default frequency for terms that the source does not use.
    """
    n_tiles = F.ceil(F.col("n_sources") / tile_sources)
    n_shards = F.greatest(F.ceil(F.col("n_terms") / shard_terms), F.lit(1))
    observed = term_freqs.withColumn("shard", F.pmod(F.xxhash64("term"), n_shards))
    defaults = groups.withColumn(
        "p", F.when(F.col("n_terms") > 0, _scaled_frequency("0", "size")).otherwise(1)
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))
    cells = (
        observed.unionByName(defaults, allowMissingColumns=True)
        .withColumn("tile", F.pmod(F.xxhash64("source"), n_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .select(*_GROUP_KEYS, "shard", "low", "high", "tile", "n_terms", "term", "p")
        .groupBy("lang", "shard", "low", "high")
    )
    schema = arrow_schema(_DISTANCES_SCHEMA)
    return (
        cells.applyInArrow(
            lambda cell: _compare_sources(cell).cast(schema), _DISTANCES_SCHEMA
        )
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
        )
    )


def _compare_sources(cell: pa.Table) -> pa.Table:
    """Compute the partial distance for each pair of sources in a cell.

    Shard 0 adds a baseline that treats every term as absent from both sources. Each shard then
    corrects that baseline for its own terms.
    """
    sources = cell.filter(cell["term"].is_null()).sort_by("source")
    observed = cell.drop_null()
    terms = observed["term"].combine_chunks().dictionary_encode()
    default_freqs = sources["p"].to_numpy()
    tiles = sources["tile"].to_numpy()
    freqs = np.repeat(default_freqs[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(
        observed["source"], sources["source"].combine_chunks()
    ).to_numpy()
    freqs[source_indices, terms.indices.to_numpy()] = observed["p"].to_numpy()

    (key,) = cell.slice(0, 1).to_pylist()
    left, right = np.triu_indices(len(sources), 1)
    in_tile_pair = tiles[left] + tiles[right] == key["low"] + key["high"]
    left = left[in_tile_pair]
    right = right[in_tile_pair]
    n_absent = key["n_terms"] * (key["shard"] == 0) - freqs.shape[1]
    distances = n_absent * _triangular_discrimination(
        default_freqs[left], default_freqs[right]
    )
    for pair_index, (i, j) in enumerate(zip(left, right)):
        distances[pair_index] += _triangular_discrimination(freqs[i], freqs[j]).sum()
    return pa.table(
        {
            "lang": sources["lang"].take(left),
            "one": sources["source"].take(left),
            "other": sources["source"].take(right),
            "value": distances,
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
