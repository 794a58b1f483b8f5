"""Encode texts to BPE token ids and decode them back.

Spark counts the pieces (pre-tokens) in the corpus. The most frequent are encoded once and compiled
into a lexicon that executors memory-map; the rest are encoded on demand. The lexicon's contents
affect only performance, never the resulting ids.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bpe import merging
from skyledger.llm.bpe.lexicon import Lexicon, compile_lexicon
from skyledger.llm.bpe.pieces import Splitter, build_splitter, valid_utf8_text
from skyledger.llm.bpe.vocabulary import Vocabulary
from skyledger.llm.core import ragged
from skyledger.llm.core.batches import Columns, slice_by_bytes, with_computed_columns
from skyledger.session import shuffle_partitions
from skyledger.sources import files
from skyledger.workspace import new_temp_path

MAX_LEXICON_PIECES = 100_000
MAX_LEXICON_PIECE_BYTES = 48

_IDS = "ids array<int>"
_DECODED = "decoded string"
_IDS_PER_PARTITION = 1 << 33


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_pieces: int = MAX_LEXICON_PIECES
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, without adding BOS or EOS tokens.

    Every row, including duplicates, is encoded independently and without truncation, regardless of
    its length or id. Null or empty text yields no ids, and special token strings map to their token
    ids. Ties between equal pairs merge leftmost first. Other columns are preserved, and an existing
    ``ids`` column is replaced. Empty input returns an empty DataFrame.
    """
    encode_batch = _make_encoder(docs, vocabulary, lexicon_pieces)
    return with_computed_columns(
        docs, valid_utf8_text(), lambda texts: {"ids": encode_batch(texts)}, _IDS
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into ``decoded``, replacing any existing column of that name.

    Special tokens are included in the output; null and out-of-vocabulary ids are skipped. Invalid
    UTF-8, such as from ids truncated mid-character, becomes U+FFFD. A null list decodes to an empty
    string. Every row is decoded independently and without truncation. Empty input returns an empty
    DataFrame.
    """
    decode_batch = _make_decoder(vocabulary)
    return with_computed_columns(
        df, "ids", lambda ids: {"decoded": decode_batch(ids)}, _DECODED
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_pieces: int = MAX_LEXICON_PIECES
) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encode_batch = _make_encoder(docs, vocabulary, lexicon_pieces)
    decode_batch = _make_decoder(vocabulary)

    def round_trip(texts: pa.Array) -> Columns:
        ids = encode_batch(texts)
        return {"ids": ids, "decoded": decode_batch(ids)}

    return with_computed_columns(
        docs, valid_utf8_text(), round_trip, f"{_IDS}, {_DECODED}"
    )


def _make_encoder(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_pieces: int
) -> Callable[[pa.Array], pa.Array]:
    splitter = build_splitter(vocabulary)
    cache = merging.PieceCache(lambda piece: merging.encode_piece(piece, vocabulary))
    frequent_pieces = find_frequent_pieces(docs, splitter, lexicon_pieces)
    cells = compile_lexicon(
        {piece: merging.encode_piece(piece, vocabulary) for piece in frequent_pieces}
    )
    spark = docs.sparkSession
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{new_temp_path(spark, 'lexicon')}/{file_name}"
    files.create_file(spark, path, cells.tobytes())
    spark.sparkContext.addFile(path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        pieces, bounds = splitter.split(texts)
        dict_encoded = pieces.dictionary_encode()
        lexicon_ids = Lexicon.mapped(SparkFiles.get(file_name)).look_up(
            dict_encoded.dictionary
        )
        misses = np.flatnonzero(lexicon_ids.value_lengths().to_numpy() == 0)
        fallback_ids = [
            cache[piece] for piece in np.asarray(dict_encoded.dictionary.take(misses))
        ]
        lookup_indices = np.arange(len(lexicon_ids))
        lookup_indices[misses] = len(lexicon_ids) + np.arange(len(misses))
        lookup_table = pa.concat_arrays(
            [lexicon_ids, pa.array(fallback_ids, lexicon_ids.type)]
        )
        piece_ids = lookup_table.take(lookup_indices[dict_encoded.indices.to_numpy()])
        return ragged.to_list_array(
            piece_ids.values, piece_ids.offsets.to_numpy()[bounds]
        )

    return encode_batch


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
    empty_token_id = len(tokens) - 1

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(empty_token_id).to_numpy()
        ids = np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
        data, offsets = ragged.unpack(tokens.take(ids))
        bounds = offsets[
            ragged.bounds_from_lengths(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = np.asarray(ragged.pack(data, bounds))
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    return decode_batch


def find_frequent_pieces(
    docs: DataFrame, splitter: Splitter, limit: int
) -> list[bytes]:
    """Return the corpus's ``limit`` most frequent pieces that are short enough for the lexicon."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            pieces = [
                splitter.split(texts[row_slice])[0]
                for row_slice in slice_by_bytes(texts)
            ]
            counts = pc.value_counts(pa.chunked_array(pieces, pa.binary()))
            yield pa.record_batch(counts.flatten(), ["piece", "n"])

    counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_pieces, "piece binary, n long"
    )
    # Hash partitioning spreads the top pieces evenly, so each partition only needs to contribute
    # roughly its share of the candidates.
    num_partitions = shuffle_partitions(docs.sparkSession)
    by_frequency = [F.desc("n"), "piece"]
    top_pieces = (
        counts.filter(F.length("piece") <= MAX_LEXICON_PIECE_BYTES)
        .repartition(num_partitions, "piece")
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions(*by_frequency)
        .withColumn("place", F.monotonically_increasing_id() % _IDS_PER_PARTITION)
        .filter(F.col("place") < 2 * limit // num_partitions + 20)
        .orderBy(*by_frequency)
        .limit(limit)
    )
    return top_pieces.toArrow()["piece"].to_pylist()
