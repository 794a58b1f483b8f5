"""Exact token counts for budgets and length limits, computed without materializing token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bpe import merging
from skyledger.llm.bpe.pieces import build_splitter, valid_utf8_text
from skyledger.llm.bpe.vocabulary import Vocabulary
from skyledger.llm.core import ragged
from skyledger.llm.core.batches import Columns, with_computed_columns
from skyledger.llm.core.documents import text_or_empty

TOKEN_LIMIT = 1024


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add ``n_tokens``, ``n_bytes``, and an ``over_limit`` flag for more than ``limit`` tokens.

    Each row, including duplicates, is counted independently and without truncation, regardless of
    its length or id. Null text is treated as empty, and a special token string counts as one token.
    Ties between equal pairs are resolved by merging the leftmost first. Other columns are passed
    through, or overwritten if they share a name with a new column. Empty input produces empty
    output.
    """
    splitter = build_splitter(vocabulary)
    cache = merging.PieceCache(lambda piece: merging.count_tokens(piece, vocabulary))

    def count_batch_tokens(texts: pa.Array) -> Columns:
        pieces, bounds = splitter.split(texts)
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array([cache[piece] for piece in distinct_pieces], np.int64)
        return {"n_tokens": ragged.row_sums(counts[encoded.indices.to_numpy()], bounds)}

    return with_computed_columns(
        docs, valid_utf8_text(), count_batch_tokens, "n_tokens long"
    ).withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "over_limit": F.col("n_tokens") > limit,
        }
    )
