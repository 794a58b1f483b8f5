"""Align two tokenizations of each text by byte offset, one batch at a time.

An as-of join within each document matches every token to the token on the other side that contains
its first byte. Two tokens overlap if and only if one starts inside the other, so joining in both
directions yields all overlapping pairs, called *links*. A link whose tokens end at the same offset
ends a *group*.

Long texts are split into *passages* at word boundaries, which are token boundaries on both sides.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.alignment.counts import LINK_COUNTS_TYPE, pack_link_counts
from skyledger.llm.alignment.tokenizers import Tokenizer
from skyledger.llm.core import ragged
from skyledger.llm.core.batches import (
    Columns,
    arrow_schema,
    slice_by_bytes,
    generate_unique_ids,
)

DETAIL_COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
}
_SUMMARY_SCHEMA = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, tally {LINK_COUNTS_TYPE}"
PASSAGE_BYTES = 1 << 20
# Matches a single space that is neither preceded by the last byte of the SentencePiece space marker
# nor followed by the first byte of a whitespace character.
_SINGLE_SPACE_PATTERN = re.compile(rb"[^ \x81]( )[^\x00-\x20\xc2\xe1-\xe3]")


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Tokenize each text, prefixed with a space, using both tokenizers and align the tokens.

    Returns one row per input row with ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, a
    packed ``tally`` for :func:`~skyledger.llm.alignment.counts.count_links`, and the requested
    ``details``: ``a_ids`` and ``b_ids``, ``links`` as sorted zero-based indices into those lists,
    and ``groups`` of ids formatted as ``a1,a2|b1;a3|b2,b3``. No shuffle is required.

    Null or empty texts have no tokens, nor do texts that fail to round-trip through either
    tokenizer. Special token strings are treated as plain text. Each row, including duplicates, is
    aligned independently and without truncation, regardless of its length or id. Empty input
    produces empty output, and other columns are ignored. ``passage_bytes`` limits memory use per
    task and does not affect the result.
    """
    ddl = ", ".join(
        [_SUMMARY_SCHEMA, *[f"{name} {DETAIL_COLUMN_TYPES[name]}" for name in details]]
    )
    schema = arrow_schema(ddl)

    def compute_columns(batch_id: int, texts: pa.Array) -> Columns:
        alignment = _BatchAlignment(texts, a, b)
        return alignment.summary(batch_id) | {
            name: getattr(alignment, name) for name in details
        }

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, chunk in zip(
            generate_unique_ids(), _isolate_long_texts(batches, passage_bytes)
        ):
            compute = partial(compute_columns, batch_id)
            texts = chunk["text"]
            columns = (
                compute(texts)
                if len(chunk) > 1
                else _compute_by_passage(texts, compute, passage_bytes)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns}, schema=schema)

    text = F.try_validate_utf8("text")
    prefixed_text = (
        F.when(text != "", F.concat(F.lit(" "), "text")).otherwise("").cast("binary")
    )
    return docs.select(
        F.col("doc_id").cast("long"), prefixed_text.alias("text")
    ).mapInArrow(align_partition, ddl)


def split_passages(text: bytes, min_bytes: int) -> Iterator[bytes]:
    """Split the text into passages that tokenize the same separately as they do together.

    Every passage except the last is at least ``min_bytes`` long.
    """
    start = 0
    while match := _SINGLE_SPACE_PATTERN.search(text, start + min_bytes - 1):
        yield text[start : match.start(1)]
        start = match.start(1)
    yield text[start:]


def _isolate_long_texts(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``target_bytes``, with any longer text in a batch of its own."""
    for chunk in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], target_bytes)
    ):
        last_is_oversized = pc.binary_length(chunk["text"][-1]).as_py() > target_bytes
        yield from filter(
            len, [chunk[:-1], chunk[-1:]] if last_is_oversized else [chunk]
        )


def _compute_by_passage(
    text: pa.Array, compute: Callable[[pa.Array], Columns], passage_bytes: int
) -> Columns:
    """Compute the output columns of a single text passage by passage, then merge the results."""
    passages = (
        pa.array([passage])
        for passage in split_passages(text[0].as_py(), passage_bytes)
    )
    results = pa.concat_batches(
        [pa.record_batch(compute(passage)) for passage in passages]
    )
    if not results["n_a"].to_numpy().all():
        return compute(pa.array([b""]))

    def concat_values(values: pa.Array, separator: str = "") -> pa.Array:
        return pc.binary_join(
            ragged.to_list_array(values, [0, len(values)]),
            pa.scalar(separator, values.type),
        )

    def merge_column(name: str, values: pa.Array) -> pa.Array:
        if name == "groups":
            return concat_values(values, ";")
        if name == "tally":
            batch_ids, pairs, counts = values.flatten()
            fields = [batch_ids[:1], concat_values(pairs), concat_values(counts)]
            return pa.StructArray.from_arrays(fields, fields=list(values.type))
        if name == "links":
            passage_indices = values.value_parent_indices().to_numpy()
            links = values.flatten()
            offsets = {
                side: ragged.bounds_from_lengths(results[f"n_{side}"].to_numpy())
                for side in "ab"
            }
            token_indices = {
                side: links.field(side).to_numpy() + offsets[side][passage_indices]
                for side in "ab"
            }
            return ragged.to_struct_list_array([0, len(links)], **token_indices)
        if name in DETAIL_COLUMN_TYPES:
            return ragged.to_list_array(values.flatten(), [0, len(values.flatten())])
        return pa.array([pc.sum(values).as_py()])

    return {name: merge_column(name, results[name]) for name in results.column_names}


class _BatchAlignment:
    """Token alignment for one batch. Token indices and byte offsets are relative to the batch."""

    def __init__(self, texts: pa.Array, a: Tokenizer, b: Tokenizer):
        a_ids, b_ids = a.encode(texts), b.encode(texts)
        is_lossless = pc.and_(
            pc.equal(_decode_to_bytes(a_ids, a), texts),
            pc.equal(_decode_to_bytes(b_ids, b), texts),
        )
        self.a_ids, self.b_ids = (
            _mask_id_lists(is_lossless, ids) for ids in (a_ids, b_ids)
        )
        self._a, self._b = _build_token_table(self.a_ids, a, "a"), _build_token_table(
            self.b_ids, b, "b"
        )

        a_to_b = pd.merge_asof(self._a, self._b, on="start", by="document")
        b_to_a = pd.merge_asof(self._b, self._a, on="start", by="document")
        is_duplicate = self._a["start"].to_numpy()[b_to_a["a"]] == b_to_a["start"]
        self._links = pd.concat([a_to_b, b_to_a[~is_duplicate]], ignore_index=True)
        self._closing = self._links.loc[self._links["a_end"] == self._links["b_end"]]

    def summary(self, batch_id: int) -> Columns:
        def count_per_document(df: pd.DataFrame) -> np.ndarray:
            return np.bincount(df["document"], minlength=len(self.a_ids))

        link_columns = (
            self._links[name].to_numpy() for name in ("document", "a_id", "b_id")
        )
        return {
            "n_a": count_per_document(self._a),
            "n_b": count_per_document(self._b),
            "n_groups": count_per_document(self._closing),
            "n_links": count_per_document(self._links),
            "tally": pack_link_counts(batch_id, len(self.a_ids), *link_columns),
        }

    @property
    def links(self) -> pa.Array:
        links = self._links.sort_values(["a", "b"])
        doc_indices = links["document"].to_numpy()
        return ragged.to_struct_list_array(
            np.searchsorted(doc_indices, np.arange(len(self.a_ids) + 1)),
            a=links["a"].to_numpy() - self.a_ids.offsets.to_numpy()[doc_indices],
            b=links["b"].to_numpy() - self.b_ids.offsets.to_numpy()[doc_indices],
        )

    @property
    def groups(self) -> pa.Array:
        """Serialize the groups by interleaving both sides' ids, each followed by its delimiter."""
        a_ends, b_ends = (np.sort(self._closing[side].to_numpy()) + 1 for side in "ab")
        a_sizes = np.diff(a_ends, prepend=0)
        b_sizes = np.diff(b_ends, prepend=0)
        ids = np.empty(len(self._a) + len(self._b), np.int32)
        ids[self._a["a"] + np.repeat(b_ends - b_sizes, a_sizes)] = self._a["a_id"]
        ids[self._b["b"] + np.repeat(a_ends, b_sizes)] = self._b["b_id"]

        bounds = self.a_ids.offsets.to_numpy() + self.b_ids.offsets.to_numpy()
        id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
        data, offsets = ragged.unpack(
            pc.binary_join_element_wise(id_strings, "", ",").take(ids)
        )
        data = data.copy()
        data[offsets[a_ends + b_ends - b_sizes] - 1] = ord("|")
        data[offsets[a_ends + b_ends] - 1] = ord(";")
        return pc.ascii_rtrim(ragged.pack(data, offsets[bounds]).view(pa.string()), ";")


def _decode_to_bytes(ids: pa.ListArray, tokenizer: Tokenizer) -> pa.Array:
    data, offsets = ragged.unpack(tokenizer.spellings.take(ids.values))
    return ragged.pack(data, offsets[ids.offsets.to_numpy()])


def _mask_id_lists(keep_mask: pa.Array, ids: pa.ListArray) -> pa.ListArray:
    lengths = pc.if_else(keep_mask, ids.value_lengths(), 0).to_numpy()
    return ragged.to_list_array(
        ids.filter(keep_mask).flatten(), ragged.bounds_from_lengths(lengths)
    )


def _build_token_table(
    ids: pa.ListArray, tokenizer: Tokenizer, side: str
) -> pd.DataFrame:
    flat_ids = ids.values.to_numpy()
    lengths = pc.binary_length(tokenizer.spellings).to_numpy()[flat_ids]
    ends = np.cumsum(lengths, dtype=np.int32)
    return pd.DataFrame(
        {
            "document": ids.value_parent_indices().to_numpy().astype(np.int32),
            "start": ends - lengths,
            side: np.arange(len(flat_ids), dtype=np.int32),
            f"{side}_id": flat_ids,
            f"{side}_end": ends,
        }
    )
