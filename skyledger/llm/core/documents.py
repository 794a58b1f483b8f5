"""Column expressions for documents, and filtering of documents by keep/drop decisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Return the number of words in the ``text`` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Null ids are held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(fold == 0, F.lit(True))


def document_key_columns() -> list[Column]:
    """Return ``doc_id`` and a ``text_hash`` that disambiguates duplicate or null ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it cannot collide."""
    return "work".ljust(1 + max(map(len, df.columns)), "_")


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id`` and ``text_hash`` marked ``kept`` in ``decisions``.

    Ties are broken by a hash of the other columns, so the result is deterministic. The keys are
    plain non-null columns, so the deduplication and the join share a single shuffle of the texts.
    """

    def select_join_keys(df: DataFrame, *extra_cols: str) -> DataFrame:
        null_aware_hash = F.xxhash64("text_hash", F.isnull("doc_id"))
        return df.select(
            F.zeroifnull("doc_id").alias("id"),
            null_aware_hash.alias("hash"),
            *extra_cols
        )

    dedup_window = Window.partitionBy("id", "hash").orderBy(
        F.xxhash64(F.col("doc").cast("string"))
    )
    return (
        select_join_keys(
            docs.select(*document_key_columns(), F.struct("*").alias("doc")), "doc"
        )
        .join(select_join_keys(decisions.filter("kept")), ["id", "hash"], "left_semi")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("doc.*")
    )
