"""Pipeline that turns raw documents into token ids in training order.

Each stage takes a session, the previous stage's output and the dataset directory. All but the last
return the document columns, so any stage can be run, inspected or replaced independently. Extra
columns pass through those stages unchanged, even if their names collide with an operator's internal
columns. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import exact_dedup, mixing, quality
from skyledger.llm.bpe import encoding
from skyledger.llm.bpe.vocabulary import load_vocabulary
from skyledger.llm.core import documents
from skyledger.llm.queries import read_table
from skyledger.llm.similarity import join
from skyledger.session import build_session
from skyledger.workspace import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the current quality policy.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    no tie-breaking is needed. Null and blank texts are dropped; a null id or source has no effect.
    """
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on their full text, ignoring whitespace differences.

    Keeps the longest document, breaking ties by smallest id (nulls last). Identical rows collapse
    to one. Null and blank texts form a single duplicate group.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by full-text comparison, keeping the smallest id in each group.

    Null ids sort last, and identical rows collapse to one. Null and blank texts never match.
    """
    return join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents into training order, each at most twice.

    Files do not preserve row order, so each row gets a unique ``sequence`` number, overwriting any
    existing column of that name. Null counts as its own source, duplicate rows are sampled
    separately, and texts without words are never sampled.
    """
    training_order = mixing.build_training_order(mixing.plan_mix(docs))
    doc_with_sequence = F.col("doc").withField("sequence", F.col("sequence"))
    return training_order.select(doc_with_sequence.alias("doc")).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` and check that they decode back to the original text.

    Every row, including duplicates, is encoded independently and in full; null text yields no ids.
    The only input columns retained are ``doc_id`` and, if present, ``sequence`` and ``source``.
    """
    keep_cols = [
        name for name in ("sequence", "doc_id", "source") if name in docs.columns
    ]
    return encoding.encode_and_decode(
        docs.select(*keep_cols, "text"), load_vocabulary()
    ).select(
        *keep_cols,
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == documents.text_or_empty()).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir)
    scratch = ScratchTables("corpus")
    for _, stage in STAGES:
        docs = scratch.supersede(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids in training order."
    )
    parser.add_argument("dataset", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.dataset).write.parquet(options.output)
