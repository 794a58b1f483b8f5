"""Queries that run each text operator on a dataset folder with its production parameters.

The folder contains the ``documents``, ``labels`` and ``conversations`` tables, each stored as
``NAME.parquet``. When an operator's output is as large as the corpus, the query returns a digest
of that output instead.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import Query
from skyledger.llm import (
    chat,
    divergence,
    exact_dedup,
    language_model,
    mixing,
    quality,
    substrings,
)
from skyledger.llm.alignment.counts import count_links
from skyledger.llm.alignment.overlaps import align_tokens
from skyledger.llm.alignment.tokenizers import (
    load_bpe_tokenizer,
    load_sentencepiece_tokenizer,
)
from skyledger.llm.bpe import counting, encoding
from skyledger.llm.bpe.vocabulary import load_vocabulary
from skyledger.llm.core.documents import WHITESPACE_PATTERN, is_held_out
from skyledger.llm.core.staging import Staging
from skyledger.llm.similarity import join
from skyledger.llm.suffixes.dedup import remove_repeated_bytes
from skyledger.llm.toxicity import scoring

LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sql_definition(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over the dataset's tables, or None if there is none."""
    sql_file = resources.files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ only in whitespace and flag the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder)).drop(
        "text_hash"
    )


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and of the decoded text."""
    docs = read_table(spark, folder).select("doc_id", "text")
    return encoding.encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, and its result and violations under the current policy."""
    metrics = quality.with_quality_metrics(
        read_table(spark, folder).select("doc_id", "text")
    )
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        quality.CURRENT_POLICY.violations().alias("violations"),
        "policy_version",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations for training, dropping those that are snapshots of another."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length in bytes and in tokens."""
    docs = read_table(spark, folder).select("doc_id", "text")
    counts = counting.with_token_counts(docs, load_vocabulary())
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    staging = Staging("passages")
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, folder), lasting=staging
    )
    digest = _sha256(F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " "))).alias(
        "kept_sha256"
    )
    return staging.supersede(cleaned.select("doc_id", "n_words", "n_removed", digest))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, folder)
    return language_model.score_documents(
        docs, is_held_out(LANGUAGE_MODEL_FOLDS)
    ).scores


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled amount and curriculum positions, ordered by first use."""
    plan = mixing.plan_mix(read_table(spark, folder), carry=["doc_id"])
    rows = plan.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return rows.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return join.find_near_duplicates(read_table(spark, folder)).drop("text_hash")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    docs = read_table(spark, folder).select("doc_id", "text")
    held_out = is_held_out(TOXICITY_FOLDS)
    model = scoring.train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = scoring.with_toxicity_scores(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its overrepresented terms."""
    return divergence.source_divergence(read_table(spark, folder))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' tokens in each document and score the alignment links by frequency."""
    tokenizers = load_bpe_tokenizer(), load_sentencepiece_tokenizer()
    aligned = align_tokens(read_table(spark, folder), *tokenizers, details=["groups"])
    digest = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    scored = count_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).documents
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document and hash the remainder."""
    staging = Staging("suffixes")
    digests = remove_repeated_bytes(read_table(spark, folder), lasting=staging).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )
    return staging.supersede(digests)


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
