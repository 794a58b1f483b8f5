"""Train a toxicity model on a bounded sample of labelled documents and score the full corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.core.batches import with_computed_columns
from skyledger.llm.core.documents import text_or_empty
from skyledger.llm.toxicity.model import Tagger, ToxicityModel
from skyledger.workspace import checkpoint

SAMPLE_DOCUMENTS_PER_CLASS = 4000
SAMPLE_BYTES_PER_CLASS = 4 << 20
DEDUP_SIMILARITY = 0.75

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PREDICTION_SCHEMA = f"score double, passage_score double, expected_toxic_words double, spans {_SPANS_TYPE}"


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = SAMPLE_DOCUMENTS_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
    spans: DataFrame | None = None,
    dedup_similarity: float = DEDUP_SIMILARITY,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Training uses whole texts, sampled by a hash of their ids, up to ``documents_per_class`` ids and
    ``bytes_per_class`` bytes per class. An id with conflicting labels is treated as toxic; null
    labels and null ids are ignored. Without examples of both classes, no word is predictive and
    scores only reflect the observed class; with empty inputs they favour non-toxic. Sampled texts
    with the same label may be deduplicated if their five-word shingle sets reach a Jaccard
    similarity of ``dedup_similarity``, as duplicate rows do. No other sampled text is dropped, and
    a threshold above 1 disables deduplication.

    ``spans`` optionally annotates toxic passages by ``doc_id``, ``start`` and ``end``, with offsets
    as in :func:`with_toxicity_scores`. In an annotated document, exactly the words that overlap a
    span are toxic; for other documents, token labels are derived from ``labels``. Empty and null
    spans are ignored.
    """
    doc_labels = checkpoint(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    toxic_fraction = (
        doc_labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    )
    sample = _sample_training_data(
        docs, doc_labels, spans, documents_per_class, bytes_per_class
    )
    texts = sample["text"].combine_chunks()
    sample_spans = sample["spans"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    return ToxicityModel.fit(
        texts, toxic, sample_spans, toxic_fraction, dedup_similarity
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model to a new Parquet directory so later runs can score without retraining."""
    arrays = {
        "known": model.tagger.known.view(np.int64),
        "weights": model.tagger.weights,
        "calibration": model.calibration,
    }
    row = pa.table({name: [values] for name, values in arrays.items()})
    spark.createDataFrame(row).write.parquet(path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by :func:`save_toxicity_model`."""
    row = spark.read.parquet(path).first()
    tagger = Tagger(
        np.array(row.known, np.int64).view(np.uint64), np.array(row.weights)
    )
    return ToxicityModel(tagger, np.array(row.calibration))


def with_toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``predicted``, ``expected_toxic_words`` and ``spans``.

    ``predicted`` is 1 when the score is at least 0.5. Spans are runs of words whose probability of
    being toxic exceeds 0.5, as zero-based, end-exclusive code point offsets. The score weighs toxic
    words against text length, as labels tend to, so a toxic passage can be diluted in a long text.
    ``passage_score`` catches this case: it is the score that the text's most toxic 200 consecutive
    words would get on their own.

    Scores depend only on the text, which is never truncated, so duplicate rows get the same score.
    Null text is treated as empty and scored as a text with no toxic words. Other columns are passed
    through, unless they share a name with an output column, in which case they are overwritten.
    Empty input gives empty output.
    """
    scored = with_computed_columns(
        docs, F.make_valid_utf8("text"), model.judge, _PREDICTION_SCHEMA
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_data(
    docs: DataFrame,
    doc_labels: DataFrame,
    spans: DataFrame | None,
    max_ids: int,
    max_bytes: int,
) -> pa.Table:
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    toxic_ids = doc_labels.filter("toxic").orderBy(*sort_keys).limit(max_ids)
    non_toxic_ids = doc_labels.filter("NOT toxic").orderBy(*sort_keys).limit(max_ids)
    within_budget = (
        texts.join(F.broadcast(toxic_ids.union(non_toxic_ids)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
        .withColumn(
            "spent",
            F.sum("bytes").over(Window.partitionBy("toxic").orderBy(*sort_keys)),
        )
        .filter(F.col("spent") <= max_bytes)
    )
    sample = texts.join(F.broadcast(within_budget), "doc_id").select(
        "doc_id", "text", "toxic"
    )
    if spans is None:
        sample = sample.withColumn("spans", F.lit(None).cast(_SPANS_TYPE))
    else:
        sample = sample.join(_collect_spans(spans, within_budget), "doc_id", "left")
    return sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _collect_spans(spans: DataFrame, sampled_docs: DataFrame) -> DataFrame:
    """Collect each sampled document's spans, one per start, so its byte size bounds their count."""
    start = F.col("start").cast("long")
    end = F.col("end").cast("long")
    return (
        spans.filter(start < end)
        .select("doc_id", F.greatest(start, F.lit(0)).alias("start"), end)
        .join(F.broadcast(sampled_docs), "doc_id")
        .filter(start < F.col("bytes"))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
