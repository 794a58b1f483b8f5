"""Tests for CRF inference against brute-force enumeration, and toxicity scoring on unseen text."""

import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.core.documents import is_held_out
from skyledger.llm.toxicity.chain import forward_backward, minimise_lbfgs
from skyledger.llm.toxicity.model import Tagger
from skyledger.llm.toxicity.scoring import (
    load_toxicity_model,
    save_toxicity_model,
    train_toxicity_model,
    with_toxicity_scores,
)
from skyledger.llm.toxicity.tokens import features, tokenise
from tests.comparison import get_sample_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)

# Made-up insults for the tests.
INSULTS = ("grolfax", "snerkle", "zübbish")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for n in range(300):
        words = generate_text(n, rng.randint(20, 120)).split()
        for _ in range(rng.randint(2, 4) if n < 60 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((n, " ".join(words)))
    duplicates = [(-n, "grolfax quietly bystanding snerkle") for n in range(1, 40)]
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id, _ in rows + duplicates]
    edge_case_labels = [(None, 1), (70, None), (5, 0), (5, 1), (10**6, 1)]
    return train_toxicity_model(
        documents(spark, rows + duplicates),
        labels(spark, label_rows + edge_case_labels),
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.floats(-9, 9), st.floats(-9, 9)), min_size=1, max_size=9))
def test_marginals_match_brute_force_enumeration(chain):
    emissions = np.array(chain)[:, 0]
    transitions = np.array(chain)[1:, 1]
    tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
    toxic_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ emissions + toxic_pairs @ transitions)
    actual = forward_backward(emissions, transitions)
    assert actual.log_partition == pytest.approx(np.log(weights.sum()))
    np.testing.assert_allclose(actual.toxic, weights @ tag_sequences / weights.sum())
    np.testing.assert_allclose(actual.both, weights @ toxic_pairs / weights.sum())


def test_lbfgs_minimises_ill_conditioned_quadratic():
    scales = np.array([1.0, 50.0, 2000.0])
    centre = np.array([7.0, -2.0, 0.5])
    solution = minimise_lbfgs(
        lambda x: (scales @ (x - centre) ** 2, 2 * scales * (x - centre)), np.zeros(3)
    )
    assert solution == pytest.approx(centre, abs=0.01)


def test_spans_are_code_point_offsets_into_original_text(spark, model):
    text = f"İẞ😀 “Grolfax ZÜBBISH”, {generate_text(900, 30)} snerkle!"
    row = with_toxicity_scores(
        documents(spark, [(1, "é"), (2, text)]).coalesce(1), model
    ).tail(1)[0]
    assert [text[start:end] for start, end in row.spans] == [
        "Grolfax ZÜBBISH",
        "snerkle",
    ]
    assert row.predicted == 1


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(901, 20_000) + " grolfax so" * 200
    row = with_toxicity_scores(documents(spark, [(1, text)]), model).first()
    assert (row.predicted, len(row.spans)) == (1, 200)


def test_passage_score_is_not_diluted_by_surrounding_clean_text(spark, model):
    passage = f"grolfax {generate_text(903, 20)} snerkle zübbish"
    clean = generate_text(904, 10_000)
    docs = documents(
        spark, [(1, passage), (2, f"{clean} {passage} {clean}"), (3, clean)]
    )
    passage_row, padded_row, clean_row = sorted(
        with_toxicity_scores(docs, model).collect()
    )
    assert passage_row.passage_score == pytest.approx(passage_row.score)
    assert clean_row.passage_score < 0.5 < padded_row.passage_score
    assert padded_row.passage_score == pytest.approx(passage_row.score, abs=0.05)


def test_score_matches_brute_force_computation_from_weights(spark, model):
    text = f"grolfax snerkle {generate_text(905, 6)} zübbish"
    *weights, bias, transition = model.tagger.weights
    weight_by_feature = dict(zip(model.tagger.known, weights))
    token_features = features(tokenise(pa.array([text]))).T
    emissions = [
        bias + sum(weight_by_feature.get(feature, 0) for feature in token)
        for token in token_features
    ]
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    potentials = np.exp(
        tag_sequences @ emissions
        + transition * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
    )
    toxic_mass = ((potentials @ tag_sequences / potentials.sum()) ** 2).sum()
    logit = model.calibration @ [1, np.log1p(toxic_mass), np.log1p(9 / 1000)]
    actual = with_toxicity_scores(documents(spark, [(1, text)]), model).first().score
    assert actual == pytest.approx(1 / (1 + np.exp(-logit)))


def test_training_does_not_deduplicate_distinct_texts_with_shared_footer(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {generate_text(999, 60)}")
        for doc_id in range(30)
    ]
    duplicates = [(30, rows[0][1].upper()), (31, rows[0][1])]
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(32)])
    with patch.object(Tagger, "fit", wraps=Tagger.fit) as fit_spy:
        train_toxicity_model(documents(spark, rows + duplicates), labels_df)
    assert len(fit_spy.call_args.args[0].counts) == 31


def test_context_distinguishes_toxic_and_benign_uses_of_same_word(spark):
    rows = [
        (n, f"{'you' if n % 2 else 'pet'} snerkle {generate_text(n, 30)}")
        for n in range(60)
    ]
    spans_df = spark.createDataFrame(
        [(n, 4, 11) for n in range(1, 60, 2)], ["doc_id", "start", "end"]
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    model = train_toxicity_model(documents(spark, rows), labels_df, spans=spans_df)
    scored_df = with_toxicity_scores(
        documents(spark, [(1, "my pet snerkle likes you snerkle")]), model
    )
    assert scored_df.first().spans == [(25, 32)]


def test_edge_case_rows_and_words_cooccurring_with_insults_are_not_flagged(
    spark, model
):
    rows = [*make_edge_case_rows(), (20, "quietly bystanding quietly bystanding")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "spans")
    scored_rows = with_toxicity_scores(docs, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score < 0.5 and not row.predicted and not row.spans
        for row in scored_rows
    )


@pytest.mark.parametrize("marks", [[], [(1, 0), (4, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, marks):
    docs = documents(spark, make_edge_case_rows())
    model = train_toxicity_model(docs, labels(spark, marks))
    assert with_toxicity_scores(docs, model).filter("NOT score < 0.5").isEmpty()


def test_span_annotations_distinguish_insult_from_cooccurring_word(spark):
    prefix = "İẞ😀 dearest "
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(20, 60)]
    rows += [
        (doc_id, f"{prefix}grolfax {generate_text(doc_id, 40)}") for doc_id in range(20)
    ]
    span_rows = [(doc_id, len(prefix), len(prefix) + 7) for doc_id in range(20)]
    edge_case_spans = [
        span_rows[0],
        (1, None, 9),
        (2, 9, 4),
        (3, -5, -1),
        (4, 10**9, 2**62),
        (None, 0, 9),
    ]
    model = train_toxicity_model(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id < 20)) for doc_id in range(60)]),
        spans=spark.createDataFrame(
            span_rows + edge_case_spans, "doc_id long, start long, end long"
        ),
    )
    text = f"dearest {generate_text(902, 30)} dearest Grolfax."
    row = with_toxicity_scores(documents(spark, [(1, text)]), model).first()
    assert ([text[start:end] for start, end in row.spans], row.predicted) == (
        ["Grolfax"],
        1,
    )


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, [(1, "snerkle, you grolfax"), (2, None)])
    path = str(tmp_path / "model")
    save_toxicity_model(spark, model, path)
    loaded = load_toxicity_model(spark, path)
    assert (
        with_toxicity_scores(docs, loaded).collect()
        == with_toxicity_scores(docs, model).collect()
    )


def test_recall_and_precision_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labels_df = queries.read_table(spark, folder, "labels")
    outcomes = collect_tuples(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    queries.read_table(spark, folder).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = queries.read_table(spark, folder, "labels")
    flipped_label = labels_df["toxic"].bitwiseXOR(
        is_held_out(queries.TOXICITY_FOLDS).cast("int")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_scores, flipped_scores = (
        sorted(queries.toxicity_scores(spark, path).select("doc_id", "score").collect())
        for path in (folder, str(tmp_path))
    )
    np.testing.assert_allclose(baseline_scores, flipped_scores)
