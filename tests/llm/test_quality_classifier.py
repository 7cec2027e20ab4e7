import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lexmast.llm.quality_classifier import Ftrl, fit_quality_classifier, score_quality
from lexmast.llm.queries import quality_scores
from lexmast.session import create_small_df
from lexmast.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LABEL_SCHEMA = "doc_id long, quality int"


def in_order(doc_id):
    """Generate a text whose label depends only on word order; both classes use the same words."""
    return f"{generate_text(doc_id, 12)} {('news good', 'good news')[doc_id % 2]} {generate_text(-doc_id, 3)}"


@pytest.fixture(scope="module")
def course(spark):
    labels = create_small_df(spark, [(n, n % 2) for n in range(400)], LABEL_SCHEMA)
    return create_text_df(spark, map(in_order, range(500))), labels


@pytest.fixture(scope="module")
def model(course):
    return fit_quality_classifier(*course, examples_per_shard=150)


def test_ftrl_updates_match_published_formulas():
    ftrl = Ftrl(alpha=0.3, beta=1.0, l1=0.4, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((6, 2))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0.0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for _ in range(60):
        indices, values = rng.permutation(5)[:3], rng.random(3)
        label = int(0 in indices)
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
            )
            - label
        )
        for i, gradient in zip(indices, error * values):
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2
        ftrl.learn(state, indices, values, label)
    assert (
        ftrl.weights(state) == pytest.approx([compute_weight(i) for i in range(6)])
        and compute_weight(0) > 0
    )


def test_model_learns_word_order_with_sparse_weights(course, model):
    held_out_rows = collect_sorted_by_id(
        score_quality(course[0].where("doc_id >= 400"), model)
    )
    assert [round(row.score) for row in held_out_rows] == [0, 1] * 50
    assert np.mean(model.weights == 0) > 0.9


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, course, model
):
    docs, labels = course
    invalid_labels = create_small_df(
        spark, [(None, 1), (450, None), (451, 7), (9999, 1)], LABEL_SCHEMA
    )
    retrained_model = fit_quality_classifier(
        with_conflicting_columns(docs.union(docs).repartition(7), "label", "quality"),
        with_conflicting_columns(
            labels.union(labels).union(invalid_labels), "text", "label"
        ),
        examples_per_shard=150,
    )
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-6)


def test_training_respects_max_examples(course):
    single_example_model = fit_quality_classifier(*course, max_examples=1, epochs=1)
    assert (
        0
        < np.count_nonzero(single_example_model.weights)
        <= 2 * len(in_order(0).split())
    )


def test_edge_case_scores_match_sigmoid_of_dot_product(spark, model):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "good good good news",
        generate_text(0, 200_000) + " good news." * 100_000,
    ]
    result = score_quality(
        with_conflicting_columns(create_text_df(spark, texts), "score"), model
    )
    vectors = model.features.vectors(pa.array([text or "" for text in texts]))
    expected = [
        1 / (1 + math.exp(-model.weights[indices] @ values))
        for indices, values in vectors
    ]
    assert [row.score for row in collect_sorted_by_id(result)] == pytest.approx(
        expected
    ) and expected[-1] > 0.9
    assert "Exchange" not in get_physical_plan(result)


def test_scores_are_one_half_without_training_examples(spark, course):
    untrained_model = fit_quality_classifier(
        create_text_df(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.score for row in score_quality(course[0], untrained_model).collect()
    } == {0.5}
    assert score_quality(create_text_df(spark, []), untrained_model).count() == 0


def test_held_out_recall_is_high_for_both_classes(spark, data_dir):
    scored_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    recall = (
        (held_out["predicted"] == held_out["quality"])
        .groupby(held_out["quality"])
        .mean()
    )
    assert len(recall) == 2 and recall.min() > 0.9
