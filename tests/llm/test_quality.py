"""Tests for the rule-ensemble quality classifier: held-out accuracy and correctness of its components."""

from random import Random

import numpy as np
import pytest

from callpulse.llm.learning import (
    fit_tree,
    sample_labelled_texts,
    fit_lasso_logistic,
    sigmoid,
)
from callpulse.llm.quality import fit_quality_rules, score_quality, with_text_statistics
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    labels,
    conflicting_columns_preserved,
    collect_sorted_rows,
    with_conflicting_columns,
    words,
)
from tests.test_plans import get_query_plan

# Functions that turn synthetic tokens into deliberately low-quality text.
TEXT_CORRUPTIONS = (
    " | ".join,
    lambda tokens: "!! ".join(tokens).upper(),
    "$$$ ".join,
    lambda tokens: " ".join(tokens[:1] * len(tokens)),
)


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    rng = Random(1)
    clean = [(f"{' '.join(words(rng, rng.randint(5, 200)))}.", 1) for _ in range(300)]
    corrupted = [
        (f"{corrupt(words(rng, rng.randint(5, 200)))}.", 0)
        for corrupt in TEXT_CORRUPTIONS * 25
    ]
    return rng.sample(clean + corrupted, 400)


@pytest.fixture(scope="module")
def model(spark, examples):
    labels_df = labels(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(examples[:300])]
    )
    return fit_quality_rules(
        documents(spark, [text for text, _ in examples]), labels_df
    )


def test_sparse_model_classifies_held_out_texts_and_scores_match_numpy(
    spark, examples, model
):
    scored_df = score_quality(
        with_text_statistics(documents(spark, [text for text, _ in examples[300:]])),
        model,
    )
    rows = collect_sorted_rows(scored_df)
    assert [int(row["score"] >= 0.5) for row in rows] == [
        label for _, label in examples[300:]
    ]
    assert 0 < len(model.describe()) <= 20

    features = np.array([list(row["statistics"].values()) for row in rows])
    terms = [
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.rules.items()
    ]
    assert [row["score"] for row in rows] == pytest.approx(
        sigmoid(model.intercept + sum(terms))
    )
    assert "Python" not in get_query_plan(scored_df)


def test_scores_edge_case_rows(spark, model):
    long_text = " ".join(words(Random(2), 100_000))
    docs_df = documents(
        spark,
        [None, "", long_text, long_text, long_text + " $$$" * 200_000],
        [0, 1, 2, 2, None],
    )
    rows = collect_sorted_rows(
        score_quality(with_conflicting_columns(docs_df, "score"), model)
    )
    null_score, empty_score, clean_score, duplicate_score, corrupted_suffix_score = (
        row["score"] for row in rows
    )
    assert 0 <= null_score == empty_score <= 1
    assert corrupted_suffix_score < 0.5 < clean_score == duplicate_score
    assert conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.75)]
)
def test_falls_back_to_smoothed_prior_without_both_classes(spark, known, score):
    docs_df = documents(spark, ["a", "b b", None])
    model = fit_quality_rules(docs_df, labels(spark, known))
    assert [
        row["score"] for row in collect_sorted_rows(score_quality(docs_df, model))
    ] == pytest.approx([score] * 3)
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_sampling_resolves_duplicate_labels_by_majority_vote_and_respects_limit(spark):
    docs_df = documents(spark, ["b", "a", None, "c", "d"], [0, 0, 1, 2, None])
    labels_df = labels(
        spark, [(0, 0), (0, 1), (1, 0), (1, 0), (1, 1), (2, None), (None, 1), (9, 1)]
    )
    assert collect_sorted_tuples(sample_labelled_texts(docs_df, labels_df, 10)) == [
        (0, "a", 1),
        (1, "", 0),
    ]
    assert sample_labelled_texts(docs_df, labels_df, 1).count() == 1


def test_tree_learns_conjunction_and_lists_decision_paths():
    features = np.array([[a, b] for a in range(4) for b in range(4)], float)
    targets = ((features[:, 0] > 1) & (features[:, 1] <= 2)).astype(float)
    tree = fit_tree(features, targets, depth=3)
    assert (tree.predict(features) == targets).all()
    assert ((0, True, 1.5), (1, False, 2.5)) in list(tree.paths())


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 2, (500, 12))
    targets = (
        rng.random(500) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(int)
    weights, intercept = fit_lasso_logistic(features, targets, penalty=0.03)
    residuals = targets - sigmoid(features @ weights + intercept)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *(residuals @ features[:, :2] / 500)] == pytest.approx(
        [0, 0.03, -0.03], abs=1e-3
    )
    assert np.abs(residuals @ features[:, 2:] / 500).max() <= 0.03
