"""Test model accuracy on held-out years and agreement with a closed-form solution. All texts are synthetic."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from callpulse.operators import joins
from callpulse.plans.models import queries
from callpulse.plans.models.imputation import impute_stress_scores
from callpulse.plans.models.tagger import labeled_texts, predict_topics
from callpulse.schema import PERIOD_COL, SCORE_COL
from callpulse.sources.workspace import materialize
from tests.build import INF, NAN, passage, table
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_tuples


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("Costs",), ("Staff",), ("Later",)], "topic string")


def filter_by_split(pdf: pd.DataFrame, split: str) -> pd.DataFrame:
    return pdf[pdf["data_split"] == split]


def test_tagger_beats_majority_class_baseline_on_test_split(spark, data_dir):
    result = queries.topic_tagger(spark, data_dir).toPandas()
    train = filter_by_split(result, "train")
    test = filter_by_split(result, "test")
    baseline_accuracy = (test["known_topic"] == train["known_topic"].mode()[0]).mean()
    assert (
        test["known_topic"] == test["predicted_topic"]
    ).mean() >= baseline_accuracy + 0.3


def test_tagger_predicts_training_label_for_every_row_from_text_only(
    spark, awkward_dir
):
    tagged_df = queries.topic_tagger(spark, awkward_dir)
    assert_same_rows(
        tagged_df.drop("predicted_topic", "confidence"),
        run_reference_query("labeled_texts", awkward_dir),
    )
    result = tagged_df.toPandas()
    assert (
        result["predicted_topic"]
        .isin(filter_by_split(result, "train")["known_topic"])
        .all()
    )
    assert result["confidence"].between(0, 1).all()
    assert (
        result.groupby("text")[["predicted_topic", "confidence"]].nunique() == 1
    ).all(axis=None)


def test_tagger_does_not_train_on_test_split(spark, catalog):
    rows = [
        passage(1, text="steel prices rose", tags=[("Costs", 0.9)]),
        passage(2, text="we hired engineers", tags=[("Staff", 1.0), ("Costs", 0.95)]),
        passage(
            3, text="Engineers, engineers!", period="2021 Q1", tags=[("Later", 1.0)]
        ),
        passage(
            4, text="1234 " * 5000 + "STEEL", tags=[("Staff", NAN), ("Unknown", 1.0)]
        ),
    ]
    assert collect_sorted_tuples(
        predict_topics(table(spark, rows), catalog),
        "id",
        "data_split",
        "predicted_topic",
    ) == [
        (1, "train", "Costs"),
        (2, "train", "Staff"),
        (3, "test", "Staff"),
        (4, "unlabeled", "Costs"),
    ]


def test_labeled_texts_partition_size_stays_bounded_as_input_grows(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_BYTES", 2000)
    duplicates = [passage(-1, tags=[("Costs", 0.95)])] * 3000 + [
        passage(-1, period="2021 Q1", tags=[("Staff", 1.0)])
    ]
    for row_count in (2000, 8000):
        rows = [passage(i, i, tags=[("Costs", 1.0)]) for i in range(row_count)]
        texts_df = labeled_texts(materialize(table(spark, rows + duplicates)), catalog)
        result = texts_df.withColumn("task", spark_partition_id()).toPandas()
        assert result.value_counts(["known_topic", "data_split"]).to_dict() == {
            ("Costs", "train"): row_count,
            ("Staff", "test"): 1,
        }
        assert result["task"].value_counts().max() < 400


def test_imputation_beats_mean_baseline_on_test_split(spark, data_dir):
    result = queries.stress_score_imputation(spark, data_dir).toPandas()
    train = filter_by_split(result, "train")
    test = filter_by_split(result, "test")
    residuals = test[SCORE_COL] - test["predicted_score"]
    baseline_residuals = test[SCORE_COL] - train[SCORE_COL].mean()
    assert np.linalg.norm(residuals) <= 0.9 * np.linalg.norm(baseline_residuals)


def test_imputation_learns_word_and_speaker_effects_from_train_split_only(spark):
    rng, rows = random.Random(1), []
    for i in range(2000):
        (text, word_effect), (speaker, speaker_effect) = rng.choice(
            [("fine", 0), ("worried", 2)]
        ), rng.choice([("a", 0), ("b", 1)])
        rows.append(
            passage(
                i, speaker=speaker, text=text, score=1.0 + word_effect + speaker_effect
            )
        )
    rows += [
        passage(-1, speaker="b", text="Worried!", score=NAN),
        passage(-2, speaker="b", text="fine", score=INF),
    ]
    rows += [passage(-3, speaker="a", text="fine", score=1e6, period="2021 Q1")]
    predictions = collect_sorted_tuples(
        impute_stress_scores(table(spark, rows)).where("id < 0"),
        "id",
        "predicted_score",
    )
    assert [score for _, score in predictions] == pytest.approx(
        [1.0, 2.0, 4.0], abs=0.1
    )


def test_models_learn_rare_words_in_large_vocabulary(spark, catalog):
    rng = random.Random(2)
    common_words = ["".join(letters) for letters in product("bdfgklmnprstv", repeat=3)]
    rows = [
        passage(
            n,
            text=" ".join(rng.sample(common_words, 100)),
            score=1.0,
            tags=[("Costs", 1.0)],
        )
        for n in range(2000)
    ]
    rows += [
        passage(
            n,
            text=" ".join(["quake", *rng.sample(common_words, 100)]),
            score=4.0,
            tags=None,
        )
        for n in range(2000, 2040)
    ]
    rows += [
        passage(3000 + n, text="zebra", score=None, tags=[("Staff", 1.0)])
        for n in range(3)
    ]
    rows += [
        passage(-1, text="quake", score=None, tags=None),
        passage(-2, text="zebra", score=None, tags=None),
    ]
    utterances_df = table(spark, rows)
    predictions = dict(
        collect_sorted_tuples(
            impute_stress_scores(utterances_df).where("id < 0"), "id", "predicted_score"
        )
    )
    assert predictions[-1] > predictions[-2] + 1
    assert collect_sorted_tuples(
        predict_topics(utterances_df, catalog).where("id = -2"), "predicted_topic"
    ) == [("Staff",)]


def test_models_fit_single_training_row_with_empty_text(spark, catalog):
    df = table(
        spark,
        [
            passage(1, text="", score=2.5, tags=[("Costs", 1.0)]),
            passage(2, score=None, tags=None),
        ],
    )
    assert (
        collect_sorted_tuples(
            predict_topics(df, catalog), "predicted_topic", "confidence"
        )
        == [("Costs", 1.0)] * 2
    )
    assert (
        collect_sorted_tuples(impute_stress_scores(df), "predicted_score")
        == [(2.5,)] * 2
    )


def test_predictions_are_null_without_training_rows(spark, catalog):
    df = table(spark, [passage(period="2022 Q1", tags=[("Costs", 1.0)])])
    assert collect_sorted_tuples(
        predict_topics(df, catalog), "data_split", "predicted_topic", "confidence"
    ) == [("test", None, None)]
    assert collect_sorted_tuples(
        impute_stress_scores(df), "data_split", "predicted_score"
    ) == [("test", None)]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_adjusted_means_match_closed_form_ridge_regression(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scores_pdf = (
        run_reference_query("quarter_scores", input_dir)
        .to_pandas()
        .dropna(subset="speaker")
    )
    factor_columns = {"speaker": "speaker", "topic": "topics", "quarter": PERIOD_COL}
    design = pd.concat(
        {
            factor: pd.get_dummies(scores_pdf[column], dtype=float)
            for factor, column in factor_columns.items()
        },
        axis=1,
    )
    scores = scores_pdf[SCORE_COL]
    counts = design.sum()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(counts)), design.T @ (scores - scores.mean())
    )
    expected = zip(
        design.columns, zip(counts, design.T @ scores / counts, scores.mean() + effects)
    )
    result = {
        row[:2]: row[2:]
        for row in queries.speaker_adjusted_trend(spark, input_dir).collect()
    }
    assert result == {
        level: pytest.approx(values, abs=1e-9) for level, values in expected
    }
