"""Impute missing stress scores from passage text and context."""

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)

from callpulse.functions.scores import finite_or_null
from callpulse.functions.text import words
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.joins import join_lookup
from callpulse.plans.models.features import (
    FIRST_TEST_YEAR,
    TRAIN,
    hash_tokens,
    split_by_year,
    fit_count_vectorizer,
)
from callpulse.schema import PASSAGE_KEY, SCORE_COL
from callpulse.sources.workspace import materialize

UNSCORED = "unscored"

# Pseudo-count that shrinks every weight and effect towards zero, as if this many extra passages showed no effect.
_SHRINKAGE = 10.0


def _with_tokens(passages: DataFrame) -> DataFrame:
    context_tokens = (
        concat(lit(f"{name}="), lower(trim(name))) for name in ("label", "title")
    )
    return passages.withColumn(
        "tokens", hash_tokens(concat(words(), array_compact(array(*context_tokens))))
    )


def _estimate_residual_effects(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate company effects as shrunken mean residuals, then speaker effects from the remaining residuals."""
    residuals = materialize(
        predictions.groupBy("ticker", "speaker").agg(
            count("*").alias("rows"),
            F.sum(col(SCORE_COL) - col("prediction")).alias("missed"),
        )
    )
    effect = F.sum("missed") / (F.sum("rows") + _SHRINKAGE)
    company_effects = residuals.groupBy("ticker").agg(effect.alias("company_effect"))
    speaker_effects = (
        join_lookup(residuals, company_effects, ["ticker"], "left")
        .withColumn(
            "missed", col("missed") - col("rows") * zeroifnull("company_effect")
        )
        .groupBy("speaker")
        .agg(effect.alias("speaker_effect"))
    )
    return materialize(company_effects), materialize(speaker_effects)


@dataclass(frozen=True)
class StressModel:
    """Ridge regression on word counts, passage type and job title, plus company and speaker effects.

    Company and speaker cardinality grows with the data, so their effects are joined lookup tables, not weights.
    """

    counter: CountVectorizerModel
    regression: LinearRegressionModel
    company_effects: DataFrame
    speaker_effects: DataFrame
    score_range: tuple[float, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "StressModel":
        """Fit on one or more passages with finite scores. Each solver iteration is one pass over the data."""
        tokenized = _with_tokens(train_df)
        vectorizer = fit_count_vectorizer(tokenized)
        examples = materialize(
            vectorizer.transform(tokenized).select(
                "ticker", "speaker", "features", SCORE_COL
            )
        )
        row_count, min_score, max_score = examples.agg(
            count("*"), F.min(SCORE_COL), F.max(SCORE_COL)
        ).first()
        ridge = LinearRegression(
            labelCol=SCORE_COL,
            solver="l-bfgs",
            tol=1e-4,
            standardization=False,
            regParam=_SHRINKAGE / row_count,
        )
        regression = ridge.fit(examples)
        return cls(
            vectorizer,
            regression,
            *_estimate_residual_effects(regression.transform(examples)),
            (min_score, max_score),
        )

    def predict(self, passages: DataFrame) -> DataFrame:
        """Add `predicted_score`, clipped to the range of the training scores."""
        predictions = self.regression.transform(
            self.counter.transform(_with_tokens(passages))
        )
        predictions = join_lookup(
            predictions, self.company_effects, ["ticker"], "left", skew_of=passages
        )
        predictions = join_lookup(
            predictions, self.speaker_effects, ["speaker"], "left", skew_of=passages
        )
        score = (
            col("prediction")
            + zeroifnull("company_effect")
            + zeroifnull("speaker_effect")
        )
        min_score, max_score = map(lit, self.score_range)
        return predictions.select(
            *passages.columns,
            greatest(least(score, max_score), min_score).alias("predicted_score"),
        )


def impute_stress_scores(
    utterances: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return each distinct passage with its `data_split` and `predicted_score` (null if there is no training data)."""
    split = when(finite_or_null().isNull(), UNSCORED).otherwise(
        split_by_year("calendar_year", first_test_year)
    )
    passages = select_earliest_copies(
        utterances, [*PASSAGE_KEY, "ticker", "label", "title", "calendar_year"]
    )
    passages = materialize(passages.withColumn("data_split", split))
    train_df = passages.filter(col("data_split") == TRAIN)
    if train_df.isEmpty():
        return passages.select(
            *PASSAGE_KEY,
            "data_split",
            lit(None).cast("double").alias("predicted_score"),
        )
    return (
        StressModel.fit(train_df)
        .predict(passages)
        .select(*PASSAGE_KEY, "data_split", "predicted_score")
    )
