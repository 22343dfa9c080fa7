"""Shared helpers for the text models: a time-based train/test split and hashed token counts."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, pmod, transform, when, xxhash64

TRAIN = "train"
TEST = "test"

# Models are trained on the years before this one and evaluated on the rest.
FIRST_TEST_YEAR = 2021

# Every token is hashed into one of this many buckets, which bounds model size regardless of vocabulary size.
NUM_HASH_BUCKETS = 1 << 18


def split_by_year(year_col: str, first_test_year: int) -> Column:
    """Return `TEST` from `first_test_year` onwards, and `TRAIN` for earlier or null years."""
    return when(col(year_col) >= first_test_year, TEST).otherwise(TRAIN)


def hash_tokens(tokens: Column) -> Column:
    """Map each token to its hash bucket, in the format `fit_count_vectorizer` expects in `tokens`."""
    return transform(
        tokens, lambda token: pmod(xxhash64(token), NUM_HASH_BUCKETS).cast("string")
    )


def fit_count_vectorizer(train_df: DataFrame) -> CountVectorizerModel:
    """Fit a model that adds `features`: the term frequency in `tokens` of each hash seen in `train_df`.

    Unlike `HashingTF`, it has no features for unused buckets, so out-of-vocabulary words have no effect.
    """
    vocabulary = sorted(
        train_df.select(explode("tokens")).distinct().toArrow()[0].to_pylist()
    )
    # The model needs at least one feature, even if there are no tokens.
    return CountVectorizerModel.from_vocabulary(
        vocabulary or [""], "tokens", "features"
    )
