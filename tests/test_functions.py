"""Property-based tests comparing column expressions with pure Python equivalents."""

import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from callpulse.functions import quarters, text
from callpulse.functions.scores import (
    score_stats,
    finalize_score_stats,
    merge_partial_stats,
    partial_score_stats,
)
from callpulse.schema import SCORE_COL
from tests.build import NAN, table
from tests.compare import assert_same_rows

# Each example runs a Spark job, so use a few examples with many rows each.
spark_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def make_single_column_df(spark, values: list, ddl: str):
    schema = StructType.fromDDL(ddl)
    return table(spark, [{schema.names[0]: value} for value in values], schema)


@spark_test_settings
@given(st.lists(st.dates(), min_size=20))
def test_quarter_index_and_key_round_trip(spark, dates):
    index = quarters.quarter_index_from_date("day")
    key = quarters.quarter_key_from_index(index)
    columns = key, quarters.is_quarter_key(key), quarters.quarter_index(key) == index
    expected = [
        (f"{day.year:04d} Q{(day.month + 2) // 3}", True, True) for day in dates
    ]
    assert (
        make_single_column_df(spark, dates, "day date").select(*columns).collect()
        == expected
    )


def test_is_quarter_key_rejects_malformed_keys(spark):
    keys = [
        "2019Q3",
        "2019 q3",
        "2019 Q5",
        "2019 Q0",
        " 2019 Q1",
        "2019 Q1\n",
        "２０１９ Q1",
        "12019 Q1",
        "",
        None,
    ]
    assert (
        make_single_column_df(spark, keys, "key string")
        .filter(quarters.is_quarter_key("key"))
        .isEmpty()
    )


@spark_test_settings
@given(st.lists(st.text("abAB éÉß市𝔸📈_-'2\n", max_size=12), min_size=20))
@example(["AB", "abab ab2", "é\u0301", ""])
def test_tokenizes_text_into_lowercase_letter_sequences(spark, texts):
    result_df = make_single_column_df(spark, texts, "text string").select(
        text.words(), text.matching_words("text", ["Ab", "é"])
    )
    expected = [regex.findall(r"\p{L}+", value.lower()) for value in texts]
    assert result_df.collect() == [
        (words, [word for word in ("ab", "é") if word in words]) for words in expected
    ]


@pytest.mark.parametrize("keyword", ["covid-19", "a.b", ""])
def test_matching_words_rejects_non_alphabetic_keywords(keyword):
    with pytest.raises(ValueError, match="letters only"):
        text.matching_words("text", ["strike", keyword])


@spark_test_settings
@given(
    st.lists(
        st.none() | st.just(NAN) | st.integers(-1000, 10_000).map(lambda x: x / 1000),
        min_size=1,
    )
)
@example([0.1] * 7)
@example([None, NAN])
def test_merged_partial_stats_match_direct_aggregation(spark, scores):
    df = make_single_column_df(spark, scores, f"{SCORE_COL} double").withColumn(
        "part", monotonically_increasing_id() % 3
    )
    merged_df = (
        df.groupBy("part")
        .agg(*partial_score_stats())
        .agg(*merge_partial_stats())
        .select(*finalize_score_stats())
    )
    assert_same_rows(merged_df, df.agg(*score_stats()))
