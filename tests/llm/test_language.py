"""Test hyperdimensional text profiles against their definition, and language ID accuracy on held-out documents."""

import hashlib
import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from callpulse.llm.language import (
    fit_language_prototypes,
    identify_language,
    filter_known_languages,
    compute_text_profiles,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Syllables for each synthetic language.
LANGUAGES = {
    "aa": "ka lo mi nu pe ra".split(),
    "bb": "str eng ich ung ver".split(),
    "cc": "да не по ст ов".split(),
}


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(40)
    ]
    return spark.createDataFrame(
        [*rows, (None, "dd"), ("123", "ee"), ("kalo", None)], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_prototypes(examples, examples_per_language=20)


def test_profile_is_normalized_weighted_sum_of_trigram_vectors():
    def encode_char(char: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(
            np.frombuffer(hashlib.shake_128(char.encode()).digest(8), np.uint8)
        ).astype(int)

    normalized = " banana éclair 市场 "
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:]))
    expected = sum(
        math.ceil(count**0.5)
        * encode_char(a)
        * np.roll(encode_char(b), 1)
        * np.roll(encode_char(c), 2)
        for (a, b, c), count in trigrams.items()
    )
    profiles = compute_text_profiles(["other", "BaNaNa,  12 Éclair\n市场", ""], 64)
    assert profiles[1] == pytest.approx(expected / np.linalg.norm(expected))
    assert not profiles[2].any()


def test_prototypes_are_independent_of_partitioning(examples, model):
    refitted = fit_language_prototypes(
        examples.repartition(5), examples_per_language=20
    )
    assert refitted.languages == model.languages == list(LANGUAGES)
    assert (refitted.vectors == model.vectors).all()


def test_identifies_language_of_held_out_two_word_texts(spark, model):
    rng = Random(2)
    expected_langs = list(LANGUAGES) * 200
    docs = documents(
        spark, [generate_text(rng, 2, LANGUAGES[lang]) for lang in expected_langs]
    )
    assert [
        row["lang_pred"] for row in collect_sorted_rows(identify_language(docs, model))
    ] == expected_langs


def test_language_identification_handles_edge_cases(spark, model):
    rng = Random(3)
    long_text = f"{generate_text(rng, 2000, LANGUAGES['aa'])} {generate_text(rng, 150_000, LANGUAGES['bb'])}"
    texts = [
        None,
        "",
        "12 + 3 ́",
        "KALOMI",
        "KALOMI",
        long_text,
        "市场很大 这是一个句子",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, 5, None]), "score", "lang_pred"
    )
    rows = collect_sorted_rows(identify_language(docs, model))
    assert [row["lang_pred"] for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0] and rows[6][
        "lang_pred"
    ] in LANGUAGES
    assert all(
        0 <= row["score"] <= 1 for row in rows
    ) and conflicting_columns_preserved(rows)
    assert collect_sorted_tuples(
        filter_known_languages(docs, model), "doc_id", "score"
    ) == [(3, "score"), (3, "score"), (5, "score")]


def test_breaks_ties_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("same", "zz"), ("same", "yy")], "text string, lang string"
    )
    assert (
        collect_sorted_tuples(
            identify_language(tied_df, fit_language_prototypes(tied_df)),
            "lang_pred",
            "score",
        )
        == [("yy", 1.0)] * 2
    )


def test_empty_model_predicts_undetermined_and_keeps_non_null_text(spark, examples):
    model = fit_language_prototypes(examples.limit(0))
    docs = documents(spark, ["word", None])
    assert (
        collect_sorted_tuples(identify_language(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(filter_known_languages(docs, model)) == [(0, "word")]
    assert identify_language(docs.limit(0), model).collect() == []
