"""Tests for the subsequence kernel against its definition, and for the toxicity classifier on obfuscated insults.

All sentences, insults and obfuscations are synthetic test data.
"""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from callpulse.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from callpulse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    labels,
    conflicting_columns_preserved,
    collect_sorted_rows,
    with_conflicting_columns,
    words,
)

INSULTS = ("blockhead", "nitwit", "dimwad", "schnook")
VOCABULARY = words(Random(0), 300)


def generate_sentence(rng: Random, *extra_words: str) -> str:
    tokens = [*rng.choices(VOCABULARY, k=8), *extra_words]
    return f"{' '.join(rng.sample(tokens, len(tokens)))}."


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [generate_sentence(rng, insult) for insult in INSULTS * 10] + [
        generate_sentence(rng) for _ in range(300)
    ]
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))]
    )
    return fit_toxicity(documents(spark, texts), labels_df, landmarks=128)


def test_kernel_and_landmark_embeddings_match_brute_force():
    def build_feature_vector(word: str) -> Counter:
        weights = Counter()
        for indices in (
            indices
            for length in (3, 4)
            for indices in combinations(range(len(word) + 2), length)
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights[tuple(f"^{word}$"[i] for i in indices)] += 0.75**gaps
        return weights

    sample_words = [
        "a",
        "aaaaaa",
        "nitwit",
        "niitwit",
        "ntwit",
        "twin",
        "市场市场",
        "blockhead",
    ]
    vectors = list(map(build_feature_vector, sample_words))
    gram_matrix = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    expected = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    landmarks = LandmarkIndex(SubsequenceKernel(), sample_words[:5])
    assert landmarks.similarities(sample_words) == pytest.approx(
        expected[:, :5], abs=1e-5
    )
    embeddings = landmarks.similarities(sample_words) @ landmarks.whitening()
    assert embeddings @ embeddings[:5].T == pytest.approx(expected[:, :5], abs=1e-4)


def test_flags_obfuscated_insults_without_false_positives(spark, model):
    rng = Random(2)
    obfuscated = [
        *INSULTS,
        "NITWIT!!",
        "n.i.t.w.i.t",
        "d i m w a d",
        "block-head",
        "schnoook",
        "bloxckhead",
        "blockhed",
    ]
    obfuscated += ["dim_wad2", "nitwits", "you,schnook"]
    texts = [generate_sentence(rng, insult) for insult in obfuscated] + [
        generate_sentence(rng, *words(rng, 5)) for _ in range(100)
    ]
    flagged = [
        row["text"]
        for row in collect_sorted_rows(score_toxicity(documents(spark, texts), model))
        if row["score"] >= 0.5
    ]
    assert flagged == texts[: len(obfuscated)]


def test_scores_edge_case_rows(spark, model):
    long_text = " ".join(Random(3).choices(VOCABULARY, k=200_000))
    texts = [
        None,
        "",
        "12 !?",
        long_text,
        "x" * 50_000,
        f"{long_text} nitwit",
        "nitwit",
        "nitwit",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(6), None, None]), "score"
    )
    rows = collect_sorted_rows(score_toxicity(docs_df, model))
    scores = [row["score"] for row in rows]
    assert scores[:3] == [0, 0, 0] and max(scores[3:5]) < 0.3
    assert 0.9 < scores[5] == scores[6] == scores[7] <= 1
    assert conflicting_columns_preserved(rows)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_learns_minimum_insult_count_from_labels(spark):
    rng = Random(4)
    insults = [f"{stem}{suffix}" for stem in INSULTS for suffix in ("ish", "oid")]
    texts = [generate_sentence(rng, *rng.sample(insults, 3)) for _ in range(80)]
    texts += [generate_sentence(rng, insult) for insult in insults] + [
        generate_sentence(rng) for _ in range(400)
    ]
    docs_df = documents(spark, texts)
    model = fit_toxicity(
        docs_df,
        labels(spark, [(doc_id, int(doc_id < 80)) for doc_id in range(len(texts))]),
        landmarks=128,
    )
    assert model.insults_needed == 2
    assert [
        row["doc_id"]
        for row in collect_sorted_rows(score_toxicity(docs_df, model))
        if row["score"] >= 0.5
    ] == list(range(80))


@pytest.mark.parametrize(
    "known", [[], [(0, 1), (1, 1)], [(0, 0), (1, None)], [(0, 0), (2, 1)]]
)
def test_flags_nothing_when_no_word_predicts_labels(spark, known):
    docs_df = documents(spark, ["nitwit", "nitwit again", None])
    assert all(
        row["score"] < 0.3
        for row in collect_sorted_rows(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, known)))
        )
    )
