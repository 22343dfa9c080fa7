"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import os
from collections import Counter
from random import Random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import inline

from callpulse.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    load_vocabulary,
    sample_segmentations,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def probabilities(vocabulary, processor):
    """Return a function that computes the probability of every segmentation of a text."""

    def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
        splits = (
            (processor.piece_to_id(text[:size]), text[size:])
            for size in range(1, len(text) + 1)
        )
        return (
            [
                (head, *tail)
                for head, suffix in splits
                if head
                for tail in enumerate_segmentations(suffix)
            ]
            if text
            else [()]
        )

    def compute_probabilities(text: str, alpha: float) -> dict[tuple[int, ...], float]:
        segmentations = enumerate_segmentations(f" {text}".replace(" ", "▁"))
        weights = np.exp(
            [alpha * vocabulary.log_probs[list(ids)].sum() for ids in segmentations]
        )
        return dict(zip(segmentations, weights / weights.sum()))

    return compute_probabilities


def test_returns_each_segmentation_once_when_sample_size_exceeds_population(
    spark, vocabulary, probabilities
):
    expected = probabilities("the cat", 0.5)
    (row,) = collect_sorted_rows(
        sample_segmentations(
            documents(spark, ["the cat"]), vocabulary, samples=len(expected) + 3
        )
    )
    assert len(row["segmentations"]) == len(expected) > 20
    assert {
        tuple(sample["ids"]): np.exp(sample["log_prob"])
        for sample in row["segmentations"]
    } == pytest.approx(expected)
    assert {sample["log_inclusion"] for sample in row["segmentations"]} == {0}


def test_samples_without_replacement_with_unbiased_importance_weights(
    spark, vocabulary, probabilities
):
    first_probs = probabilities("in an", 0.1)
    num_trials = 6000
    second_probs = {
        ids: sum(p * prob / (1 - p) for other, p in first_probs.items() if other != ids)
        for ids, prob in first_probs.items()
    }
    rows = collect_sorted_rows(
        sample_segmentations(
            documents(spark, ["in an"] * num_trials), vocabulary, samples=4, alpha=0.1
        )
    )
    for rank, expected in enumerate((first_probs, second_probs)):
        counts = Counter(tuple(row["segmentations"][rank]["ids"]) for row in rows)
        assert {ids: counts[ids] / num_trials for ids in expected} == pytest.approx(
            expected, abs=0.015
        )
    estimated_probs = Counter()
    for sample in (sample for row in rows for sample in row["segmentations"]):
        estimated_probs[tuple(sample["ids"])] += (
            np.exp(sample["log_prob"] - sample["log_inclusion"]) / num_trials
        )
    assert dict(estimated_probs) == pytest.approx(first_probs, abs=0.015)


def test_sampling_is_deterministic_for_key_and_seed(spark, vocabulary):
    rng = Random(1)
    docs = documents(
        spark,
        [generate_text(rng, 50)] * 2 + [generate_text(rng, 50) for _ in range(20)],
    )
    baseline, repartitioned, reseeded = (
        [
            row["segmentations"]
            for row in collect_sorted_rows(
                sample_segmentations(df, vocabulary, seed=seed)
            )
        ]
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned
    assert baseline[0] != baseline[1] and baseline[0] != reseeded[0]


def test_edge_case_texts_round_trip(spark, vocabulary, processor):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a\0b\r\n\t",
        "<s> <0x41> <unk>",
        "市场 📈 𓀀 é",
        "▁ mark",
    ]
    texts += ["a" * 3000, generate_text(Random(2), 30_000), "twice", "twice"]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(10), None, None]), "segmentations"
    )
    sampled_df = sample_segmentations(docs, vocabulary)
    rows = collect_sorted_rows(sampled_df)
    distinct_counts = [
        len({tuple(sample["ids"]) for sample in row["segmentations"]}) for row in rows
    ]
    assert distinct_counts == [1, 1, 2, 3, 2, 3, 2, 3, 3, 3, 3, 3]
    for row in rows:
        for sample in row["segmentations"]:
            assert sample["round_trip"] and processor.decode(sample["ids"]) == (
                row["text"] or ""
            )
            assert sample["log_prob"] <= 0 and sample["log_inclusion"] <= 0
    assert rows[-1] == rows[-2] and conflicting_columns_preserved(rows)

    decoded_df = decode_pieces(
        sampled_df.select("text", inline("segmentations")), vocabulary, into="decoded"
    )
    assert all(
        decoded == (text or "")
        for text, decoded in collect_sorted_tuples(decoded_df, "text", "decoded")
    )
    assert sample_segmentations(docs.limit(0), vocabulary).collect() == []


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary, processor):
    word_id = processor.piece_to_id("▁the")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    cases = [
        (None, None),
        ([], ""),
        ([1, word_id, 2], "the"),
        ([word_id, invalid_byte_id], "the�"),
    ]
    cases += [([word_id, unknown_id], "the ⁇ ") for unknown_id in (0, None, -5, 10**6)]
    df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert all(
        text == expected
        for text, expected in collect_sorted_tuples(
            decode_pieces(df, vocabulary), "text", "expected"
        )
    )
