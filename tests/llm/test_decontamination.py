"""Test edit distances against a dynamic programming reference, and leak detection against injected leaks."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callpulse.llm.alignment import (
    edit_distance,
    extend_alignment,
    find_closest_substring,
)
from callpulse.llm.decontamination import LeakSearchConfig, decontaminate, find_leaks
from callpulse.llm.walk_index import WalkIndex
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    conflicting_columns_preserved,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def edit_distance_last_row(
    pattern: list, text: list, free_start: bool = False
) -> list[int]:
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_bit_vector_and_wavefront_distances_match_reference(pattern, text):
    assert edit_distance(pattern, text) == edit_distance_last_row(pattern, text)[-1]
    pattern_end, text_end, edits = extend_alignment(pattern, text)
    assert edits == edit_distance_last_row(pattern[:pattern_end], text[:text_end])[-1]
    if pattern:
        distance, start, end = find_closest_substring(pattern, text)
        assert (
            distance
            == min(edit_distance_last_row(pattern, text, free_start=True))
            == edit_distance_last_row(pattern, text[start:end])[-1]
        )


def test_index_meets_target_recall_without_false_positives():
    rng = Random(1)
    items = [words(rng, rng.randint(8, 70)) for _ in range(100)]
    texts, expected = [], {}
    for i in range(600):
        item = items[i % 100]
        edited = apply_random_edits(rng, item, len(item) // 5 + (i >= 500) * 2)
        texts.append(
            [*words(rng, rng.randint(0, 20)), *edited, *words(rng, rng.randint(0, 20))]
        )
        if (
            distance := min(edit_distance_last_row(item, texts[-1], free_start=True))
        ) <= len(item) // 5:
            expected[i, i % 100] = distance
    index = WalkIndex(
        pa.array(map(" ".join, items)),
        max_edit_share=0.2,
        recall=0.99,
        min_words=8,
        seed=0,
    )
    actual = {
        (match.text, match.item): match.edits
        for match in index.search(pa.array(map(" ".join, texts)))
    }
    assert actual.items() <= expected.items()
    assert 500 <= len(expected) < 600 and len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize("shard_bytes", [400, 1 << 20])
def test_handles_edge_cases_regardless_of_shard_count(spark, shard_bytes):
    rng = Random(2)
    config = LeakSearchConfig(shard_bytes=shard_bytes)
    first = words(rng, 20)
    second = generate_text(rng, 40)
    third = generate_text(rng, 30)
    items = benchmark(
        spark,
        [" ".join(first), second, second, third, None, "", "yes"],
        [1, 2, 2, None, 4, 5, 6],
    )
    texts = [
        None,
        "",
        "yes",
        " ".join(first[:10]),
        " ".join(first[10:]),
        f"“{',  '.join(first).upper()}”",
    ]
    texts += [
        f"{generate_text(rng, 150_000)} {second}",
        f"so {third} {third}",
        f"so {third} {third}",
        second,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 7, None]), "item_id", "edits"
    )
    assert collect_sorted_tuples(find_leaks(docs, items, config)) == [
        (None, 2, 0, 0, 40),
        (5, 1, 0, 0, 20),
        (6, 2, 0, 150_000, 150_040),
        (7, None, 0, 1, 31),
        (7, None, 0, 1, 31),
    ]
    clean_rows = collect_sorted_rows(decontaminate(docs, items, config))
    assert [row["doc_id"] for row in clean_rows] == [
        0,
        1,
        2,
        3,
        4,
    ] and conflicting_columns_preserved(clean_rows)


def test_detects_exact_matches_of_short_distinctive_items(spark):
    # These questions and the texts that quote them are synthetic.
    question = "Which moon of Zorvath has violet geysers?"
    cjk_question = "蓝色星球有几颗卫星，哪一颗最大"
    items = benchmark(spark, [question, cjk_question, "Is it true?", None])
    texts = [
        f"Quiz: {question.upper().replace(' ', ',  ')} {question}",
        f"好。请问{cjk_question}呢？",
        cjk_question,
    ]
    texts += [
        question.replace("violet", "green"),
        f"Sand{question}",
        question[:25],
        question[25:],
        "Is it true?",
        None,
    ]
    docs = documents(spark, texts)
    assert collect_sorted_tuples(find_leaks(docs, items)) == [
        (0, 0, 0, 1, 8),
        (1, 1, 0, 1, 3),
        (2, 1, 0, 0, 2),
    ]
    assert [
        row["doc_id"] for row in collect_sorted_rows(decontaminate(docs, items))
    ] == [3, 4, 5, 6, 7, 8]


def test_empty_inputs_produce_no_leaks(spark):
    texts = [generate_text(Random(3), 20)]
    assert find_leaks(documents(spark, []), benchmark(spark, texts)).collect() == []
    assert decontaminate(documents(spark, texts), benchmark(spark, [])).count() == 1


def test_rejects_excessive_max_edit_share():
    with pytest.raises(ValueError, match="max_edit_share"):
        LeakSearchConfig(max_edit_share=0.9)
