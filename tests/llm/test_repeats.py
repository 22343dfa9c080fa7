"""Tests for suffix sorting by prefix-free parsing and substring deduplication, against brute-force window enumeration."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callpulse.llm.prefix_free import PrefixFreeParse, TriggerSelector
from callpulse.llm.queries import repeated_bytes
from callpulse.llm.repeats import remove_repeated_bytes
from callpulse.llm.texts import Texts
from callpulse.sources.tables import read_table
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

BYTE_FRAGMENTS = [
    b"\0",
    b"a",
    b"ab",
    b"\xff" * 9,
    b"\0" * 11,
    b"the quick brown fox ",
    b"0123456789abcdefghijklmnopqrstuvwxyz",
]
REPETITIVE_BYTES = st.lists(
    st.sampled_from(BYTE_FRAGMENTS) | st.binary(max_size=3), max_size=25
).map(b"".join)


def remove_repeated_substrings(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + length]
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            removed_mask[pos : pos + length] |= (
                window_counts[data[pos : pos + length]] > 1
            )
        removed_runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        results.append((np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), spans))
    return results


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(16, 60))
def test_every_window_contains_complete_phrase(data, length):
    selector = TriggerSelector(length)
    starts, _ = selector.find(Texts.of([data]))
    for pos in range(len(data) - length + 1):
        assert (
            np.count_nonzero(
                (starts >= pos) & (starts + selector.width <= pos + length)
            )
            >= 2
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(16, 60))
def test_prefix_free_parse_returns_windows_in_suffix_order(texts, length):
    block = Texts.of([*texts, b"z" * length])
    data = block.data.tobytes()
    bounds = zip(block.offsets, block.offsets[1:])
    expected = sorted(
        data[pos : pos + length]
        for start, end in bounds
        for pos in range(start, end - length + 1)
    )
    positions, differs_from_previous = PrefixFreeParse(
        block, TriggerSelector(length)
    ).sorted_windows()
    assert [data[pos : pos + length] for pos in positions] == expected
    assert differs_from_previous.tolist() == [
        window != previous for window, previous in zip(expected, [None, *expected])
    ]


def test_deduplication_is_exact_when_frequent_phrases_span_many_tiles(
    spark, as_on_a_cluster
):
    rng = Random(3)
    base_words = words(rng, 150)
    common_text = generate_text(rng, 45)
    short_text = generate_text(rng, 24)[:170]
    suffixes = [generate_text(rng, 8) for _ in range(50)]
    texts = [" ".join(apply_random_edits(rng, base_words, 4)) for _ in range(25)]
    texts += [
        f"{generate_text(rng, 20)} {common_text} {generate_text(rng, 20)}"
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 10)} {short_text}{rng.choice(suffixes)}"
        for _ in range(40)
    ]
    rows = collect_sorted_rows(
        remove_repeated_bytes(documents(spark, texts), occurrences_per_tile=3)
    )
    assert [(row["kept"], row["spans"]) for row in rows] == remove_repeated_substrings(
        texts, 200
    )


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    digits = "".join(rng.choices("0123456789", k=1500))
    long_text = generate_text(rng, 40_000)
    duplicate_text = generate_text(rng, 50)
    texts = [
        None,
        "",
        "short",
        "short",
        duplicate_text,
        duplicate_text,
        "a" * 200,
        "b" * 201,
        "é😀" * 90,
        long_text,
        f"x{long_text[5000:5300]}y",
    ]
    texts += [
        f"<{digits[:199]}>",
        f"[{digits[:199]}]",
        f"<{digits[200:400]}>",
        f"[{digits[200:400]}]",
    ]
    texts += [
        digits[400:550],
        digits[550:700],
        digits[400:700],
        f"{digits[700:950]}-{digits[700:950]}",
    ]
    texts += [digits[1000:1200], digits[1200:1400], digits[1000:1400]]
    doc_ids = [0, 1, 2, 3, 4, 4, *range(6, len(texts) - 1), None]
    rows = collect_sorted_rows(
        remove_repeated_bytes(
            with_conflicting_columns(documents(spark, texts, doc_ids), "kept")
        )
    )
    assert [(row["kept"], row["spans"]) for row in rows] == remove_repeated_substrings(
        texts, 200
    )
    assert [row["kept"] for row in rows[:8]] == [
        b"",
        b"",
        b"short",
        b"short",
        b"",
        b"",
        b"a" * 200,
        b"",
    ]
    assert rows[-1]["spans"] == [{"start": 0, "end": 400}]
    assert conflicting_columns_preserved(rows, "spans")


def test_repeated_bytes_query_matches_brute_force(spark, tiny_dir):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (deduped, spans) in zip(
            doc_ids, texts, remove_repeated_substrings(texts, 200)
        )
    ]
    assert collect_sorted_tuples(repeated_bytes(spark, tiny_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_rejects_min_bytes_too_small_for_a_phrase(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_bytes(documents(spark, []), min_bytes=8)
