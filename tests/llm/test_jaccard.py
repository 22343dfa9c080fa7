"""Test the prefix-tree similarity join against a brute-force comparison of all pairs."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callpulse.llm import jaccard
from callpulse.llm.arrays import sizes_to_offsets
from callpulse.llm.jaccard import with_near_duplicate_groups, find_similar_pairs
from callpulse.llm.queries import duplicate_groups
from callpulse.llm.set_trie import SetTrie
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


def shingles(text: str | None) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def all_links(texts: list[str | None]) -> list[tuple[int, int, float]]:
    sets = list(map(shingles, texts))
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and 4 * overlap >= 3 * union
    ]


def compute_component_ids(num_nodes: int, edges: list[tuple]) -> list[int]:
    component_ids = list(range(num_nodes))
    for a, b, _ in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return near-duplicates around the threshold, a chain of successive edits, and texts sharing only a long footer."""
    rng = Random(1)
    base = words(rng, 90)
    footer = generate_text(rng, 40)
    chain = [words(rng, 70)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    generated = [
        " ".join(apply_random_edits(rng, base, rng.randint(1, 4))) for _ in range(90)
    ]
    generated += [
        *map(" ".join, chain),
        *(f"{generate_text(rng, rng.randint(2, 14))} {footer}" for _ in range(40)),
    ]
    distinct = list(dict.fromkeys(generated))
    return rng.sample(distinct, len(distinct))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.integers(1, 4),
)
def test_trie_matches_brute_force(sets, numerator):
    sizes = np.array(list(map(len, sets)))
    threshold = Fraction(numerator, 4)
    trie = SetTrie(
        np.concatenate([sorted(elements) for elements in sets]),
        sizes_to_offsets(sizes),
        sizes,
    )
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    actual = trie.links(threshold, np.arange(len(sets)), spanning=False)
    assert (
        sorted((min(a, b), max(a, b), overlap) for a, b, overlap in actual) == expected
    )
    forest = list(trie.links(threshold, np.arange(len(sets)), spanning=True))
    component_ids = compute_component_ids(len(sets), expected)
    assert compute_component_ids(len(sets), forest) == component_ids
    assert len(forest) == len(sets) - len(set(component_ids))


def test_groups_are_exact_when_cells_span_many_tiles(spark, texts, as_on_a_cluster):
    component_ids = compute_component_ids(len(texts), all_links(texts))
    assert 10 < len(set(component_ids)) < len(texts) - 40
    grouped_df = with_near_duplicate_groups(documents(spark, texts), sets_per_tile=6)
    expected = [
        (i, len(shingles(text)), component_ids[i]) for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(grouped_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_templated_texts_avoid_quadratic_join(spark, monkeypatch):
    original_join_tiles = jaccard._join_tiles
    row_counts = []

    def spy_join_tiles(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_join_tiles(df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    template = generate_text(Random(3), 64)
    suffix_lengths = [i % 20 + 3 for i in range(3000)]
    texts = [
        " ".join([template, *(f"w{i}x{j}" for j in range(count))])
        for i, count in enumerate(suffix_lengths)
    ]
    grouped_df = with_near_duplicate_groups(documents(spark, texts), sets_per_tile=32)
    # Any two texts share 60 shingles, so they match if their suffixes add at most 20 shingles in total.
    assert collect_sorted_tuples(grouped_df, "doc_id", "component_id") == [
        (i, i * (count > 17)) for i, count in enumerate(suffix_lengths)
    ]
    assert sum(row_counts) < 20 * len(texts)


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    assert collect_sorted_tuples(
        find_similar_pairs(documents(spark, [*texts, *texts[:20]]), sets_per_tile=16)
    ) == all_links(texts)


def test_grouping_handles_edge_cases(spark):
    rng = Random(2)
    long_doc_words = words(rng, 60_000)
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, " \t\n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\x0bWORDS ", 1, 4),
        (5, "two\x0bWORDS ", 1, 4),
        (6, "two\xa0words", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, "a b c d e f g", 3, 9),
        (10, "a b c d e f g h", 4, 9),
        (11, " ".join(long_doc_words), 59_996, 11),
        (12, " ".join(long_doc_words[9000:]), 50_996, 11),
        (13, "x " * 500, 1, 13),
        (None, "alone without an id", 1, None),
        (None, "two words", 1, 4),
    ]
    docs = documents(spark, [case[1] for case in cases], [case[0] for case in cases])
    rows = collect_sorted_rows(
        with_near_duplicate_groups(
            with_conflicting_columns(docs, "n_shingles", "component_id")
        )
    )
    assert [(row["n_shingles"], row["component_id"]) for row in rows] == [
        case[2:] for case in cases
    ]
    assert conflicting_columns_preserved(rows)


def test_duplicate_groups_query_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(
        *collect_sorted_tuples(
            read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    component_ids = compute_component_ids(len(texts), all_links(texts))
    expected = [
        (doc_id, len(shingles(text)), ids[root])
        for doc_id, text, root in zip(ids, texts, component_ids)
    ]
    assert collect_sorted_tuples(duplicate_groups(spark, tiny_dir)) == expected


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        with_near_duplicate_groups(documents(spark, []), threshold=0)
