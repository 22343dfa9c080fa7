"""Test anchor chaining against a quadratic reference, and passage deduplication against injected duplicates."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callpulse.llm import passages
from callpulse.llm.alignment import Readings
from callpulse.llm.arrays import sizes_to_offsets
from callpulse.llm.chaining import (
    GAP_COST,
    Anchor,
    align_anchors,
    align_chain,
    filter_alignable_positions,
    iter_best_chains,
    score_chains,
    find_maximal_matches,
)
from callpulse.llm.distinct import deduplicate_texts
from callpulse.llm.passages import PassageSearchConfig, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    conflicting_columns_preserved,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    words,
)

ANCHORS = st.lists(
    st.builds(Anchor, st.integers(0, 120), st.integers(0, 120), st.integers(8, 20)),
    max_size=25,
)


@settings(deadline=None)
@given(ANCHORS)
def test_fenwick_tree_chain_scores_match_quadratic_reference(anchors):
    anchors, expected = sorted(anchors), []
    for target, source, length in anchors:
        gaps = [
            (target - prev.target - prev.words, source - prev.source - prev.words)
            for prev in anchors
        ]
        gains = [
            score - GAP_COST * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= -7
        ]
        expected.append(length + max([0, *gains]))
    assert score_chains(anchors, overlap=7)[0] == expected
    assert (
        sorted(
            anchor for chain in iter_best_chains(anchors, overlap=7) for anchor in chain
        )
        == anchors
    )


def test_removes_exact_duplicate_passages_from_all_but_first_document(
    spark, as_on_a_cluster
):
    rng = Random(5)
    common = generate_text(rng, 50)
    other = generate_text(rng, 70)
    too_short = generate_text(rng, 49)
    contexts = [
        (f"{generate_text(rng, 20)} before{i}", f"after{i} {generate_text(rng, 20)}")
        for i in range(40)
    ]
    texts = [f"{before} {common} {after}" for before, after in contexts]
    texts += [f"{i}a {too_short} {i}b" for i in range(2)]
    between = generate_text(rng, 25)
    texts += [
        f"{other} {generate_text(rng, 25)} {common}",
        f"{other} {between} {common}",
    ]
    rows = collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
    assert [row["text"] for row in rows[:42]] == [
        texts[0],
        *map(" ".join, contexts[1:]),
        *texts[40:42],
    ]
    assert [row["is_shared"] for row in rows] == [True] * 40 + [False] * 2 + [True] * 2
    start = len(contexts[1][0]) + 1
    passage = {
        "start": start,
        "end": start + len(common),
        "words": 50,
        "edits": 0,
        "source_doc_id": 0,
    }
    assert (rows[1]["passages"], rows[1]["n_removed"]) == ([passage], len(common) + 1)
    assert rows[-1]["text"] == between


def test_detects_edited_passages_and_preserves_surrounding_text(spark):
    rng = Random(6)
    originals = [words(rng, 100) for _ in range(100)]
    contexts = [(generate_text(rng, 30), generate_text(rng, 30)) for _ in originals]
    texts = [
        f"{generate_text(rng, 15)} {' '.join(original)} {generate_text(rng, 15)}"
        for original in originals
    ]
    texts += [
        f"{a} {' '.join(apply_random_edits(rng, original, 6))} {b}"
        for (a, b), original in zip(contexts, originals)
    ]
    rows = collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
    assert [row["text"] for row in rows[:100]] == texts[:100]
    assert all(
        row["text"].startswith(a) and row["text"].endswith(b)
        for (a, b), row in zip(contexts, rows[100:])
    )
    detected = [
        (i, passage) for i, row in enumerate(rows[100:]) for passage in row["passages"]
    ]
    assert all(
        passage["source_doc_id"] == i and passage["edits"] <= 6
        for i, passage in detected
    )
    assert sum(passage["words"] >= 85 for _, passage in detected) >= 98


def replace_words(rng: Random, original: list[str], positions: range) -> str:
    return " ".join(
        generate_text(rng, 1) if i in positions else word
        for i, word in enumerate(original)
    )


def test_detects_passages_with_evenly_spaced_edits_up_to_limit(spark):
    rng = Random(8)
    originals = [words(rng, 60) for _ in range(30)]
    copies = [
        replace_words(rng, original, range(3, 57, 5 + i % 6))
        for i, original in enumerate(originals)
    ]
    texts = [
        *map(" ".join, originals),
        *(f"before{i} {copy} after{i}" for i, copy in enumerate(copies)),
    ]
    rows = collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        *texts[:30],
        *(f"before{i} after{i}" for i in range(30)),
    ]


def test_detects_passages_despite_earlier_partial_matches(spark):
    rng, sources, copies = Random(9), [], []
    for size, fragments in [
        (60, [(0, 45), (15, 60)]),
        (55, [(0, 45)]),
        (50, [(0, 49), (1, 50)]),
    ]:
        original = words(rng, size)
        sources += [
            *(" ".join(original[start:end]) for start, end in fragments * 3),
            " ".join(original),
        ]
        copies += [" ".join(original), replace_words(rng, original, range(5, size, 10))]
    # The first text containing both ends of this passage differs too much in the middle, so a second source is selected.
    original = words(rng, 60)
    sources += [
        " ".join(original[:45]),
        " ".join(original[15:]),
        replace_words(rng, original, range(24, 36)),
    ]
    sources.append(" ".join(original))
    copies.append(replace_words(rng, original, range(5, 60, 10)))
    texts = [f"before{i} {text} after{i}" for i, text in enumerate(sources + copies)]
    rows = collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
    assert [row["text"] for row in rows[len(sources) :]] == [
        f"before{i} after{i}" for i in range(len(sources), len(rows))
    ]
    assert [row["text"] for row in rows[: len(sources) - 1]] == texts[
        : len(sources) - 1
    ]
    assert [row["is_shared"] for row in rows[:7]] == [False] * 6 + [True]


def test_detects_passage_adjacent_to_heavily_edited_text():
    source = list(range(300))
    target = [word if word < 60 or word % 10 >= 6 else -1 for word in source]
    chain = [Anchor(0, 0, 60), *(Anchor(i, i, 4) for i in range(66, 300, 10))]
    assert list(align_chain(chain, target, source, PassageSearchConfig().admits)) == [
        (0, 90, 18)
    ]


def generate_repetitive_pairs(count: int) -> list[tuple[list[int], list[int]]]:
    """Generate `(edited, original)` token sequences with a small vocabulary and many runs of repeated tokens."""
    rng, pairs = Random(10), []
    for _ in range(count):
        source = [
            word
            for _ in range(12)
            for word in [rng.randrange(25)] * rng.choice([1, 1, 2, 6, 20])
        ]
        target = list(source)
        for position in rng.choices(range(len(source)), k=rng.randrange(20)):
            target[position : position + rng.randrange(3)] = [
                rng.randrange(60)
            ] * rng.randrange(3)
        pairs.append((target, source))
    return pairs


def test_batch_alignment_matches_per_anchor_alignment():
    admits, cases = PassageSearchConfig().admits, []
    for target, source in generate_repetitive_pairs(60):
        unverified_anchors = [Anchor(0, 500, 4), Anchor(0, 0, 500), Anchor(5, 5, 4)]
        cases += [
            (target, source, anchor)
            for anchor in find_maximal_matches(target, source, 4) + unverified_anchors
        ]
    *sides, anchors = zip(*cases)
    sizes = [np.array(list(map(len, texts))) for texts in sides]
    batches = (
        Readings(np.concatenate(texts), sizes_to_offsets(lengths)[:-1], lengths)
        for texts, lengths in zip(sides, sizes)
    )
    actual = align_anchors(*batches, np.array(anchors).T, admits)
    expected = [
        [i, *passage]
        for i, (*texts, anchor) in enumerate(cases)
        for passage in align_chain([anchor], *texts, admits)
    ]
    assert len(expected) > 100 and sorted(actual.T.tolist()) == sorted(expected)


def test_prefilter_prunes_low_overlap_texts_without_false_negatives():
    def passes_prefilter(text: list[int], other: list[int], min_words: int) -> bool:
        return (
            len(
                filter_alignable_positions(
                    np.zeros(len(text), int),
                    np.flatnonzero(np.isin(text, other)),
                    min_words,
                    0.8,
                )
            )
            > 0
        )

    for target, source in generate_repetitive_pairs(150):
        chains = iter_best_chains(find_maximal_matches(target, source, 4), 3)
        if any(
            passage
            for chain in chains
            for passage in align_chain(
                chain, target, source, PassageSearchConfig().admits
            )
        ):
            assert passes_prefilter(target, source, 50) and passes_prefilter(
                source, target, 40
            )
    assert [
        passes_prefilter([1, *[0] * size, 2], [0] * 60, 50) for size in (49, 50)
    ] == [False, True]


def test_periodic_text_does_not_cause_row_explosion(spark):
    config = PassageSearchConfig()
    tiles_df = passages._build_chains(
        deduplicate_texts(documents(spark, ["la " * 20, "la " * 900])), config
    )
    pairs = (
        passages._build_fragment_pairs(passages._extract_fragments(tiles_df), config)
        .select("pair", "text_id")
        .collect()
    )
    assert tiles_df.count() == 1
    assert len(pairs) == len(set(pairs)) > 0


def test_passage_removal_handles_edge_cases(spark):
    rng = Random(7)
    duplicated = generate_text(rng, 60)
    self_repeated = generate_text(rng, 60)
    long_doc_words = words(rng, 60_000)
    cases = [
        (0, None, None),
        (1, "", ""),
        (2, "short", "short"),
        (3, "short", "short"),
        (4, duplicated, duplicated),
        (4, duplicated, duplicated),
        (5, duplicated, ""),
        (6, f"{self_repeated} {self_repeated}", f"{self_repeated} {self_repeated}"),
        (7, " ".join(long_doc_words), " ".join(long_doc_words)),
        (8, "Début:\n" + "\t".join(long_doc_words[100:]) + "\n", "Début:"),
        (9, f"one {'ha ho ' * 200}two", f"one {'ha ho ' * 200}two"),
        (10, f"three {'ha ho ' * 202}four", "three ha ho ha ho four"),
        (11, f"{duplicated} again {duplicated}", "again"),
        (None, f"{duplicated.replace('k', 'K')} fin", "fin"),
    ]
    docs = documents(spark, [case[1] for case in cases], [case[0] for case in cases])
    rows = collect_sorted_rows(
        remove_repeated_passages(
            with_conflicting_columns(docs, "passages", "n_removed")
        )
    )
    assert [row["text"] for row in rows] == [case[2] for case in cases]
    assert [row["n_removed"] for row in rows] == [
        len(text or "") - len(expected or "") for _, text, expected in cases
    ]
    assert rows[6]["passages"][0]["source_doc_id"] == 4
    assert conflicting_columns_preserved(rows)


def test_rejects_seed_words_too_large_for_min_words():
    with pytest.raises(ValueError, match="seed_words"):
        PassageSearchConfig(min_words=20)
