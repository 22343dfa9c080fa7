"""Seed-chain-extend alignment for finding matching passages between two texts."""

from collections.abc import Callable, Iterator, Sequence
from itertools import product, takewhile
from operator import eq
from typing import NamedTuple

import numpy as np

from callpulse.llm.alignment import (
    Readings,
    edit_distance,
    common_prefix_lengths,
    extend_alignment,
    extend_alignments,
)
from callpulse.llm.arrays import changes

# Penalty per word between a chain's anchors, in either text. Each anchor word scores one point.
GAP_COST = 0.125
# A gap between two anchors with more edits than this is treated as unrelated text and ends the passage.
_MAX_GAP_EDITS = 10


class Anchor(NamedTuple):
    """An exact match of `words` words, starting at offset `target` in one text and `source` in the other."""

    target: int
    source: int
    words: int


class Passage(NamedTuple):
    """The word range `[start, end)` in the target text, and its edit count along the alignment."""

    start: int
    end: int
    edits: int


class _MaxFenwickTree:
    """Fenwick tree with O(log n) prefix-maximum queries and updates. Entries can only increase."""

    def __init__(self, size: int, min_entry: tuple):
        self._least = min_entry
        self._tree = [min_entry] * (size + 1)

    def lift(self, index: int, entry: tuple) -> None:
        tree, index = self._tree, index + 1
        while index < len(tree) and tree[index] < entry:
            tree[index] = entry
            index += index & -index

    def below(self, index: int) -> tuple:
        tree, max_entry = self._tree, self._least
        while index:
            if tree[index] > max_entry:
                max_entry = tree[index]
            index &= index - 1
        return max_entry


def _index_seeds(
    words: list[int], width: int
) -> dict[tuple, dict[int | None, list[int]]]:
    """Map each seed to its positions, grouped by the preceding word."""
    positions: dict[tuple, dict[int | None, list[int]]] = {}
    for pos, (prev_word, seed) in enumerate(
        zip([None, *words], zip(*(words[shift:] for shift in range(width))))
    ):
        positions.setdefault(seed, {}).setdefault(prev_word, []).append(pos)
    return positions


def find_maximal_matches(
    target: list[int], source: list[int], width: int
) -> list[Anchor]:
    """Return all maximal exact matches of at least `width` words, sorted by position.

    A match can only start where the preceding words differ, so interior positions of two periodic regions are
    never paired.
    """
    target_seeds = _index_seeds(target, width)
    source_seeds = _index_seeds(source, width)
    return sorted(
        _verify_anchor(Anchor(*starts, len(target)), target, source)
        for seed in target_seeds.keys() & source_seeds.keys()
        for target_prev, source_prev in product(target_seeds[seed], source_seeds[seed])
        if target_prev is None or target_prev != source_prev
        for starts in product(
            target_seeds[seed][target_prev], source_seeds[seed][source_prev]
        )
    )


def score_chains(
    anchors: Sequence[Anchor], overlap: int
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each anchor, and the anchor's predecessor index (-1 if none).

    A predecessor must end at most `overlap` words past the anchor's start in both texts. Anchors are swept in target
    order. Because the gap cost is linear, an anchor's contribution to any successor is a single value, so a Fenwick
    tree over source positions can look up the best eligible predecessor.
    """
    ends = [
        (anchor.target + anchor.words - overlap, anchor.source + anchor.words - overlap)
        for anchor in anchors
    ]
    positions = {
        *(source for _, source in ends),
        *(anchor.source for anchor in anchors),
    }
    rank = {pos: index for index, pos in enumerate(sorted(positions))}
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(rank), (-float("inf"), -1))
    scores = [0.0] * len(anchors)
    predecessors = [-1] * len(anchors)
    for i in sorted(range(len(anchors)), key=anchors.__getitem__):
        target, source, length = anchors[i]
        while pending and ends[pending[-1]][0] <= target:
            j = pending.pop()
            tree.lift(
                rank[ends[j][1]],
                (scores[j] + GAP_COST * (sum(ends[j]) + 2 * overlap), j),
            )
        best_value, best_index = tree.below(rank[source] + 1)
        gain = best_value - GAP_COST * (target + source)
        scores[i], predecessors[i] = (
            (length + gain, best_index) if gain > 0 else (length, -1)
        )
    return scores, predecessors


def iter_best_chains(anchors: Sequence[Anchor], overlap: int) -> Iterator[list[Anchor]]:
    """Yield disjoint chains covering all anchors, best first. Backtracking stops at an anchor that is already used."""
    scores, predecessors = score_chains(anchors, overlap)
    used = {-1}
    for i in sorted(range(len(anchors)), key=lambda i: (-scores[i], anchors[i])):
        chain = []
        while i not in used:
            used.add(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def _verify_anchor(anchor: Anchor, target: list[int], source: list[int]) -> Anchor:
    """Truncate the anchor at its first mismatching word."""
    target_pos, source_pos, length = anchor
    matches = map(
        eq,
        target[target_pos : target_pos + length],
        source[source_pos : source_pos + length],
    )
    return Anchor(target_pos, source_pos, sum(takewhile(bool, matches)))


def _split_chain(
    chain: Sequence[Anchor], target: list[int], source: list[int]
) -> Iterator[list[tuple[Anchor, int]]]:
    """Split a chain at gaps over `_MAX_GAP_EDITS`, pairing each anchor with the cumulative edits in its segment."""
    segment, end, edits = [], (0, 0), 0
    for anchor in chain:
        anchor = _verify_anchor(anchor, target, source)
        overlap = max(end[0] - anchor.target, end[1] - anchor.source, 0)
        if anchor.words <= overlap:
            continue
        anchor = Anchor(
            anchor.target + overlap, anchor.source + overlap, anchor.words - overlap
        )
        gap_edits = (
            edit_distance(
                target[end[0] : anchor.target], source[end[1] : anchor.source]
            )
            if segment
            else 0
        )
        edits += gap_edits
        if gap_edits > _MAX_GAP_EDITS:
            yield segment
            segment, edits = [], 0
        segment.append((anchor, edits))
        end = anchor.target + anchor.words, anchor.source + anchor.words
    if segment:
        yield segment


def filter_alignable_positions(
    text_ids: np.ndarray, positions: np.ndarray, min_words: int, min_match_ratio: float
) -> np.ndarray:
    """Keep the shared-word `positions` in regions where `align_chain` could align at least `min_words` words.

    `text_ids` maps each position to its text. A word is shared if it occurs anywhere in the other text. An alignment
    starts and ends on shared words, contains at least `min_match_ratio` of them, and has at most `_MAX_GAP_EDITS`
    words between consecutive ones.
    """
    ranks = np.arange(len(positions))
    region_ids = np.cumsum(
        changes(text_ids[positions])
        | (np.diff(positions, prepend=0) > _MAX_GAP_EDITS + 1)
    )
    # Offset the shared-word surplus of each region by enough that no window can span two regions.
    surplus = ranks - min_match_ratio * positions - region_ids * (len(text_ids) + 1)
    suffix_max = np.append(np.maximum.accumulate(surplus[::-1])[::-1], -np.inf)
    is_valid_start = (
        suffix_max[np.searchsorted(positions, positions + min_words - 1)] - surplus
        > min_match_ratio - 1 - 1e-3
    )
    return positions[np.isin(region_ids, region_ids[is_valid_start])]


def align_chain(
    chain: Sequence[Anchor],
    target: list[int],
    source: list[int],
    is_match: Callable[[int, int], bool],
) -> Iterator[Passage]:
    """Align the gaps between a chain's anchors, split at gaps with too many edits, and extend each segment's ends.

    `is_match` is a predicate on word count and edit count. If it rejects a segment, the longest accepted subranges
    are yielded instead, so that heavy edits next to a passage do not hide it.
    """
    for segment in _split_chain(chain, target, source):
        (first, _), (last, total_edits) = segment[0], segment[-1]
        left_ext = extend_alignment(
            target[: first.target][::-1], source[: first.source][::-1]
        )
        right_ext = extend_alignment(
            target[last.target + last.words :], source[last.source + last.words :]
        )
        starts = [
            (first.target - left_ext.one, -left_ext.edits),
            *((anchor.target, edits) for anchor, edits in segment),
        ]
        ends = [(anchor.target + anchor.words, edits) for anchor, edits in segment]
        ends.append((ends[-1][0] + right_ext.one, total_edits + right_ext.edits))
        for start, start_edits in starts:
            if valid_ends := [
                i
                for i, (end, edits) in enumerate(ends)
                if is_match(end - start, edits - start_edits)
            ]:
                (end, edits), *ends = ends[valid_ends[-1] :]
                yield Passage(start, end, edits - start_edits)


def align_anchors(
    target: Readings,
    source: Readings,
    anchors: np.ndarray,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Vectorized `align_chain` for single-anchor chains, each with its own text pair. Periodic text produces many.

    The rows of `anchors` are the `Anchor` fields. The rows of the result are the anchor index and the `Passage` fields.
    """
    target_pos, source_pos, lengths = anchors
    target, source = target.without(target_pos), source.without(source_pos)
    lengths = common_prefix_lengths(
        target._replace(sizes=np.minimum(target.sizes, lengths)), source
    )
    backward = (
        side._replace(starts=side.starts - 1, step=-1) for side in (target, source)
    )
    left_words, left_edits = extend_alignments(
        *(
            side._replace(sizes=pos * (lengths > 0))
            for side, pos in zip(backward, (target_pos, source_pos))
        )
    )
    right_words, right_edits = extend_alignments(
        target.without(lengths), source.without(lengths)
    )
    anchor_end_unused = lengths > 0
    extended_end_unused = lengths > 0
    results = []
    for start, edits in ((target_pos - left_words, left_edits), (target_pos, 0)):
        extended = extended_end_unused & is_match(
            target_pos + lengths + right_words - start, edits + right_edits
        )
        accepted = extended | anchor_end_unused & is_match(
            target_pos + lengths - start, edits
        )
        passages = (
            np.arange(len(target_pos)),
            start,
            target_pos + lengths + right_words * extended,
            edits + right_edits * extended,
        )
        results.append(np.stack(passages)[:, accepted])
        anchor_end_unused = anchor_end_unused & ~accepted
        extended_end_unused = extended_end_unused & ~extended
    return np.hstack(results)
