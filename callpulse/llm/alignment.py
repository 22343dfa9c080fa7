"""Edit distance and alignment extension for short sequences of word hashes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Penalty per edit during alignment extension, where each aligned word scores one point.
_EDIT_PENALTY = 3
_X_DROP = 12
# An extension that finds no matching words terminates within this many words.
_LOOKAHEAD_WORDS = -(-_X_DROP // (_EDIT_PENALTY - 1)) + 1
# Extensions that terminate within this many words are cached and reused for identical prefixes.
_CACHE_PREFIX_WORDS = 24


def _myers_last_row(
    pattern: Sequence[int], text: Sequence[int], anchored: bool
) -> list[int]:
    """Return the edit distance to `pattern` at each end position in `text`, using Myers's bit-vector algorithm.

    Compares against the entire prefix if `anchored`, otherwise the closest substring. The pattern must not be empty.
    """
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    row = [len(pattern)]
    for word in text:
        matches = match_masks.get(word, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        row.append(row[-1] + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1))
        horiz_pos = horiz_pos << 1 | anchored
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return row


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the Levenshtein distance: the minimum number of insertions, deletions and substitutions."""
    if left == right:
        return 0
    return _myers_last_row(left, right, anchored=True)[-1] if left else len(right)


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return `(distance, start, end)` of the best match for `pattern`. Ties go to the earliest end, then shortest."""
    row = _myers_last_row(pattern, text, anchored=False)
    distance = min(row)
    end = row.index(distance)
    window = text[max(end - len(pattern) - distance, 0) : end]
    return (
        distance,
        end
        - _myers_last_row(pattern[::-1], window[::-1], anchored=True).index(distance),
        end,
    )


class Extension(NamedTuple):
    """A prefix alignment: the number of words consumed from each sequence, and the edit count."""

    one: int
    other: int
    edits: int


def _wavefront_search(
    left: Sequence[int], right: Sequence[int]
) -> tuple[Extension, int]:
    """Return the best extension and the furthest position examined in either sequence."""
    best = Extension(0, 0, 0)
    best_score = 0
    max_pos = 0
    wavefront = {0: 0}
    edits = 0
    left_len = len(left)
    right_len = len(right)
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, i in wavefront.items():
            j = i + diagonal
            while i < left_len and j < right_len and left[i] == right[j]:
                i, j = i + 1, j + 1
            if not edits and set(left[i : i + _LOOKAHEAD_WORDS]).isdisjoint(
                right[i : i + _LOOKAHEAD_WORDS]
            ):
                return Extension(i, i, 0), i + _LOOKAHEAD_WORDS
            shorter, longer = (i, j) if diagonal > 0 else (j, i)
            score = shorter - _EDIT_PENALTY * edits
            if longer > max_pos:
                max_pos = longer
            if score > best_score:
                best, best_score = Extension(i, j, edits), score
            if score > best_score - _X_DROP:
                for next_diag, next_i in (
                    (diagonal, i + 1),
                    (diagonal + 1, i),
                    (diagonal - 1, i + 1),
                ):
                    if (
                        next_wavefront.get(next_diag, -1) < next_i <= left_len
                        and next_i + next_diag <= right_len
                    ):
                        next_wavefront[next_diag] = next_i
        wavefront, edits = next_wavefront, edits + 1
    return best, max_pos


def extend_alignment(left: Sequence[int], right: Sequence[int]) -> Extension:
    """Return the best-scoring prefix alignment, using wavefront search with X-drop pruning."""
    return _wavefront_search(left, right)[0]


class Readings(NamedTuple):
    """A batch of sequence views into one array, each with `sizes` words from `starts` in the direction of `step`."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    step: int = 1

    def without(self, counts: np.ndarray) -> "Readings":
        """Drop the first `counts` words of each sequence."""
        return self._replace(
            starts=self.starts + self.step * counts, sizes=self.sizes - counts
        )

    def heads(self, indices: np.ndarray, count: int) -> np.ndarray:
        """Return the first `count` words of each selected sequence as a column. Values past its end are arbitrary."""
        return self.words.take(
            self.starts[indices] + self.step * np.arange(count)[:, None], mode="clip"
        )

    def listed(self, index: int) -> list[int]:
        """Return the sequence at `index` as a list."""
        return self.words[self.starts[index] :: self.step][: self.sizes[index]].tolist()


def common_prefix_lengths(left: Readings, right: Readings) -> np.ndarray:
    """Return the length of the longest common prefix of each sequence pair."""
    limits = np.maximum(np.minimum(left.sizes, right.sizes), 0)
    lengths = np.zeros(len(limits), int)
    active = np.flatnonzero(limits)
    while len(active):
        width = min(8 * len(limits) // len(active), (limits - lengths)[active].max())
        mismatches = left.without(lengths).heads(active, width) != right.without(
            lengths
        ).heads(active, width)
        has_mismatch = mismatches.any(axis=0)
        lengths[active[has_mismatch]] += mismatches[:, has_mismatch].argmax(axis=0)
        lengths[active[~has_mismatch]] += width
        active = active[~has_mismatch & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)


def extend_alignments(left: Readings, right: Readings) -> tuple[np.ndarray, np.ndarray]:
    """Run `extend_alignment` on each sequence pair, returning the words consumed from `left` and the edit counts."""
    prefix_lengths = common_prefix_lengths(left, right)
    left, right = left.without(prefix_lengths), right.without(prefix_lengths)
    pending = np.flatnonzero((left.sizes > 0) & (right.sizes > 0))
    lookahead_matches = left.heads(pending, _LOOKAHEAD_WORDS)[:, None] == right.heads(
        pending, _LOOKAHEAD_WORDS
    )
    pending = pending[lookahead_matches.any(axis=(0, 1))]
    sizes = (
        np.minimum(side.sizes[pending], _CACHE_PREFIX_WORDS) for side in (left, right)
    )
    cache_keys = np.vstack(
        [
            left.heads(pending, _CACHE_PREFIX_WORDS),
            right.heads(pending, _CACHE_PREFIX_WORDS),
            *sizes,
        ]
    ).T
    cache: dict[bytes, Extension] = {}
    consumed = np.zeros_like(prefix_lengths)
    edits = np.zeros_like(prefix_lengths)
    for index, cache_key in zip(
        pending.tolist(),
        map(np.ndarray.tobytes, cache_keys.astype(np.int32, order="C")),
    ):
        if (extension := cache.get(cache_key)) is None:
            extension, max_pos = _wavefront_search(
                left.listed(index), right.listed(index)
            )
            if max_pos + 1 < _CACHE_PREFIX_WORDS:
                cache[cache_key] = extension
        consumed[index], _, edits[index] = extension
    return prefix_lengths + consumed, edits
