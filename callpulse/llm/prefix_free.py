"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A rolling hash selects some windows of a text as triggers. A phrase extends from one trigger through the next, the
dictionary stores the distinct phrases, and the parse encodes the text as a sequence of phrases. A phrase suffix that
contains only its closing trigger is never a prefix of another. Two text suffixes can therefore be compared by their
phrase suffixes, with ties broken by the parse suffixes that follow. The more repetitive the text, the less data
there is to sort.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from callpulse.llm.arrays import (
    changes,
    sliding_uint64,
    mix,
    owners_of,
    concat_ranges,
    sliding_minimum,
)
from callpulse.llm.texts import Texts

_HASHED_BYTES = 8


class TriggerSelector(NamedTuple):
    """Selects closed syncmers (Edgar, 2021) as the triggers for finding repeats of `length` bytes.

    A window is a trigger if its first or last 8-byte substring has the minimum hash. Selection depends only on the
    window's content, yet consecutive triggers are at most `gap` bytes apart, so any `length` bytes contain a
    complete phrase.
    """

    length: int

    @property
    def gap(self) -> int:
        """Maximum distance in bytes between the starts of consecutive triggers."""
        return (self.length - _HASHED_BYTES) // 3

    @property
    def width(self) -> int:
        """Length of a trigger in bytes."""
        return self.gap + _HASHED_BYTES

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of every trigger."""
        hashes = mix(sliding_uint64(texts.data)).astype(np.uint32)
        min_hashes = sliding_minimum(hashes, self.gap + 1)
        starts = np.flatnonzero(
            (hashes[: len(min_hashes)] == min_hashes)
            | (hashes[self.gap :] == min_hashes)
        )
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        in_bounds = starts + self.width <= texts.offsets[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each `values[start:end]`. All ranges must be non-empty."""
    minima = np.empty(len(starts), values.dtype)
    width = 1
    while width <= (ends - starts).max(initial=0):
        active = np.flatnonzero((ends - starts) // width == 1)
        minima[active] = np.minimum(
            values[starts[active]], values[ends[active] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


class PrefixFreeParse:
    """The prefix-free parse of a batch of texts.

    Entry `i` is the phrase that starts at trigger `i`. The last phrase of a text extends to the end of that text.
    """

    def __init__(self, texts: Texts, triggers: TriggerSelector):
        self._texts, self._triggers = texts, triggers
        self._starts, self._owners = triggers.find(texts)
        self._ahead = sliding_window_view(
            np.pad(texts.data, (0, triggers.length)), triggers.length
        )
        is_first = changes(self._owners)
        is_last = np.roll(is_first, -1)
        ends = np.where(
            is_last,
            texts.offsets[self._owners + 1],
            np.roll(self._starts, -1) + triggers.width,
        )
        # The prefix of a text through the end of its first trigger is also a phrase.
        prefixes = (
            texts.offsets[self._owners[is_first]],
            self._starts[is_first] + triggers.width,
        )
        phrases = texts.spans(
            np.append(self._starts, prefixes[0]), np.append(ends, prefixes[1])
        ).dictionary_encode()
        ranks = (
            pc.rank(phrases.dictionary)
            .to_numpy()
            .astype(np.int64)[phrases.indices.to_numpy()]
            - 1
        )
        self._dictionary_size = len(phrases.dictionary)
        self._phrases = ranks[: len(ends)]
        self._previous_phrases = np.roll(self._phrases, 1)
        self._previous_phrases[is_first] = ranks[len(ends) :]

    def _dictionary_ranks(
        self, positions: np.ndarray, entries: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Rank each position's phrase suffix in the dictionary's suffix array. Equal suffixes share a rank."""
        gap = self._triggers.gap
        width = self._triggers.width
        slots = self._previous_phrases[entries] * gap + distances
        lookup = np.full(self._dictionary_size * gap, -1)
        lookup[slots] = positions
        used_slots = np.flatnonzero(lookup >= 0)
        suffixes = self._ahead[lookup[used_slots], : gap + width]
        suffixes[:, width:] *= np.tri(gap, k=-1, dtype=np.uint8)[used_slots % gap]
        strings = suffixes.view(f"S{gap + width}").ravel()
        order = np.argsort(strings)
        lookup[used_slots[order]] = np.cumsum(changes(strings[order]))
        return lookup[slots]

    def _parse_ranks(self) -> np.ndarray:
        """Rank each entry in the parse's suffix array, using prefix doubling up to the repeat length."""
        ranks, depth = _dense_ranks(self._phrases), 1
        while depth < self._triggers.length and ranks.max() + 1 < len(ranks):
            next_ranks = np.zeros_like(ranks)
            next_ranks[:-depth] = (ranks[depth:] + 1) * (
                self._owners[depth:] == self._owners[:-depth]
            )
            ranks = _dense_ranks(ranks * (len(ranks) + 1) + next_ranks)
            depth = 2 * depth
        return ranks

    def _shared_bytes(self, ranks: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) of adjacent-rank parse suffixes, in bytes up to the repeat length."""
        starts = np.empty(ranks.max() + 1, int)
        starts[ranks] = self._starts
        windows = self._ahead[starts]
        mismatches = windows[1:] != windows[:-1]
        return np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self._triggers.length
        )

    def sorted_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of all `length`-byte windows in suffix order, and whether each differs from the previous.

        At least one text must have `length` bytes or more.
        """
        offsets = self._texts.offsets
        length = self._triggers.length
        positions = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
        )
        entries = owners_of(np.append(0, self._starts + 1))[positions]
        distances = self._starts[entries] - positions
        parse_ranks = self._parse_ranks()
        keys = (
            self._dictionary_ranks(positions, entries, distances) * len(parse_ranks)
            + parse_ranks[entries]
        )
        order = np.argsort(keys)
        suffix_ranks, tail_ranks = np.divmod(keys[order], len(parse_ranks))
        differs = changes(suffix_ranks)
        unresolved = np.flatnonzero(~differs & changes(tail_ranks))
        lcp = _range_minima(
            self._shared_bytes(parse_ranks),
            tail_ranks[unresolved - 1],
            tail_ranks[unresolved],
        )
        differs[unresolved] = distances[order[unresolved]] + lcp < length
        return positions[order], differs
