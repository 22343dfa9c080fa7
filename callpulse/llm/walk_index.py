"""Approximate matching of benchmark items in texts by word edit distance, using random walks and bit sampling.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) walks over a window of words: each step emits the
current word and advances on a random bit determined by the step and the word. Walks over two windows that differ by
an edit quickly resynchronize, so a small edit distance gives a small Hamming distance. Hashing a few sampled steps
then makes similar windows collide, and every collision is verified with the exact edit distance.

Items of similar length share the same sliding windows, one starting at every word. An edit changes only a few of an
item's bigrams and trigrams, so a window with too few benchmark n-grams cannot contain a match and is skipped.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from callpulse.llm.alignment import find_closest_substring
from callpulse.llm.arrays import (
    changes,
    hash_windows,
    mix,
    sizes_to_offsets,
    owners_of,
    concat_ranges,
    find_runs,
)
from callpulse.llm.texts import Texts, Words

_ASCII_WORD_BYTES = np.uint8(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)]
)
_SAMPLED_STEPS = 4
_SAMPLES_PER_WALK = 6
_WALKS_PER_ROUND = 4
_MAX_ROUNDS = 64
_NUM_PROBES = 300
_SIZE_CLASS_RATIO = 1.25
_STEPS_PER_BATCH = 1 << 20
_GRAM_WIDTHS = (3, 2)
_PREFIX_BYTES = 20
_UNSPACED_SCRIPTS = ("THAI ", "LAO ", "KHMER ", "MYANMAR ")

MIN_CHARS = 20


def _normalize_texts(texts: pa.Array) -> Texts:
    cleaned = Texts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " ")
    )
    return Texts(_ASCII_WORD_BYTES[cleaned.data], cleaned.offsets)


def normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits, so that matching ignores case and punctuation."""
    return Words.of(_normalize_texts(texts))


def _normalize_spacing(texts: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the `normalized_words` with one space after each, their byte offsets, and each text's first word index."""
    normalized = _normalize_texts(texts)
    words = Words.of(normalized)
    sizes = words.ends - words.starts + 1
    data = normalized.data.take(concat_ranges(words.starts, sizes), mode="clip")
    starts = sizes_to_offsets(sizes)
    data[starts[1:] - 1] = 32
    return Texts(data, starts[words.offsets]), starts, words.offsets


def _is_unspaced_script(char: str) -> bool:
    """Return whether the character belongs to a script that puts no spaces between words or before their endings."""
    return unicodedata.east_asian_width(char) in "WH" or unicodedata.name(
        char, ""
    ).startswith(_UNSPACED_SCRIPTS)


def _is_word_boundary(data: bytes, pos: int) -> bool:
    """Return whether a word may begin or end just before byte offset `pos`."""
    before = data[max(pos - 4, 0) : pos].decode(errors="ignore")
    after = data[pos : pos + 4].decode(errors="ignore")
    return not pos or any(
        char == " " or _is_unspaced_script(char) for char in before[-1:] + after[:1]
    )


class Match(NamedTuple):
    """An item found in a text, with its edit distance and its start and end word positions."""

    text: int
    item: int
    edits: int
    start: int
    end: int


class _HashRound:
    """One round of locality-sensitive hashing for a window size: random walks, sampled steps and item buckets."""

    def __init__(
        self, size: int, words: Words, items: np.ndarray, rng: np.random.Generator
    ):
        self._size = size
        self._coins = rng.integers(
            0, 2**64, (2 * size, _WALKS_PER_ROUND, 1), np.uint64
        ) | np.uint64(1)
        self._walks = np.repeat(np.arange(_WALKS_PER_ROUND), _SAMPLES_PER_WALK)
        # Space out the sampled steps, since adjacent steps often emit the same word.
        stride = min(3, 2 * size // _SAMPLED_STEPS)
        self._steps = stride * np.array(
            [rng.permutation(2 * size // stride)[:_SAMPLED_STEPS] for _ in self._walks]
        )
        keys = self._keys(
            words.hashes, words.offsets[items], words.offsets[items + 1]
        ).ravel()
        order = np.argsort(keys, kind="stable")
        self._firsts, self._counts = find_runs(changes(keys[order]))
        self._buckets = pd.Index(keys[order][self._firsts])
        self._items = items[order % len(items)]

    def _keys(
        self, hashes: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute a hash key for each sample and window. Walks are zero-padded past the end of the window."""
        ends = np.minimum(starts + self._size, limits)
        positions = np.tile(starts, (_WALKS_PER_ROUND, 1))
        embedding = np.empty((len(self._coins), *positions.shape), np.uint64)
        for step, multiplier in enumerate(self._coins):
            embedding[step] = hashes.take(positions, mode="clip") * (positions < ends)
            positions += (embedding[step] * multiplier).view(np.int64) < 0
        keys = np.arange(len(self._walks), dtype=np.uint64)[:, None]
        for steps in self._steps.T:
            keys = mix(keys + embedding[steps, self._walks])
        return keys

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of `item << 32 | start` for the windows that share a hash key with an item."""
        batch_size = max(_STEPS_PER_BATCH // self._coins.size, 1)
        for offset in range(0, len(starts), batch_size):
            batch = slice(offset, offset + batch_size)
            buckets = self._buckets.get_indexer(
                self._keys(hashes, starts[batch], limits[batch]).ravel()
            )
            hits = np.flatnonzero(buckets >= 0)
            counts = self._counts[buckets[hits]]
            items = self._items[concat_ranges(self._firsts[buckets[hits]], counts)]
            yield np.unique(
                items << 32
                | np.repeat(starts[batch][hits % len(starts[batch])], counts)
            )


class _SizeClass(NamedTuple):
    """Items of similar length: their maximum match length, minimum intact n-grams per width, and hash rounds."""

    reach: int
    intact: dict[int, int]
    rounds: list[_HashRound]


class _ShortItemIndex:
    """An exact-match index of short items, keyed by the bytes of their words joined with single spaces.

    A match must begin and end at a word boundary, which can be anywhere in a script without spaces between words.
    """

    def __init__(self, texts: pa.Array, items: np.ndarray, min_chars: int):
        joined, _, _ = _normalize_spacing(texts.take(items))
        patterns = [
            span[:-1]
            for span in joined.spans(
                joined.offsets[:-1], joined.offsets[1:]
            ).to_pylist()
        ]
        self._items: dict[bytes, list[int]] = {}
        for item, pattern in zip(items.tolist(), patterns):
            if (
                sum(
                    1 + _is_unspaced_script(char)
                    for char in pattern.decode()
                    if char != " "
                )
                >= min_chars
            ):
                self._items.setdefault(pattern, []).append(item)
        self._head = min([_PREFIX_BYTES, *map(len, self._items)])
        self._lengths: dict[int, set[int]] = {}
        for pattern in self._items:
            prefix_hash = hash_windows(
                np.frombuffer(pattern[: self._head], np.uint8), self._head
            )
            self._lengths.setdefault(int(prefix_hash[0]), set()).add(len(pattern))
        self._heads = pd.Index(np.array(list(self._lengths), np.uint64))

    def search(self, texts: pa.Array) -> Iterator[Match]:
        """Yield every exact match, ordered by text and position."""
        if not self._items:
            return
        joined, word_starts, word_offsets = _normalize_spacing(texts)
        data = joined.data.tobytes()
        prefix_hashes = hash_windows(joined.data, self._head)
        hits = np.flatnonzero(self._heads.get_indexer(prefix_hashes) >= 0)
        for start, text in zip(
            hits.tolist(), (np.searchsorted(joined.offsets, hits, "right") - 1).tolist()
        ):
            for end in (
                start + length for length in self._lengths[int(prefix_hashes[start])]
            ):
                items = (
                    self._items.get(data[start:end])
                    if end < joined.offsets[text + 1]
                    else None
                )
                if (
                    items
                    and _is_word_boundary(data, start)
                    and _is_word_boundary(data, end)
                ):
                    first, last = (
                        np.searchsorted(word_starts, [start, end - 1], "right")
                        - 1
                        - word_offsets[text]
                    ).tolist()
                    yield from (Match(text, item, 0, first, last + 1) for item in items)


class WalkIndex:
    """An index of benchmark items, with as many hash rounds as are needed to reach the target `recall`.

    A passage matches an item if at most `max_edit_share` of the item's words must be edited. Rounds are added
    until `recall` is reached on probes, which are items with the maximum allowed edits at random positions.
    Items with fewer than `min_words` words require an exact match, and are excluded if they also have fewer than
    `min_chars` letters and digits.
    """

    def __init__(
        self,
        texts: pa.Array,
        max_edit_share: float,
        recall: float,
        min_words: int,
        seed: int,
        min_chars: int = MIN_CHARS,
    ):
        self._words = normalized_words(texts)
        rng = np.random.default_rng(seed)
        self._sizes = np.diff(self._words.offsets)
        self._allowed = (self._sizes * max_edit_share + 1e-9).astype(int)
        self._known_grams = np.zeros(64 << len(self._words.hashes).bit_length(), bool)
        for width in _GRAM_WIDTHS:
            self._known_grams[self._slots(self._words.grams(width)[0])] = True
        self._short = _ShortItemIndex(
            texts, np.flatnonzero(self._sizes < min_words), min_chars
        )
        self._classes: list[_SizeClass] = []
        items = np.flatnonzero(self._sizes >= min_words)
        while len(items):
            in_class = (
                self._sizes[items] <= self._sizes[items].min() * _SIZE_CLASS_RATIO
            )
            self._classes.append(self._calibrate(items[in_class], recall, rng))
            items = items[~in_class]

    def _item(self, item: int) -> list[int]:
        return self._words.hashes[
            self._words.offsets[item] : self._words.offsets[item + 1]
        ].tolist()

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return grams.view(np.int64) & (len(self._known_grams) - 1)

    def _probe(self, item: int, rng: np.random.Generator) -> list[int]:
        words = self._item(item)
        noise = iter(
            rng.integers(0, 2**64, self._allowed[item] + 8, np.uint64).tolist()
        )
        for pos in sorted(
            rng.permutation(len(words))[: self._allowed[item]], reverse=True
        ):
            removed, added = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            words[pos : pos + removed] = [next(noise)] * added
        return [*(next(noise) for _ in range(4)), *words, *noise]

    def _calibrate(
        self, items: np.ndarray, recall: float, rng: np.random.Generator
    ) -> _SizeClass:
        sizes = self._sizes[items]
        max_edits = self._allowed[items]
        min_intact = {
            width: int((sizes - width + 1 - width * max_edits).min())
            for width in _GRAM_WIDTHS
        }
        size_class = _SizeClass(int((sizes + max_edits).max()), min_intact, [])
        source_items = rng.choice(items, _NUM_PROBES)
        probes = [np.uint64(self._probe(item, rng)) for item in source_items]
        hashes = np.concatenate(probes)
        offsets = sizes_to_offsets(list(map(len, probes)))
        windows = self._windows(size_class, self._known_before(hashes), offsets)
        probe_ids = owners_of(offsets)
        found = np.zeros(_NUM_PROBES, bool)
        while found.mean() < recall:
            if len(size_class.rounds) == _MAX_ROUNDS:
                raise ValueError(
                    f"items of {sizes.min()} words reach a recall of only {found.mean():.2f}"
                )
            size_class.rounds.append(
                _HashRound(int(sizes.min()), self._words, items, rng)
            )
            for pairs in size_class.rounds[-1].collisions(hashes, *windows):
                hit_probes = probe_ids[pairs % 2**32]
                found[hit_probes[source_items[hit_probes] == pairs >> 32]] = True
        return size_class

    def _known_before(self, hashes: np.ndarray) -> dict[int, np.ndarray]:
        """For each n-gram width, count the n-grams that start before each word and occur in some item."""
        padded = np.append(hashes, np.zeros(max(_GRAM_WIDTHS), np.uint64))
        slots_by_width = {
            width: self._slots(hash_windows(padded, width)) for width in _GRAM_WIDTHS
        }
        return {
            width: sizes_to_offsets(self._known_grams[slots])
            for width, slots in slots_by_width.items()
        }

    @staticmethod
    def _windows(
        size_class: _SizeClass, prefix_counts: dict, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and text end of each window that has enough known n-grams to contain a match."""
        width = _GRAM_WIDTHS[0]
        padded = np.pad(prefix_counts[width], (0, size_class.reach), mode="edge")
        starts = np.flatnonzero(
            (padded[size_class.reach :] - prefix_counts[width])[: offsets[-1]]
            >= size_class.intact[width]
        )
        limits = offsets[np.searchsorted(offsets, starts, "right")]
        for width, counts in prefix_counts.items():
            ends = np.maximum(
                np.minimum(starts + size_class.reach, limits) - width + 1, starts
            )
            has_enough_grams = counts[ends] - counts[starts] >= size_class.intact[width]
            starts = starts[has_enough_grams]
            limits = limits[has_enough_grams]
        return starts, limits

    def search(self, texts: pa.Array) -> list[Match]:
        """Return the closest match found for each text and item, sorted by both. Ties go to the earliest match."""
        words = normalized_words(texts)
        prefix_counts = self._known_before(words.hashes)
        pairs = [np.empty(0, int)]
        for size_class in self._classes:
            windows = self._windows(size_class, prefix_counts, words.offsets)
            for hash_round in size_class.rounds:
                pairs += hash_round.collisions(words.hashes, *windows)
        items, starts = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        has_gap = np.diff(starts, prepend=0) > self._sizes[items]
        best: dict[tuple[int, int], Match] = {}
        for first, count in zip(*find_runs(changes(items, text_ids) | has_gap)):
            text, item = int(text_ids[first]), int(items[first])
            text_hashes = words.hashes[words.offsets[text] : words.offsets[text + 1]]
            low, high = (
                int(starts[i] - words.offsets[text]) for i in (first, first + count - 1)
            )
            low = max(low - self._sizes[item], 0)
            high = high + 2 * self._sizes[item]
            edits, start, end = find_closest_substring(
                self._item(item), text_hashes[low:high].tolist()
            )
            if edits <= self._allowed[item]:
                match = Match(text, item, edits, int(low + start), int(low + end))
                best[text, item] = min(match, best.get((text, item), match))
        for match in self._short.search(texts):
            best.setdefault((match.text, match.item), match)
        return sorted(best.values())
