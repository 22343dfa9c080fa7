"""SentencePiece vocabulary and segmentation lattice for sampling tokenizations of a batch of texts."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from callpulse.llm.arrays import mix, sizes_to_offsets, owners_of, concat_ranges
from callpulse.llm.texts import Texts


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model. Arrays are indexed by piece id unless noted otherwise."""

    spellings: pa.Array
    log_probs: np.ndarray
    unknown_id: int
    leading_space: bool
    byte_ids: np.ndarray  # indexed by byte value
    is_character: np.ndarray
    joinable: (
        np.ndarray
    )  # indexed by byte pair: whether the pair can be adjacent within a piece or UTF-8 character
    trie_steps: (
        pd.Index
    )  # entry `n` is the key `256 * node + byte` of the transition to node `n + 1`
    trie_ids: np.ndarray  # indexed by transition: id of the piece it completes, or -1

    @classmethod
    def of(
        cls,
        pieces: dict[int, str],
        log_probs: np.ndarray,
        byte_ids: list[int],
        unknown_id: int,
        leading_space: bool,
    ) -> "Vocabulary":
        """Build a vocabulary from a mapping of id to text for the normal pieces.

        Ids other than normal pieces, byte pieces and the unknown piece decode to empty bytes.
        """
        spellings = [b""] * len(log_probs)
        spellings[unknown_id] = " ⁇ ".encode()
        for byte, piece_id in enumerate(byte_ids):
            spellings[piece_id] = bytes([byte])
        is_character = np.zeros(len(log_probs), bool)
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        transitions, terminal_ids = {}, {}
        for piece_id, piece in pieces.items():
            spellings[piece_id] = piece_bytes = piece.encode()
            is_character[piece_id] = len(piece) == 1
            joinable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_ids[node] = piece_id
        trie = pd.Index(list(transitions)), np.array(
            [terminal_ids.get(node, -1) for node in transitions.values()], np.int32
        )
        return cls(
            pa.array(spellings),
            log_probs,
            unknown_id,
            leading_space,
            np.int32(byte_ids),
            is_character,
            joinable,
            *trie
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each sequence of piece ids to bytes, stripping the leading space added during encoding."""
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        pieces = Texts.of(self.spellings.take(ids))
        decoded = pieces.spans(
            pieces.offsets[offsets[:-1]], pieces.offsets[offsets[1:]]
        ).to_pylist()
        return (
            [text.removeprefix(b" ") for text in decoded]
            if self.leading_space
            else decoded
        )


class SampledPaths(NamedTuple):
    """One sampled path per text, stored as edge indices and the offset at which each unit's edges start."""

    edges: np.ndarray
    unit_offsets: np.ndarray


class Lattice:
    """All segmentations of a batch of texts, with each edge's probability conditioned on its start position.

    Texts are split into units (mostly words) at boundaries that no piece can span. Units are independent, so they
    are deduplicated and each is processed once. A state is a byte position in a distinct unit, and an edge is a
    piece that starts at that position.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Texts, alpha: float):
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        self._unit_bounds = np.flatnonzero(is_boundary)
        self._text_starts = texts.offsets[:-1]
        self.text_units = np.searchsorted(self._unit_bounds, texts.offsets)
        buffers = [None, pa.py_buffer(self._unit_bounds), pa.py_buffer(texts.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self._unit_bounds) - 1, buffers
        ).dictionary_encode()
        units = Texts.of(encoded.dictionary)
        self._unit_states = units.offsets[encoded.indices.to_numpy()]

        remaining_bytes = units.offsets[1:][owners_of(units.offsets)] - np.arange(
            len(units.data)
        )
        self.states, self._sizes, self.ids = self._find_edges(
            vocabulary, units.data, remaining_bytes
        )
        self.first_edges = sizes_to_offsets(
            np.bincount(self.states, minlength=len(remaining_bytes))
        )
        self.next_states = np.where(
            self._sizes < remaining_bytes[self.states], self.states + self._sizes, -1
        )
        self.log_chances = self._normalise(
            alpha * vocabulary.log_probs[self.ids], remaining_bytes
        )
        self.chances = np.exp(self.log_chances)
        # Integer sums are exact, so a unit's sampling thresholds don't depend on the preceding units.
        cumulative = sizes_to_offsets((self.chances * 2**32).astype(np.int64))
        self._thresholds = np.minimum(
            cumulative[1:] - cumulative[self.first_edges[self.states]], 2**32 - 1
        ).astype(np.uint32)
        self._thresholds[self.first_edges[1:] - 1] = 2**32 - 1

    @staticmethod
    def _find_edges(
        vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start state, byte length and piece id of every edge, sorted by state and then longest first.

        Characters with no piece of their own use byte fallback.
        """
        matches = []
        has_char_piece = np.zeros(len(data), bool)
        states = np.arange(len(data))
        transitions = np.full(len(data), -1)
        size = 0
        while len(states):
            transitions = vocabulary.trie_steps.get_indexer(
                256 * (transitions + 1) + data[states + size]
            )
            ids = vocabulary.trie_ids[transitions]
            size = size + 1
            matched = np.flatnonzero((transitions >= 0) & (ids >= 0))
            starts, ids = states[matched], ids[matched]
            matches.insert(0, (starts, np.full(len(starts), size, np.int32), ids))
            has_char_piece[starts[vocabulary.is_character[ids]]] = True
            extendable = np.flatnonzero(
                (transitions >= 0) & (remaining_bytes[states] > size)
            )
            states = states[extendable]
            transitions = transitions[extendable]
        starts = np.flatnonzero(~has_char_piece)
        matches.append(
            (starts, np.ones(len(starts), np.int32), vocabulary.byte_ids[data[starts]])
        )
        columns = [np.concatenate(column) for column in zip(*matches)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(column[order] for column in columns)

    def _normalise(self, scores: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        """Compute each edge's log probability given its start state, using the backward algorithm on each unit."""
        backward_scores = np.zeros(len(remaining_bytes) + 1)
        states = np.flatnonzero(remaining_bytes == 1)
        while len(states):
            edge_starts = self.first_edges[states]
            edge_counts = self.first_edges[states + 1] - edge_starts
            edges = concat_ranges(edge_starts, edge_counts)
            scores[edges] = path_scores = (
                scores[edges] + backward_scores[self.next_states[edges]]
            )
            backward_scores[states] = np.logaddexp.reduceat(
                path_scores, sizes_to_offsets(edge_counts)[:-1]
            )
            states = states[remaining_bytes[states - 1] > 1] - 1
        return scores - backward_scores[self.states]

    def draw(self, seeds: np.ndarray) -> SampledPaths:
        """Sample one path per text. The randomness for each text depends only on its seed."""
        positions = self._unit_bounds[:-1]
        states = self._unit_states
        keys = (seeds.view(np.int64) - self._text_starts)[owners_of(self.text_units)]
        sampled_edges = np.full(self._unit_bounds[-1], -1, np.int32)
        while len(states):
            random_values = mix((keys + positions).view(np.uint64)).astype(np.uint32)
            edges = self.first_edges[states]
            pending = np.flatnonzero(random_values > self._thresholds[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    random_values[pending] > self._thresholds[edges[pending]]
                ]
            sampled_edges[positions] = edges
            states = self.next_states[edges]
            active = np.flatnonzero(states >= 0)
            positions = positions[active] + self._sizes[edges[active]]
            states = states[active]
            keys = keys[active]
        edges = sampled_edges[np.flatnonzero(sampled_edges >= 0)].astype(np.int64)
        return SampledPaths(
            edges, np.append(0, np.flatnonzero(self.next_states[edges] < 0) + 1)
        )
