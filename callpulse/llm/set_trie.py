"""In-memory Jaccard self-join using a prefix tree. Each task of the corpus-wide join runs it on its own tile."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from callpulse.llm.arrays import owners_of


class _Subtree(NamedTuple):
    """The sets at positions `[low, high)` in trie order, which share their first `depth` tokens."""

    low: int
    high: int
    depth: int


class SetTrie:
    """A path-compressed trie that stores each set as a sequence of tokens in one global order.

    Set `i` is `tokens[offsets[i]:offsets[i + 1]]`, which must be sorted ascending and non-empty. `sizes[i]` may
    exceed that length, since tokens unique to one set can be omitted.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        distinct_tokens, ranks = np.unique(tokens, return_inverse=True)
        paths = np.split(ranks, offsets[1:-1])
        self._order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths, self._sizes = [paths[i] for i in self._order], sizes[
            self._order
        ].astype(np.int64)
        self._lengths = np.diff(offsets)[self._order]
        self._ends = np.cumsum(self._lengths)
        self._token_count = len(distinct_tokens)
        ranks = np.concatenate(self._paths)
        set_indices = owners_of(np.append(0, self._ends))
        self._entries = set_indices * self._token_count + ranks
        self._holds = np.zeros((self._token_count, len(paths)), np.uint8)
        self._holds[ranks, set_indices] = 1

    def _children(self, node: _Subtree) -> Iterator[_Subtree]:
        """Yield the child subtrees of a branching node in reverse trie order."""
        descendants = (
            i
            for i in reversed(range(node.low, node.high))
            if self._lengths[i] > node.depth
        )
        for _, members in groupby(descendants, lambda i: self._paths[i][node.depth]):
            members = list(members)
            yield _Subtree(members[-1], members[0] + 1, node.depth)

    def _edge(self, node: _Subtree) -> np.ndarray:
        """Return the longest common prefix of the subtree's sets, starting at `node.depth`."""
        min_length = min(self._lengths[node.low], self._lengths[node.high - 1])
        first, last = (
            self._paths[i][node.depth : min_length] for i in (node.low, node.high - 1)
        )
        return first[: np.append(first == last, False).argmin()]

    def _reachable(self, node: _Subtree, probes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each probe's remaining overlap with any set in the subtree."""
        first_token = self._paths[node.low][node.depth]
        remaining = self._ends[probes] - np.searchsorted(
            self._entries, probes * self._token_count + first_token
        )
        return np.minimum(
            remaining, self._lengths[node.low : node.high].max() - node.depth
        )

    def links(
        self, threshold: Fraction, groups: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield both indices and the overlap for each pair of sets from different `groups` that meets the threshold.

        All sets traverse the trie together as probes, so the overlap with a shared prefix is computed once. A probe
        is pruned from a subtree as soon as either side has too few tokens left to reach the required overlap. If
        `spanning` is true, each pair also merges its two groups, so only the edges of a spanning forest are yielded.
        """

        def meets_threshold(
            overlaps: np.ndarray, probes: np.ndarray, size: int
        ) -> np.ndarray:
            return (
                overlaps * threshold.denominator
                >= (self._sizes[probes] + size - overlaps) * threshold.numerator
            )

        groups = groups[self._order]
        all_indices = np.arange(len(self._paths))
        stack = [
            (child, all_indices, 0 * all_indices)
            for child in self._children(_Subtree(0, len(all_indices), 0))
        ]
        while stack:
            node, probes, overlaps = stack.pop()
            node_slice = slice(node.low, node.high)
            is_candidate = probes > node.low
            if (groups[node_slice] == groups[node.low]).all():
                is_candidate &= groups[probes] != groups[node.low]
            if is_candidate.any():
                is_candidate &= meets_threshold(
                    overlaps + self._reachable(node, probes),
                    probes,
                    self._sizes[node_slice].min(),
                )
            if not is_candidate.any():
                continue
            edge, probes = self._edge(node), probes[is_candidate]
            overlaps = (
                overlaps[is_candidate]
                + self._holds[edge].sum(axis=0, dtype=np.int32)[probes]
            )
            node = node._replace(depth=node.depth + len(edge))
            for terminal in node.low + np.flatnonzero(
                self._lengths[node_slice] == node.depth
            ):
                is_similar = (probes > terminal) & meets_threshold(
                    overlaps, probes, self._sizes[terminal]
                )
                for probe, overlap in zip(
                    probes[is_similar].tolist(), overlaps[is_similar].tolist()
                ):
                    if groups[probe] != groups[terminal]:
                        yield self._order[terminal], self._order[probe], overlap
                        if spanning:
                            groups[groups == groups[probe]] = groups[terminal]
            stack += [(child, probes, overlaps) for child in self._children(node)]
