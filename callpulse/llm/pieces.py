"""Encode text by sampling distinct SentencePiece segmentations, and decode piece ids back to text.

Uses the Gumbel-top-k trick: after adding Gumbel noise to every segmentation's log probability, the top k are a sample
without replacement (Kool, van Hoof and Welling, 2019). A* search finds them top-down: each node is a set of paths,
and its priority is sampled as their maximum perturbed log probability (Maddison, Tarlow and Minka, "A* sampling", 2014).
"""

import heapq
import math
import os
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from callpulse.llm.arrays import mix, sizes_to_offsets
from callpulse.llm.columns import text_or_empty
from callpulse.llm.lattice import SampledPaths, Lattice, Vocabulary
from callpulse.llm.texts import (
    Texts,
    list_array,
    flatten_list_array,
    apply_block_udf,
    struct_array,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SAMPLES_SCHEMA = "array<struct<ids: array<int>, log_prob: double, log_inclusion: double, round_trip: boolean>>"
_DECODE_BATCH_ROWS = 256
# Amount of text per lattice. Larger blocks have a higher proportion of repeated words.
_LATTICE_BYTES = 1 << 20
# Noise generated from 53 random bits cannot rank a set of paths above one that is this many times as likely.
_SCORE_LIMIT = 2.0**64


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Executors don't need the model file. Unigram scores are used as log probabilities. BPE models only rank their
    pieces, so probabilities are assigned by Zipf's law. Text is never normalised, which keeps decoding lossless.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model needs byte fallback, or some texts could not be decoded"
        )
    ids = list(range(model.vocab_size()))
    is_special = np.any(
        [
            model.is_byte(ids),
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_unused(ids),
        ],
        axis=0,
    )
    normal_ids = np.flatnonzero(~is_special).tolist()
    scores = np.array(model.get_score(normal_ids))
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(weights / weights.sum())
    log_probs = np.full(len(ids), scores.min())
    log_probs[normal_ids] = scores
    pieces = {
        piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        for piece_id in normal_ids
    }
    leading_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    return Vocabulary.of(pieces, log_probs, byte_ids, model.unk_id(), leading_space)


class _SearchNode(NamedTuple):
    """The set of paths that share their first `step` edges with sample `parent` and then avoid the `barred` edges."""

    cost: float  # negated maximum perturbed log probability in the set
    parent: int
    step: int
    barred: tuple[int, ...]


def _allowed_edges(
    lattice: Lattice, state: int, excluded_edges: tuple[int, ...]
) -> list[int]:
    return [
        edge
        for edge in range(*lattice.first_edges[state : state + 2])
        if edge not in excluded_edges
    ]


def _sample_node_path(
    lattice: Lattice,
    node: _SearchNode,
    parent_path: np.ndarray,
    draw: SampledPaths,
    text_index: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the path that attains the node's perturbed maximum, drawing from its paths in proportion to probability."""
    prefix, deviation = parent_path[: node.step], []
    state = lattice.states[parent_path[node.step]]
    while state >= 0:
        edges = _allowed_edges(lattice, state, node.barred)
        deviation.append(
            edges[(lattice.log_chances[edges] + rng.gumbel(size=len(edges))).argmax()]
        )
        state = lattice.next_states[deviation[-1]]
    next_unit = (
        lattice.text_units[text_index]
        + np.count_nonzero(lattice.next_states[prefix] < 0)
        + 1
    )
    suffix = draw.edges[
        draw.unit_offsets[next_unit] : draw.unit_offsets[
            lattice.text_units[text_index + 1]
        ]
    ]
    return np.concatenate([prefix, deviation, suffix])


def _deviation_probabilities(
    lattice: Lattice, path: np.ndarray, excluded_edges: tuple[int, ...], top_k: int
) -> np.ndarray:
    """Return the probability of first deviating from `path` at each step.

    Stops early once later steps are too unlikely to reach the `top_k` highest values after adding noise.
    """
    first_step_mass = lattice.chances[
        _allowed_edges(lattice, lattice.states[path[0]], excluded_edges)
    ].sum()
    depth = 384
    while True:
        edge_probs = lattice.chances[path[:depth]]
        prefix_probs = edge_probs.cumprod()
        masses = 1 - edge_probs
        masses[1:] *= prefix_probs[:-1]
        masses[0] = first_step_mass
        if (
            depth >= len(path)
            or np.count_nonzero(masses > prefix_probs[-1] * _SCORE_LIMIT) >= top_k
        ):
            return masses
        depth *= 4


def _split_node(
    lattice: Lattice,
    node: _SearchNode,
    path: np.ndarray,
    path_index: int,
    top_k: int,
    rng: np.random.Generator,
) -> list[_SearchNode]:
    """Partition the node's remaining paths by where they deviate from `path`, and return the `top_k` best child nodes."""
    if not len(path):
        return []
    excluded_edges = (*node.barred, int(path[node.step]))
    masses = _deviation_probabilities(lattice, path[node.step :], excluded_edges, top_k)
    # Masses are conditional on the shared prefix. Each child's Gumbel is the negative log of an exponential arrival time.
    scores = masses / rng.standard_exponential(len(masses))
    prefix_log_prob = lattice.log_chances[path[: node.step]].sum()
    return [
        _SearchNode(
            np.logaddexp(node.cost, -prefix_log_prob - math.log(scores[offset])),
            path_index,
            node.step + offset,
            (int(path[node.step + offset]),) if offset else excluded_edges,
        )
        for offset in scores.argpartition(-min(top_k, len(scores)))[-top_k:].tolist()
        if scores[offset] > 0
    ]


def _search_top_paths(
    lattice: Lattice, draws: list[SampledPaths], text_index: int, seed: int
) -> tuple[list[np.ndarray], float]:
    """Return one text's top paths by perturbed log probability, and the value of the best excluded path."""
    rng = np.random.default_rng(seed)
    start, end = draws[0].unit_offsets[lattice.text_units[text_index : text_index + 2]]
    node = _SearchNode(-rng.gumbel(), 0, 0, ())
    paths = [draws[0].edges[start:end]]
    frontier = []
    while True:
        for child in _split_node(
            lattice, node, paths[-1], len(paths) - 1, len(draws) - len(paths) + 1, rng
        ):
            heapq.heappush(frontier, child)
        if not frontier:
            return paths, -np.inf
        node = heapq.heappop(frontier)
        if len(paths) == len(draws):
            return paths, -node.cost
        paths.append(
            _sample_node_path(
                lattice, node, paths[node.parent], draws[len(paths)], text_index, rng
            )
        )


def _log_inclusion_probability(margin: np.ndarray) -> np.ndarray:
    """Return `log P(log_prob + Gumbel noise > threshold)`, where `margin` is `log_prob - threshold`."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )


def _sample_batch(
    vocabulary: Vocabulary, count: int, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.ListArray:
    originals, seeds = texts.cast(pa.binary()).to_pylist(), seeds.to_numpy().view(
        np.uint64
    )
    prefixed_texts = [
        b" " + text if text and vocabulary.leading_space else text for text in originals
    ]
    lattice = Lattice(vocabulary, Texts.of(prefixed_texts), alpha)
    draws = [lattice.draw(mix(seeds + np.uint64(i))) for i in range(count)]
    paths_by_text, thresholds = zip(
        *(
            _search_top_paths(lattice, draws, text_index, seed)
            for text_index, seed in enumerate(seeds.tolist())
        )
    )

    counts = list(map(len, paths_by_text))
    paths = [path for text_paths in paths_by_text for path in text_paths]
    ids = lattice.ids[np.concatenate(paths)]
    offsets = sizes_to_offsets(list(map(len, paths)))
    log_probs = np.array([lattice.log_chances[path].sum() for path in paths])
    expected = (
        text for text, repeats in zip(originals, counts) for _ in range(repeats)
    )
    samples = struct_array(
        ids=list_array(offsets, ids),
        log_prob=log_probs,
        log_inclusion=_log_inclusion_probability(
            log_probs - np.repeat(thresholds, counts)
        ),
        round_trip=pa.array(
            [
                decoded == text
                for decoded, text in zip(vocabulary.spell(ids, offsets), expected)
            ]
        ),
    )
    return list_array(sizes_to_offsets(counts), samples)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    samples: int = 3,
    alpha: float = 0.5,
    key: str = "doc_id",
    seed: int = 0,
    into: str = "segmentations",
) -> DataFrame:
    """Add an array column of `samples` distinct segmentations of the full `text`, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised to the power
    `alpha`. Segmentations are listed in sampling order, each with `ids`, `log_prob`, `log_inclusion` (the log
    inclusion probability, conditional on the highest excluded value; weight by `exp(log_prob - log_inclusion)` for
    unbiased sums) and `round_trip` (whether decoding the ids reproduces the text).

    The result is deterministic given the text, the `key` column and `seed`, so duplicate rows and reruns agree. A null
    key is treated like any other key. A null or empty text has one segmentation with no ids.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1 and alpha at least 0")
    sample_fn = partial(_sample_batch, vocabulary, samples, alpha)
    seeds = xxhash64(lit(seed), key)
    return docs.withColumn(
        into,
        apply_block_udf(
            sample_fn, _SAMPLES_SCHEMA, text_or_empty(), seeds, max_bytes=_LATTICE_BYTES
        ),
    )


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", into: str = "text"
) -> DataFrame:
    """Add a column with the decoded text of each array of piece ids, or null for a null array.

    Control ids produce no output. Null and out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8
    bytes to replacement characters.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
            values, offsets = flatten_list_array(
                id_lists[start : start + _DECODE_BATCH_ROWS]
            )
            text_bytes = vocabulary.spell(values.fill_null(-1).to_numpy(), offsets)
            texts += [text.decode(errors="replace") for text in text_bytes]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return df.withColumn(into, arrow_udf(decode, "string")(ids))
