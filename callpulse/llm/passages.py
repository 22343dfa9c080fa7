"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Uses seed-chain-align. The seeds are all word k-mers, with k small enough that every passage keeps at least one intact
under the allowed edits. Each seed is joined to its first occurrence in the corpus, so the number of matches is linear
in corpus size rather than quadratic in a passage's copies. The matches between two texts are chained in order, and
each chain is then aligned word by word.

The first text containing a seed may have only a fragment of the passage. To handle this, every window of the minimum
passage length is also a seed (too long to fit in a fragment), and texts that share the same adjacent fragments are
compared directly.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    dense_rank,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_count,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from callpulse.llm.alignment import Readings
from callpulse.llm.arrays import (
    changes,
    mix,
    sizes_to_offsets,
    argsort_by_columns,
    owners_of,
    find_runs,
    sliding_minimum,
)
from callpulse.llm.chaining import (
    Anchor,
    align_anchors,
    align_chain,
    filter_alignable_positions,
    iter_best_chains,
    find_maximal_matches,
)
from callpulse.llm.columns import temp_column_name, with_struct_fields
from callpulse.llm.distinct import store, store_with_cleanup, with_distinct_text_results
from callpulse.llm.texts import (
    Texts,
    Words,
    list_array,
    flatten_list_array,
    map_blocks,
    apply_block_udf,
    struct_array,
)
from callpulse.operators.joins import (
    join_lookup,
    get_shuffle_partitions,
    estimate_num_partitions,
)

# Maximum number of words an alignment may extend past either end of its chain.
_MARGIN_WORDS = 100
_UNBOUNDED_MARGIN = 2**31 - 1
# Seeds are larger than the text itself, so they are shuffled in this many sequential passes.
_SEED_PASSES = 2
# Approximate amount of input text per bucket. A task holds a whole bucket's seeds or matches in memory.
_BUCKET_BYTES = 4 << 20
_BUCKETS_PER_TASK = 8
# Amount of text per block during seed extraction. Each block emits one row per bucket.
_SEED_BLOCK_BYTES = 2 << 20
# Each round multiplies the total number of candidate sources tried by this factor.
_ROUND_GROWTH_FACTOR = 16
# Tile size in words. Chains that start in the same tile of both texts share one row and its text excerpts.
_TILE_WORDS = 1024
# Alignment batch sizes: approximate number of precomputed chains, or number of tiles when chains are recomputed.
_CHAINS_PER_BATCH = 1 << 13
_TILES_PER_BATCH = 128
_WORD_HASH_DTYPE = np.dtype(np.int32)
_SIDES = ("target", "source")
_SEED_FIELDS = {"seed": np.uint64, "text_id": np.int64, "position": np.int32}
_MATCH_FIELDS = {
    "text_id": np.int64,
    "source_id": np.int64,
    "target": np.int32,
    "source": np.int32,
    "words": np.int32,
}
_CHAIN_SCHEMA = "array<struct<target: int, source: int, words: int>>"
_TILE_CHAINS_SCHEMA = f"text_id long, source_id long, enough boolean, chains array<{_CHAIN_SCHEMA}>, stretches array<int>"
_SPANS_SCHEMA = "array<struct<start: int, end: int, edits: int>>"
_REMOVAL_SCHEMA = "struct<text: string, n_removed: long, found: array<struct<entry: int, start: int, end: int, words: int>>>"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds for duplicate passage detection.

    A passage has at least `min_words` words, of which at most the fraction `max_edit_share` are edited. Seeds have
    at most `seed_words` words, or fewer if the allowed edits could break every seed of that length.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    seed_words: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.seed_words <= self.min_words / 4 and 0 <= self.max_edit_share < 1
        ):
            raise ValueError(
                "needs 1 <= seed_words <= min_words / 4 and 0 <= max_edit_share < 1"
            )

    def _intact(self, width: int) -> int:
        """Return the minimum number of unedited `width`-grams in a passage, given that an edit breaks at most `width`."""
        return math.ceil(
            self.min_words * (1 - width * self.max_edit_share) - width + 1 - 1e-9
        )

    @property
    def seed_width(self) -> int:
        """Longest seed length, in words, that guarantees one intact seed per passage."""
        return max(
            (
                width
                for width in range(1, self.seed_words + 1)
                if self._intact(width) > 0
            ),
            default=1,
        )

    @property
    def min_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source."""
        return self._intact(self.seed_width)

    @property
    def min_span(self) -> int:
        """Minimum number of words that seeds from several sources must span to count as parts of one passage."""
        return self.min_words - int(self.min_words * self.max_edit_share)

    def admits(
        self, words: int | np.ndarray, edits: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether the given word and edit counts meet the passage thresholds."""
        return (words >= self.min_words) & (edits <= self.max_edit_share * words)


def _to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Like `list_array`, but encode each list as binary so Spark can store and shuffle it without per-element work."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _packed_schema(fields: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def _pack_buckets(
    fields: dict[str, type], buckets: int, hashes: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the columns and pack them into one row per non-empty bucket."""
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(changes(bucket_ids[order]))
    packed = {"bucket": bucket_ids[order[bucket_starts]].astype(np.int32)}
    for (name, dtype), column in zip(fields.items(), columns):
        packed[name] = _to_binary_array(
            np.append(bucket_starts, len(order)),
            column.astype(dtype, copy=False)[order],
        )
    return pa.record_batch(packed)


def _unpack_bucket(fields: dict[str, type], bucket: pa.Table) -> list[np.ndarray]:
    """Decode the columns written by `_pack_buckets`, skipping fields that are absent from the bucket."""
    names = [name for name in fields if name in bucket.column_names]
    return [
        Texts.of(bucket[name].combine_chunks()).data.view(fields[name])
        for name in names
    ]


def _extract_seeds(
    width: int, part: int, buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract a block's seeds for shuffle pass `part`, with their text ids and positions, bucketed by seed."""
    hashes, offsets = Words.of(Texts.of(batch["text"])).grams(width)
    selected = np.flatnonzero(hashes.astype(np.uint8) % _SEED_PASSES == part)
    counts = np.diff(np.searchsorted(selected, offsets))
    seeds = hashes[selected]
    text_ids = np.repeat(batch["text_id"].to_numpy(), counts)
    return _pack_buckets(
        _SEED_FIELDS,
        buckets,
        seeds,
        seeds,
        text_ids,
        selected - np.repeat(offsets[:-1], counts),
    )


def _match_first_occurrences(width: int, buckets: int, bucket: pa.Table) -> pa.Table:
    """Match each seed that also appears in an earlier text to its first occurrence, and bucket the matches by text."""
    seeds, text_ids, positions = _unpack_bucket(_SEED_FIELDS, bucket)
    order = np.argsort(seeds)
    counts = find_runs(changes(seeds[order]))[1]
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    text_ids, positions, group_starts = (
        text_ids[order],
        positions[order],
        sizes_to_offsets(counts)[:-1],
    )
    source_ids = np.repeat(np.minimum.reduceat(text_ids, group_starts), counts)
    is_repeat = text_ids > source_ids
    sources = np.repeat(
        np.minimum.reduceat(
            np.where(is_repeat, _UNBOUNDED_MARGIN, positions), group_starts
        ),
        counts,
    )
    columns = [
        column[is_repeat]
        for column in (
            text_ids,
            source_ids,
            positions,
            sources,
            np.full(len(text_ids), width),
        )
    ]
    return pa.table(
        _pack_buckets(_MATCH_FIELDS, buckets, mix(columns[0].view(np.uint64)), *columns)
    )


def _group_by_bucket(packed_df: DataFrame, buckets: int) -> GroupedData:
    """Group by bucket, scaling the partition count so that each task gets only a few buckets."""
    return packed_df.repartition(
        max(buckets // _BUCKETS_PER_TASK, get_shuffle_partitions(packed_df)), "bucket"
    ).groupBy("bucket")


def _find_seed_matches(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Materialize the bucketed matches for all `width`-grams that first occur in an earlier text."""

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return _match_first_occurrences(width, buckets, bucket)

    def run_pass(part: int) -> DataFrame:
        seeds = map_blocks(
            texts,
            partial(_extract_seeds, width, part, buckets),
            _packed_schema(_SEED_FIELDS),
            _SEED_BLOCK_BYTES,
        )
        return store(
            _group_by_bucket(seeds, buckets).applyInArrow(
                match_bucket, _packed_schema(_MATCH_FIELDS)
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(_SEED_PASSES)))


def _find_shared_window_candidates(
    search: PassageSearchConfig, matches: pa.Table
) -> pa.Table:
    """Return the ids of texts that may share a full window of `min_words` words, based on one bucket of seed matches.

    A text that repeats a window has a match for every seed in it. So does the first text containing the window,
    unless one of those seeds first occurs there, in which case it is the highest source id in the later texts' matches.
    """
    text_ids, source_ids, targets = _unpack_bucket(_MATCH_FIELDS, matches)
    position_keys = pd.factorize(text_ids)[0] << 32 | targets
    order = np.argsort(position_keys)
    seeds_per_window = search.min_words - search.seed_width + 1
    last_keys = position_keys[order[seeds_per_window - 1 :]]
    full_windows = np.flatnonzero(
        last_keys - position_keys[order[: len(last_keys)]] == seeds_per_window - 1
    )
    return pa.table(
        {
            "text_id": np.union1d(
                text_ids[order[full_windows]],
                -sliding_minimum(-source_ids[order], seeds_per_window)[full_windows],
            )
        }
    )


def _add_periodic_matches(
    pair_ids: np.ndarray, targets: np.ndarray, sources: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Add speculative matches, assuming a seed that repeats in the target repeats at the same distance in the source.

    Only a seed's first position in the source is known, so periodic text would otherwise have nothing to chain.
    """
    order = argsort_by_columns(pair_ids, sources, lengths, targets)
    group_starts, counts = find_runs(
        changes(pair_ids[order], sources[order], lengths[order])
    )
    distances = targets[order] - np.repeat(targets[order[group_starts]], counts)
    repeats = order[distances > 0]
    inferred = (
        pair_ids[repeats],
        targets[repeats],
        sources[repeats] + distances[distances > 0],
        lengths[repeats],
    )
    return [
        np.append(*arrays)
        for arrays in zip((pair_ids, targets, sources, lengths), inferred)
    ]


def _merge_spans(
    is_group_start: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_gap: int
) -> tuple[np.ndarray, ...]:
    """Merge spans at most `max_gap` apart within each group, returning each run's first index, span count and end.

    Spans must be sorted by start within their group.
    """
    group_offsets = np.cumsum(is_group_start) << 32
    max_ends = np.maximum.accumulate(group_offsets + ends) - group_offsets
    run_starts, counts = find_runs(
        is_group_start | (starts > np.roll(max_ends, 1) + max_gap)
    )
    return run_starts, counts, max_ends[run_starts + counts - 1]


def _merge_into_anchors(matches: pa.Table) -> list[np.ndarray]:
    """Merge adjacent or overlapping matches on the same diagonal, returning columns sorted by text, source and position."""
    text_ids, source_ids, *span_columns = _unpack_bucket(_MATCH_FIELDS, matches)
    order = argsort_by_columns(
        *(pd.factorize(column, sort=True)[0] for column in (text_ids, source_ids))
    )
    is_pair_start = changes(text_ids[order], source_ids[order])
    text_ids, source_ids = (
        text_ids[order[is_pair_start]],
        source_ids[order[is_pair_start]],
    )
    pair_ids, targets, sources, lengths = _add_periodic_matches(
        np.cumsum(is_pair_start) - 1, *(column[order] for column in span_columns)
    )
    order = argsort_by_columns(pair_ids, targets - sources, targets)
    pair_ids, targets, sources, lengths = (
        column[order] for column in (pair_ids, targets, sources, lengths)
    )
    run_starts, _, ends = _merge_spans(
        changes(pair_ids, targets - sources), targets, targets + lengths, 0
    )
    lengths[run_starts] = ends - targets[run_starts]
    run_starts = run_starts[np.lexsort((targets[run_starts], pair_ids[run_starts]))]
    return [
        text_ids[pair_ids[run_starts]],
        source_ids[pair_ids[run_starts]],
        targets[run_starts],
        sources[run_starts],
        lengths[run_starts],
    ]


def _find_region_starts(
    search: PassageSearchConfig,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the start of each anchor's region (a run of nearby anchors from any source), or -1 if it is too short."""
    order = argsort_by_columns(text_ids, starts)
    first_indices, counts, run_ends = _merge_spans(
        changes(text_ids[order]), starts[order], ends[order], search.min_words // 4
    )
    run_starts = starts[order[first_indices]]
    region_starts = np.empty(len(text_ids), int)
    region_starts[order] = np.repeat(
        np.where(run_ends - run_starts >= search.min_span, run_starts, -1), counts
    )
    return region_starts


def _chains_to_arrow(chains: list[list[Anchor]]) -> pa.ListArray:
    values = np.fromiter(
        itertools.chain.from_iterable(itertools.chain.from_iterable(chains)), np.int32
    )
    anchors = struct_array(**dict(zip(Anchor._fields, values.reshape(-1, 3).T.copy())))
    return list_array(sizes_to_offsets(list(map(len, chains))), anchors)


def _flatten_chains(chains: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all anchors as an array with one row per `Anchor` field, and each chain's offset into it."""
    anchors, offsets = flatten_list_array(chains)
    return np.array([field.to_numpy() for field in anchors.flatten()], int), offsets


def _chain_matches(search: PassageSearchConfig, matches: pa.Table) -> pa.Table:
    """Chain one bucket of matches and group the chains by tile.

    Anchors are chained only if their source has enough seeds for a passage (`enough`) or they overlap a region
    (`stretches`).
    """
    text_ids, source_ids, targets, sources, lengths = _merge_into_anchors(matches)
    region_starts = _find_region_starts(search, text_ids, targets, targets + lengths)
    group_starts, counts, _ = _merge_spans(
        changes(text_ids, source_ids), targets, targets + lengths, 2 * search.min_words
    )
    has_enough_seeds = (
        np.add.reduceat(lengths - search.seed_width + 1, group_starts)
        >= search.min_seeds
    )
    groups, chains, chain_regions = [], [], []
    for group in np.flatnonzero(
        has_enough_seeds | (np.maximum.reduceat(region_starts, group_starts) >= 0)
    ):
        group_slice = slice(group_starts[group], group_starts[group] + counts[group])
        anchors = list(
            map(
                Anchor,
                targets[group_slice].tolist(),
                sources[group_slice].tolist(),
                lengths[group_slice].tolist(),
            )
        )
        region_by_anchor = dict(zip(anchors, region_starts[group_slice].tolist()))
        for chain in (
            iter_best_chains(anchors, search.seed_width - 1)
            if anchors[1:]
            else [anchors]
        ):
            groups.append(group)
            chains.append(chain)
            chain_regions.append(max(map(region_by_anchor.get, chain)))
    chains = _chains_to_arrow(chains)
    groups = np.array(groups, int)
    flat_anchors, offsets = _flatten_chains(chains)
    tiles = flat_anchors[:2, offsets[:-1]] // _TILE_WORDS
    order = np.lexsort((*tiles, groups))
    tile_starts, sizes = find_runs(changes(groups[order], *tiles[:, order]))
    groups = groups[order[tile_starts]]
    return pa.table(
        {
            "text_id": text_ids[group_starts[groups]],
            "source_id": source_ids[group_starts[groups]],
            "enough": has_enough_seeds[groups],
            "chains": list_array(sizes_to_offsets(sizes), chains.take(order)),
            "stretches": list_array(
                sizes_to_offsets(sizes), np.array(chain_regions, np.int32)[order]
            ),
        }
    )


def _build_chains(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Build the chains between each text and the texts in which its seeds first occur."""

    def chain_bucket(matches: pa.Table) -> pa.Table:
        return _chain_matches(search, matches)

    def find_candidates(matches: pa.Table) -> pa.Table:
        return _find_shared_window_candidates(search, matches)

    texts = texts.select("text_id", "text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Shuffled match rows can grow quadratically with the bucket count, so use only what memory and parallelism require.
    buckets = max(
        total_bytes // _BUCKET_BYTES,
        _BUCKETS_PER_TASK * texts.sparkSession.sparkContext.defaultParallelism,
    )
    seed_matches = _find_seed_matches(texts, search.seed_width, buckets)
    candidate_ids = store(
        _group_by_bucket(seed_matches.drop("source", "words"), buckets)
        .applyInArrow(find_candidates, "text_id long")
        .distinct()
    )
    window_matches = _find_seed_matches(
        join_lookup(texts, candidate_ids, ["text_id"], "left_semi", skewed=False),
        search.min_words,
        buckets,
    )
    return _group_by_bucket(seed_matches.union(window_matches), buckets).applyInArrow(
        chain_bucket, _TILE_CHAINS_SCHEMA
    )


def _hash_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(Texts.of(batch["text"]))
    return batch.drop_columns("text").append_column(
        "words", _to_binary_array(words.offsets, words.hashes.astype(_WORD_HASH_DTYPE))
    )


def _flatten_word_hashes(excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all excerpts, and each excerpt's offset into them."""
    data, offsets = Texts.of(excerpts)
    return data.view(_WORD_HASH_DTYPE), offsets // _WORD_HASH_DTYPE.itemsize


def _filter_chained_texts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Keep the texts that are the target or source of at least one chain."""
    chained_ids = store(
        chains.select(
            explode(array("text_id", "source_id")).alias("text_id")
        ).distinct()
    )
    return join_lookup(texts, chained_ids, ["text_id"], skewed=False)


def _slice_excerpts(
    excerpts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Readings:
    """Slice the excerpts at `rows` from `starts` to `ends`, clipping each range to its excerpt's length."""
    words, offsets = _flatten_word_hashes(excerpts)
    sizes = np.maximum(np.minimum(ends, np.diff(offsets)[rows]) - starts, 0)
    return Readings(words, offsets[rows] + starts, sizes)


def _align_tile_chains(
    search: PassageSearchConfig,
    tiles: pa.StructArray,
    tile_chains: pa.Array,
    margin: int,
) -> pa.ListArray:
    """Align each chain, extending up to `margin` words in both excerpts, and return each tile's distinct passages."""
    chains, offsets = flatten_list_array(tile_chains)
    rows, (anchors, offsets) = owners_of(offsets), _flatten_chains(chains)
    excerpt_starts = np.array(
        [tiles.field(f"{side}_from").to_numpy()[rows] for side in _SIDES]
    )
    last_anchors = anchors[:, offsets[1:] - 1]
    starts = np.maximum(anchors[:2, offsets[:-1]] - margin, excerpt_starts)
    ends = last_anchors[:2] + last_anchors[2] + margin
    anchors[:2] -= starts[:, owners_of(offsets)]
    target, source = map(
        _slice_excerpts,
        map(tiles.field, _SIDES),
        (rows, rows),
        starts - excerpt_starts,
        ends - excerpt_starts,
    )

    single_anchor = np.flatnonzero(np.diff(offsets) == 1)
    sides = (
        Readings(side.words, side.starts[single_anchor], side.sizes[single_anchor])
        for side in (target, source)
    )
    spans = align_anchors(*sides, anchors[:, offsets[single_anchor]], search.admits)
    spans[0], multi_anchor_spans = single_anchor[spans[0]], []
    for i in np.flatnonzero(np.diff(offsets) > 1).tolist():
        chain = list(map(Anchor, *anchors[:, offsets[i] : offsets[i + 1]].tolist()))
        multi_anchor_spans += [
            (i, *span)
            for span in align_chain(
                chain, target.listed(i), source.listed(i), search.admits
            )
        ]
    spans = np.hstack([spans, np.array(multi_anchor_spans, int).reshape(-1, 4).T])
    spans[1:3] += starts[0, spans[0]]
    spans[0] = rows[spans[0]]
    spans = spans[:, np.lexsort(spans[::-1])]
    rows, start, end, edits = spans[:, changes(*spans)].astype(np.int32, order="C")
    return list_array(
        np.searchsorted(rows, np.arange(len(tiles) + 1)),
        struct_array(start=start, end=end, edits=edits),
    )


def _iter_precomputed_chains(
    tiles: pa.StructArray,
) -> Iterator[tuple[pa.StructArray, pa.Array]]:
    """Yield batches of tiles with their precomputed chains."""
    for start, count in zip(
        *find_runs(
            changes(
                flatten_list_array(tiles.field("chains"))[1][:-1] // _CHAINS_PER_BATCH
            )
        )
    ):
        yield tiles.slice(start, count), tiles.field("chains").slice(start, count)


def _find_candidate_rows(
    search: PassageSearchConfig, tiles: pa.StructArray
) -> np.ndarray:
    """Return the indices of rows whose two excerpts share enough words, densely enough, to contain a passage."""
    words, offsets = zip(*(_flatten_word_hashes(tiles.field(side)) for side in _SIDES))
    row_ids = list(map(owners_of, offsets))
    target, source = (
        pa.array(rows << 32 | hashes.view(np.uint32))
        for rows, hashes in zip(row_ids, words)
    )
    min_match_ratio = 1 - search.max_edit_share
    target_positions = filter_alignable_positions(
        row_ids[0],
        np.flatnonzero(pc.is_in(target, source)),
        search.min_words,
        min_match_ratio,
    )
    source_positions = filter_alignable_positions(
        row_ids[1],
        np.flatnonzero(pc.is_in(source, target.take(target_positions))),
        search.min_span,
        min_match_ratio,
    )
    target_positions = filter_alignable_positions(
        row_ids[0],
        np.flatnonzero(pc.is_in(target, source.take(source_positions))),
        search.min_words,
        min_match_ratio,
    )
    return np.unique(row_ids[0][target_positions])


def _iter_recomputed_chains(
    search: PassageSearchConfig, batch: pa.StructArray
) -> Iterator[tuple[pa.StructArray, pa.Array]]:
    """Yield batches of tiles with chains recomputed from all seeds that each tile's two excerpts share."""
    for start in range(0, len(batch), _TILES_PER_BATCH):
        tiles = batch.slice(start, _TILES_PER_BATCH)
        chains, counts = [], np.zeros(len(tiles), int)
        for row in _find_candidate_rows(search, tiles):
            target_offset, source_offset = (
                tiles.field(f"{side}_from")[row].as_py() for side in _SIDES
            )
            target, source = (
                np.frombuffer(tiles.field(side)[row].as_py(), _WORD_HASH_DTYPE).tolist()
                for side in _SIDES
            )
            matches = find_maximal_matches(target, source, search.seed_width)
            anchors = [
                Anchor(
                    run.target + target_offset, run.source + source_offset, run.words
                )
                for run in matches
            ]
            row_chains = list(iter_best_chains(anchors, search.seed_width - 1))
            chains += row_chains
            counts[row] = len(row_chains)
        yield tiles, list_array(sizes_to_offsets(counts), _chains_to_arrow(chains))


def _extent_columns() -> list[Column]:
    """Return columns for the start and end of a tile's `chains` in both the target and the source."""
    last_anchor = "element_at(chain, -1)"
    return [
        expr(f"array_{agg}(transform(chains, chain -> {position}))").alias(
            f"{side}_{name}"
        )
        for side in _SIDES
        for name, agg, position in (
            ("start", "min", f"chain[0].{side}"),
            ("end", "max", f"{last_anchor}.{side} + {last_anchor}.words"),
        )
    ]


def _align_tiles(
    tiles: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Align the tiles' `chains` and materialize the resulting passages.

    Without a `chains` column, chains are recomputed from all seeds near each tile's extent (see `_extent_columns`).
    """
    chain_columns = [name for name in tiles.columns if name == "chains"]

    def align_batch(batch: pa.Array) -> pa.Array:
        chunks, margin = (
            (_iter_precomputed_chains(batch), _MARGIN_WORDS)
            if chain_columns
            else (_iter_recomputed_chains(search, batch), _UNBOUNDED_MARGIN)
        )
        return pa.concat_arrays(
            [_align_tile_chains(search, *chunk, margin) for chunk in chunks]
        )

    def with_excerpt(rows: DataFrame, side: str) -> DataFrame:
        excerpt_start = greatest(col(f"{side}_start") - _MARGIN_WORDS, lit(0))
        size = col(f"{side}_end") + _MARGIN_WORDS - excerpt_start
        excerpt = substring(
            "words",
            excerpt_start * _WORD_HASH_DTYPE.itemsize + 1,
            size * _WORD_HASH_DTYPE.itemsize,
        )
        return rows.withColumns({side: excerpt, f"{side}_from": excerpt_start}).drop(
            "words"
        )

    with_source = join_lookup(
        tiles, words.toDF("source_id", "source_doc_id", "words"), ["source_id"]
    )
    # Periodic excerpts are the smallest in bytes but the slowest to align, so stop Spark coalescing partitions by size.
    repartitioned = with_excerpt(with_source, "source").repartition(
        estimate_num_partitions(words), "text_id"
    )
    excerpts = with_excerpt(
        repartitioned.join(words.drop("first_id").hint("merge"), "text_id"), "target"
    )
    spans = inline(
        arrow_udf(align_batch, _SPANS_SCHEMA)(
            struct(*chain_columns, *_SIDES, "target_from", "source_from")
        )
    )
    return store(excerpts.select("text_id", "source_id", "source_doc_id", spans))


def _filter_uncovered_fragments(fragments: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the fragments not contained in any passage of their text, using one sweep per text in start order."""
    passage_bounds = passages.select("text_id", "start", col("end").alias("cut_to"))
    running_window = (
        Window.partitionBy("text_id")
        .orderBy("start", desc("cut_to"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_max_end = fragments.unionByName(
        passage_bounds, allowMissingColumns=True
    ).withColumn("cut_to", F.max("cut_to").over(running_window))
    return with_max_end.where(col("end") > zeroifnull("cut_to")).drop("cut_to")


def _extract_fragments(tiles: DataFrame) -> DataFrame:
    """Return one row per chain in a region (`stretch`), with its start and end in the target and the source."""
    zipped = arrays_zip(col("chains").alias("chain"), col("stretches").alias("stretch"))
    chains = tiles.select("text_id", "source_id", "enough", inline(zipped)).where(
        "stretch >= 0"
    )
    first = element_at("chain", 1)
    last = element_at("chain", -1)
    target_bounds = {"start": first["target"], "end": last["target"] + last["words"]}
    source_bounds = {
        "source_start": first["source"],
        "source_end": last["source"] + last["words"],
    }
    return chains.withColumns(target_bounds | source_bounds).drop("chain")


def _build_fragment_pairs(
    fragments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return `(pair, text_id, stretch, start, end)` for each pair of fragments that could start and end a passage.

    `pair` is a hash of where both fragments first occur, so it is the same in every text that contains them. Pairs
    are deduplicated per region, and the self-join is limited to fragments that start in a nearby `block`.
    """
    size, width = search.min_words, search.seed_width
    source_blocks = explode(
        expr(f"sequence(source_start div {size}, source_end div {size})")
    )
    origin_key = xxhash64("source_id", "at")
    keyed = fragments.withColumn("at", source_blocks).select(
        "text_id", "stretch", struct("start", "end"), origin_key
    )
    left, right = (
        keyed.toDF("text_id", "stretch", side, f"{side}_origin")
        for side in ("one", "other")
    )
    span = expr("other.end - one.start")
    extension = expr("least(other.start - one.start, other.end - one.end)")
    return (
        left.withColumn(
            "block",
            explode(expr(f"sequence(one.start div {size}, one.end div {size} + 1)")),
        )
        .hint("merge")
        .join(
            right.withColumn("block", expr(f"other.start div {size}")),
            ["text_id", "stretch", "block"],
        )
        .where(expr("other.start - one.end") <= size)
        .where(
            (span >= size) & (extension > 0)
            | (span >= search.min_span) & (extension >= width)
        )
        .groupBy(
            xxhash64("one_origin", "other_origin").alias("pair"), "text_id", "stretch"
        )
        .agg(F.min("one.start").alias("start"), F.max("other.end").alias("end"))
    )


def _join_fragment_pairs(target_pairs: DataFrame, source_pairs: DataFrame) -> DataFrame:
    """Join target regions to earlier source regions on `pair`, and return the extents of their shared fragment pairs."""
    sources = source_pairs.select("pair", "text_id", "stretch", "start", "end")
    sources = sources.toDF("pair", "source_id", "there", "source_start", "source_end")
    bound_aggs = ("start", F.min), ("end", F.max)
    ends = (
        agg(f"{side}_{name}").alias(f"{side}_{name}")
        for side in _SIDES
        for name, agg in bound_aggs
    )
    return (
        join_lookup(
            target_pairs.withColumnsRenamed(
                {"start": "target_start", "end": "target_end"}
            ),
            sources,
            ["pair"],
        )
        .where("source_id < text_id")
        .groupBy("text_id", "source_id", "stretch", "there")
        .agg(*ends)
        .drop("stretch", "there")
    )


def _add_missed_passages(
    passages: DataFrame, tiles: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add the passages that were missed because their seeds matched earlier texts containing only fragments of them.

    Sources skipped for having too few seeds are now aligned. The texts containing each fragment pair are also tried
    as the source in exponentially growing rounds, until each later text has either found its passage or been
    compared with all earlier ones.
    """
    fragments = store(_filter_uncovered_fragments(_extract_fragments(tiles), passages))
    pair_window = Window.partitionBy("pair").orderBy("text_id")
    ranked_pairs = store(
        _build_fragment_pairs(fragments, search).withColumn(
            "turn", dense_rank().over(pair_window)
        )
    )
    rank, ranks_tried = col("turn"), 1
    max_rank = ranked_pairs.agg(F.max(rank)).first()[0] or 0
    sparse_fragments = fragments.where("NOT enough").select(
        "text_id", "source_id", "start", "end", "source_start", "source_end"
    )
    pending = store(
        _join_fragment_pairs(
            ranked_pairs.where(rank > 1), ranked_pairs.where(rank == 1)
        ).union(sparse_fragments)
    )
    while not pending.isEmpty():
        new_passages = _align_tiles(
            pending, _filter_chained_texts(words, pending), search
        )
        passages = passages.union(new_passages)
        if max_rank <= ranks_tried + 1:
            break
        fragments = store(_filter_uncovered_fragments(fragments, new_passages))
        unmatched_pairs = store(_build_fragment_pairs(fragments, search))
        pending = store(
            _join_fragment_pairs(
                unmatched_pairs,
                ranked_pairs.where(
                    rank.between(ranks_tried + 1, _ROUND_GROWTH_FACTOR * ranks_tried)
                ),
            )
        )
        ranks_tried *= _ROUND_GROWTH_FACTOR
    return passages


def _find_passages(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return duplicate passages as `(text_id, source_id, source_doc_id, start, end, edits)`, with word offsets."""
    chains = store_with_cleanup(_build_chains, texts, search)
    chained_texts = _filter_chained_texts(texts, chains).select(
        "text_id", "first_id", "text"
    )
    id_type = dict(texts.dtypes)["first_id"]
    words = store(
        map_blocks(
            chained_texts,
            _hash_words,
            f"text_id long, first_id {id_type}, words binary",
        )
    )
    passages = _align_tiles(
        chains.where("enough").select(
            "text_id", "source_id", "chains", *_extent_columns()
        ),
        words,
        search,
    )
    return _add_missed_passages(passages, chains, words, search)


def _collect_spans_by_text(search: PassageSearchConfig, texts: DataFrame) -> DataFrame:
    """Return `(text_id, spans)` for each text with passages. Texts that are only a source get an empty array."""
    passages = _find_passages(texts, search)
    return (
        passages.select(
            "text_id", struct("start", "end", "edits", "source_doc_id").alias("entry")
        )
        .unionByName(
            passages.select(col("source_id").alias("text_id")), allowMissingColumns=True
        )
        .groupBy("text_id")
        .agg(sort_array(collect_list("entry")).alias("spans"))
    )


def _remove_word_spans(
    text: bytes, starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the word spans and their trailing whitespace, and also the preceding whitespace if a span ends the text."""
    is_removed = np.zeros(len(starts), bool)
    for start, end in spans:
        is_removed[start:end] = True
    run_starts, counts = find_runs(changes(is_removed))
    bounds = np.concatenate([[0], starts[1:], [len(text)]])
    remaining = b"".join(
        text[bounds[i] : bounds[i + count]]
        for i, count in zip(run_starts, counts)
        if not is_removed[i]
    )
    return remaining.rstrip() if is_removed[-1] else remaining


def _deduplicate_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return `(entry, start, end)` per span, dropping spans whose word sequence occurs in a longer overlapping span.

    Such duplicates arise when a passage is found twice, or when periodic text is aligned again a few periods later.
    """
    ends = np.minimum(ends, len(hashes))
    data = hashes.tobytes()
    itemsize = hashes.itemsize
    order = np.argsort(starts - ends, kind="stable")
    unique_spans: list[tuple[int, int, int, bytes]] = []
    for entry, start, end in zip(
        order.tolist(), starts[order].tolist(), ends[order].tolist()
    ):
        span_bytes = data[start * itemsize : end * itemsize]
        if not any(
            other_start < end and start < other_end and span_bytes in other_bytes
            for _, other_start, other_end, other_bytes in unique_spans
        ):
            unique_spans.append((entry, start, end, span_bytes))
    return sorted(span[:3] for span in unique_spans)


def _remove_passage_spans(
    min_words: int, texts: pa.Array, spans: pa.Array
) -> pa.StructArray:
    """Return each text without its word spans, the number of characters removed, and the removed spans in characters."""
    cleaned_texts = texts.to_pylist()
    n_removed = np.zeros(len(texts), int)
    passages = [[] for _ in texts]
    entries, offsets = flatten_list_array(spans)
    bounds = np.array([entries.field(name).to_numpy() for name in ("start", "end")])
    rows_with_spans = np.flatnonzero(np.diff(offsets))
    block = Texts.of(texts.take(rows_with_spans))
    words = Words.of(block)
    continuation_bytes = np.flatnonzero(block.data & 0xC0 == 0x80)
    for i, row in enumerate(rows_with_spans):
        word_slice = slice(*words.offsets[i : i + 2])
        text_offset = block.offsets[i]
        starts = words.starts[word_slice]
        ends = words.ends[word_slice]
        spans_to_remove = []
        for entry, start, end in _deduplicate_spans(
            words.hashes[word_slice], *bounds[:, offsets[row] : offsets[row + 1]]
        ):
            if end - start >= min_words:
                spans_to_remove.append((start, end))
                byte_offsets = np.array([text_offset, starts[start], ends[end - 1]])
                char_offsets = byte_offsets - continuation_bytes.searchsorted(
                    byte_offsets
                )
                passages[row].append(
                    (entry, *(char_offsets[1:] - char_offsets[0]).tolist(), end - start)
                )
        if spans_to_remove:
            remaining = _remove_word_spans(
                cleaned_texts[row].encode(), starts - text_offset, spans_to_remove
            ).decode()
            cleaned_texts[row], n_removed[row] = remaining, len(
                cleaned_texts[row]
            ) - len(remaining)
    passage_type = pa.struct(
        [(name, pa.int32()) for name in ("entry", "start", "end", "words")]
    )
    return struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_removed=n_removed,
        found=pa.array(passages, pa.list_(passage_type)),
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from `text` that also appear in a document with a lower `doc_id`, and add these columns:

    - `passages`: each removed passage's `start` and exclusive `end` (character offsets into the input), `words`,
      `edits` and `source_doc_id`.
    - `n_removed`: the number of characters removed.
    - `is_shared`: whether the document shares a passage with another, including as its first occurrence.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeats within a document are kept, and null
    and short texts are unchanged. Rows with the same id and text count as one document and get identical results.
    Null ids sort last, and ties between ids are broken by a hash of the text.
    """
    lookup_col, spans_col, removal_col = temp_cols = [
        temp_column_name("passages") for _ in range(3)
    ]
    first_id = col(lookup_col)["first_id"]
    full_text_span = expr(
        f"struct(0 AS start, {_UNBOUNDED_MARGIN} AS end, 0 AS edits)"
    ).withField("source_doc_id", first_id)
    is_first_copy = first_id.eqNullSafe(col("doc_id"))
    rows = (
        with_distinct_text_results(
            docs, partial(_collect_spans_by_text, search), lookup_col
        )
        .withColumn(
            spans_col,
            when(is_first_copy, col(lookup_col)["spans"]).otherwise(
                array(full_text_span)
            ),
        )
        .withColumn(
            removal_col,
            apply_block_udf(
                partial(_remove_passage_spans, search.min_words),
                _REMOVAL_SCHEMA,
                col("text").cast("string"),
                col(spans_col),
            ),
        )
    )

    def to_passage_struct(removed_span: Column) -> Column:
        span = col(spans_col)[removed_span["entry"]]
        fields = {name: removed_span[name] for name in ("start", "end", "words")}
        fields |= {name: span[name] for name in ("edits", "source_doc_id")}
        return struct(*(value.alias(name) for name, value in fields.items()))

    has_exact_duplicate = (col(lookup_col)["copies"] > 1) & (
        regexp_count("text", lit(r"\S+")) >= search.min_words
    )
    result = struct(
        col(removal_col)["text"].alias("text"),
        transform(col(removal_col)["found"], to_passage_struct).alias("passages"),
        col(removal_col)["n_removed"].alias("n_removed"),
        (
            col(lookup_col)["spans"].isNotNull() | has_exact_duplicate.eqNullSafe(True)
        ).alias("is_shared"),
    )
    return with_struct_fields(rows, result).drop(*temp_cols)
