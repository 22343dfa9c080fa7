"""Exact substring deduplication: remove long repeated byte strings using suffix arrays from prefix-free parsing.

All texts are parsed, and a corpus-wide dictionary counts the phrases. Identical windows have the same first complete
phrase, so a window whose phrase is unique cannot be a repeat, and the suffix array can be partitioned by that phrase
and each partition sorted independently. A partition, or cell, holds the phrases whose minimum location hash points
to the same kilobyte of the corpus. This co-locates adjacent phrases, so text is shuffled in long contiguous ranges,
each byte about once.

To handle skew, occurrences of a very frequent phrase are salted across tiles. Each tile is sorted locally, and only
the digests of its distinct windows are shuffled for comparison with other tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from callpulse.llm.arrays import (
    changes,
    hash_spans,
    mix,
    sizes_to_offsets,
    owners_of,
    find_runs,
)
from callpulse.llm.columns import temp_column_name, text_or_empty, with_struct_fields
from callpulse.llm.distinct import store, with_distinct_text_results
from callpulse.llm.prefix_free import PrefixFreeParse, TriggerSelector
from callpulse.llm.texts import (
    Texts,
    list_array,
    flatten_list_array,
    map_blocks,
    apply_block_udf,
    struct_array,
)
from callpulse.operators.joins import join_lookup

OCCURRENCES_PER_TILE = 256
_CELL_BITS = 10
_BYTES_PER_SORT = 100_000
_DIGEST_BYTES = 16
# Ranges of window starts. Rows with a null shard hold confirmed repeats; other rows hold single windows that still
# need to be compared across tiles.
_WINDOWS_SCHEMA = "shard long, digests binary, windows array<struct<text_id: long, first: int, last: int>>"
_REMOVAL_SCHEMA = "struct<kept: binary, spans: array<struct<start: int, end: int>>>"


def _phrases(triggers: TriggerSelector, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each phrase's hash, with the `first` and `last` start of the windows whose first complete phrase it is."""
    texts = Texts.of(batch["text"])
    starts, text_indices = triggers.find(texts)
    first_starts = np.where(
        changes(text_indices), texts.offsets[text_indices], np.roll(starts, 1) + 1
    )
    last_starts = np.minimum(starts, texts.offsets[text_indices + 1] - triggers.length)
    valid = np.flatnonzero(first_starts <= last_starts)
    text_offsets = texts.offsets[text_indices[valid]]
    return pa.record_batch(
        {
            "phrase": hash_spans(
                texts.data, starts[valid], starts[valid + 1] + triggers.width
            ).view(np.int64),
            "text_id": batch["text_id"].take(text_indices[valid]),
            "first": (first_starts[valid] - text_offsets).astype(np.int32),
            "last": (last_starts[valid] - text_offsets).astype(np.int32),
        }
    )


def _find_candidate_ranges(
    texts: DataFrame, triggers: TriggerSelector, occurrences_per_tile: int
) -> DataFrame:
    """Return `(text_id, cell, tiles, tile, first, last)`: ranges of window starts that may be repeats, per tile."""
    parse = partial(_phrases, triggers)
    phrases_df = map_blocks(
        texts.select("text_id", "text"),
        parse,
        "phrase long, text_id long, first int, last int",
    )
    location_hash = xxhash64("text_id", shiftright("first", _CELL_BITS))
    dictionary_df = phrases_df.groupBy("phrase").agg(
        count("*").alias("count"), F.min(location_hash).alias("cell")
    )
    n_tiles = F.pow(2, ceil(log2(ceil(col("count") / occurrences_per_tile)))).cast(
        "long"
    )
    tiled_df = (
        join_lookup(
            phrases_df,
            store(dictionary_df.filter("count > 1")),
            ["phrase"],
            counted_in="count",
        )
        .withColumn("tiles", n_tiles)
        .select(
            "text_id",
            "cell",
            "tiles",
            pmod(location_hash, col("tiles")).alias("tile"),
            "first",
            "last",
        )
        .repartition("text_id")
    )
    # Gaps and islands: within a contiguous run, `last` minus the running count of window starts is constant.
    partition_cols = ("text_id", "cell", "tiles", "tile")
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_id = col("last") - F.sum(col("last") - col("first") + 1).over(running_window)
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return (
        tiled_df.withColumn("run", run_id)
        .groupBy(*partition_cols, "run")
        .agg(*bounds)
        .drop("run")
    )


def _build_window_lists(
    offsets: np.ndarray,
    text_ids: np.ndarray,
    first_starts: np.ndarray,
    last_starts: np.ndarray,
) -> pa.ListArray:
    return list_array(
        offsets,
        struct_array(
            text_id=text_ids,
            first=first_starts.astype(np.int32),
            last=last_starts.astype(np.int32),
        ),
    )


def _build_repeats_row(text_ids: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Build one `_WINDOWS_SCHEMA` row that stores the repeated windows as ranges of consecutive starts."""
    run_starts, counts = find_runs(changes(text_ids, starts - np.arange(len(starts))))
    windows = _build_window_lists(
        np.array([0, len(run_starts)]),
        text_ids[run_starts],
        starts[run_starts],
        starts[run_starts] + counts - 1,
    )
    return pa.table(
        {
            "shard": pa.nulls(1, pa.int64()),
            "digests": pa.nulls(1, pa.binary()),
            "windows": windows,
        }
    )


def _find_repeats_within_tiles(triggers: TriggerSelector, ranges: pa.Table) -> pa.Table:
    """Return the repeats within a group of complete tiles, plus the distinct windows of tiles in multi-tile cells."""
    texts = Texts.of(ranges["bytes"].combine_chunks())
    text_ids, first_starts, cells, n_tiles = (
        ranges[name].to_numpy() for name in ("text_id", "first", "cell", "tiles")
    )
    range_indices = owners_of(texts.offsets)
    shifts = first_starts - texts.offsets[:-1]
    positions, differs = PrefixFreeParse(texts, triggers).sorted_windows()
    repeated = np.sort(positions[~(differs & np.roll(differs, -1))])
    local_repeats = _build_repeats_row(
        text_ids[range_indices[repeated]], repeated + shifts[range_indices[repeated]]
    )

    distinct = np.sort(positions[differs & (n_tiles[range_indices[positions]] > 1)])
    data = texts.data.tobytes()
    source_rows = range_indices[distinct]
    digests = b"".join(
        xxhash.xxh3_128_digest(data[pos : pos + triggers.length])
        for pos in distinct.tolist()
    )
    digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
    shards = mix(
        (
            cells[source_rows]
            + n_tiles[source_rows]
            + digests[:, 0] % n_tiles[source_rows]
        ).view(np.uint64)
    ).view(np.int64)
    order = np.argsort(shards, kind="stable")
    shard_offsets = np.append(np.flatnonzero(changes(shards[order])), len(order))
    starts = (distinct + shifts[source_rows])[order]
    packed_digests = Texts(
        digests[order].view(np.uint8).ravel(), shard_offsets * _DIGEST_BYTES
    )
    cross_tile_candidates = {
        "shard": shards[order][shard_offsets[:-1]],
        "digests": packed_digests.spans(
            packed_digests.offsets[:-1], packed_digests.offsets[1:]
        ),
        "windows": _build_window_lists(
            shard_offsets, text_ids[source_rows][order], starts, starts
        ),
    }
    return pa.concat_tables([local_repeats, pa.table(cross_tile_candidates)])


def _find_repeats_across_tiles(shard: pa.Table) -> pa.Table:
    """Return the windows that occur in more than one tile."""
    digests = Texts.of(shard["digests"].combine_chunks()).data.view(f"S{_DIGEST_BYTES}")
    _, inverse, counts = np.unique(digests, return_inverse=True, return_counts=True)
    windows = (
        shard["windows"].combine_chunks().flatten().filter(counts[inverse] > 1).sort()
    )
    return _build_repeats_row(
        windows.field("text_id").to_numpy(), windows.field("first").to_numpy()
    )


def _find_repeated_windows(
    texts: DataFrame, triggers: TriggerSelector, occurrences_per_tile: int
) -> DataFrame:
    """Return `(text_id, first, last)`: possibly overlapping ranges of the starts of repeated windows in `texts`."""
    ranges_df = store(_find_candidate_ranges(texts, triggers, occurrences_per_tile))
    range_bytes = col("last") - col("first") + triggers.length
    n_sort_groups = (
        ranges_df.agg(F.sum(range_bytes)).first()[0] or 0
    ) // _BYTES_PER_SORT + 1
    ranges_by_text_df = ranges_df.groupBy("text_id").agg(
        collect_list(struct(*ranges_df.columns)).alias("stretches")
    )
    ranges_with_bytes = transform(
        "stretches",
        lambda x: x.withField(
            "bytes",
            substring("data", x["first"] + 1, x["last"] - x["first"] + triggers.length),
        ),
    )
    within_tiles_df = store(
        ranges_by_text_df.join(
            texts.select("text_id", col("text").cast("binary").alias("data")), "text_id"
        )
        .select(inline(ranges_with_bytes))
        .withColumn("sort", pmod(xxhash64("cell", "tiles", "tile"), lit(n_sort_groups)))
        .drop("tile", "last")
        .groupBy("sort")
        .applyInArrow(
            lambda group: _find_repeats_within_tiles(triggers, group), _WINDOWS_SCHEMA
        )
    )
    across_tiles_df = (
        within_tiles_df.filter("shard IS NOT NULL")
        .groupBy("shard")
        .applyInArrow(_find_repeats_across_tiles, _WINDOWS_SCHEMA)
    )
    return (
        within_tiles_df.filter("shard IS NULL")
        .union(across_tiles_df)
        .select(inline("windows"))
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Return each text with its byte spans removed, along with those spans merged into maximal ranges."""
    (data, offsets), (values, span_offsets) = Texts.of(texts), flatten_list_array(spans)
    starts, ends = (
        field.to_numpy() + offsets[owners_of(span_offsets)]
        for field in values.flatten()
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, ends, -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    is_run_start = changes(is_removed)
    is_run_start[offsets[offsets < len(data)]] = True
    run_starts, sizes = find_runs(is_run_start)
    run_starts, sizes = (
        run_starts[is_removed[run_starts]],
        sizes[is_removed[run_starts]],
    )
    span_offsets = np.searchsorted(run_starts, offsets)
    starts = (run_starts - offsets[owners_of(span_offsets)]).astype(np.int32)
    remaining = Texts(
        data[~is_removed], offsets - sizes_to_offsets(sizes)[span_offsets]
    )
    return struct_array(
        kept=remaining.spans(remaining.offsets[:-1], remaining.offsets[1:]),
        spans=list_array(
            span_offsets,
            struct_array(start=starts, end=starts + sizes.astype(np.int32)),
        ),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    occurrences_per_tile: int = OCCURRENCES_PER_TILE,
) -> DataFrame:
    """Add `spans`, the maximal UTF-8 byte ranges covered by repeats, and `kept`, the remaining bytes.

    A repeat is a `min_bytes`-byte substring of one text that also occurs at any other position, including in the
    same text or overlapping itself. All occurrences are removed, including the first, so no tie-breaking is needed.
    `kept` is binary because a span may split a multi-byte character. Spans are zero-based with an exclusive `end`.

    IDs are ignored: each row is a separate document, so duplicate rows count as repeats of each other. Null text
    is treated as empty.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")

    def find_repeated_spans(texts: DataFrame) -> DataFrame:
        span = struct(
            col("first").alias("start"), (col("last") + min_bytes).alias("end")
        )
        windows_df = _find_repeated_windows(
            texts, TriggerSelector(min_bytes), occurrences_per_tile
        )
        return windows_df.groupBy("text_id").agg(collect_list(span).alias("spans"))

    result_col = temp_column_name("found")
    n_bytes = octet_length(text_or_empty())
    full_span = array(struct(lit(0).alias("start"), n_bytes.alias("end")))
    spans = when(
        (col(result_col)["copies"] > 1) & (n_bytes >= min_bytes), full_span
    ).otherwise(col(result_col)["spans"])
    result_df = with_distinct_text_results(docs, find_repeated_spans, result_col)
    return with_struct_fields(
        result_df,
        apply_block_udf(_remove_byte_spans, _REMOVAL_SCHEMA, text_or_empty(), spans),
    ).drop(result_col)
