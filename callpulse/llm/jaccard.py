"""Exact Jaccard similarity self-join over documents' word shingle sets, using prefix filtering and tries.

1. Prune texts that have too many unique shingles to reach the threshold with any other text.
2. Sort the remaining texts' shingles in one global order, rarest first. Two similar sets must share a token in
   their short prefixes under that order.
3. Pick a representative set for each prefix token, and group the sets of all tokens with the same representative
   into a cell. Similar sets are then co-located, and each set is replicated to a few cells instead of once per token.
4. Partition cells into tiles of bounded size and self-join each tile with a trie. Across the tiles of a multi-tile
   cell, only the sets outside its largest group so far need to be compared with the rest.

Shingles are compared by 57-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from callpulse.llm.arrays import changes, hash_windows, sizes_to_offsets, owners_of
from callpulse.llm.columns import temp_column_name
from callpulse.llm.distinct import deduplicate_texts, store, with_distinct_text_results
from callpulse.llm.set_trie import SetTrie
from callpulse.llm.texts import Texts, Words, list_array, flatten_list_array, map_blocks
from callpulse.operators.graph import connected_components
from callpulse.operators.joins import join_lookup

SETS_PER_TILE = 256
_TOKENS_PER_TILE = 500_000
_HASH_BITS = 57
_EDGE_SCHEMA = "a long, b long, jaccard double"


def _shingle_batch(width: int, share: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each text's distinct shingle count and its shingles in the lowest `share` of the hash range."""
    words = Words.of(Texts.of(batch["text"]))
    ngram_hashes, offsets = words.grams(width)
    word_counts = np.diff(words.offsets)
    is_short = (word_counts > 0) & (word_counts < width)
    short_indices = np.flatnonzero(is_short)
    short_text_hashes = [
        hash_windows(
            words.hashes[words.offsets[i] : words.offsets[i + 1]], word_counts[i]
        )[0]
        for i in short_indices
    ]
    hashes = (
        np.insert(ngram_hashes, offsets[short_indices], np.uint64(short_text_hashes))
        >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    offsets += sizes_to_offsets(is_short)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = changes(hashes, owners_of(offsets))
    is_sampled = is_distinct & (hashes < int(share * 2**_HASH_BITS))
    return pa.record_batch(
        {
            "text_id": batch["text_id"],
            "size": np.diff(sizes_to_offsets(is_distinct)[offsets]),
            "shingles": list_array(
                sizes_to_offsets(is_sampled)[offsets], hashes[is_sampled]
            ),
        }
    )


def _build_shingle_sets(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    shingle_fn = partial(_shingle_batch, width, share)
    return map_blocks(
        texts.select("text_id", "text"),
        shingle_fn,
        "text_id long, size long, shingles array<long>",
    )


def _build_postings(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.select(explode("shingles").alias("shingle"), "text_id", "size")


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of `size` must share with any similar set."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _find_singletons(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return `(text_id, size)` for texts that provably have no similar text.

    Sampling 1.5 times the fraction of shingles that may go unmatched is enough to rule out a typical text. Texts that
    the sample cannot rule out are resolved by the join.
    """
    postings = _build_postings(
        _build_shingle_sets(texts, width, min(1.5 * float(1 - threshold), 1.0))
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*"), F.max("text_id"), F.max("size")
    )
    unique_counts = (
        shingle_stats.toDF("shingle", "texts", "text_id", "size")
        .filter("texts = 1")
        .groupBy("text_id", "size")
        .count()
    )
    return unique_counts.filter(
        col("size") - col("count") < _min_overlap(threshold)
    ).drop("count")


def _order_sets_by_rarity(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(text_id, size, tokens)` for sets with enough shared shingles to reach the threshold.

    A token is a shingle hash with its log frequency in the high bits, so rare shingles sort first.
    """
    postings = _build_postings(shingle_sets)
    shared_shingles = store(postings.groupBy("shingle").count().filter("count > 1"))
    token = shiftleft(floor(log2("count")), _HASH_BITS) + col("shingle")
    return (
        join_lookup(postings, shared_shingles, ["shingle"], counted_in="count")
        .groupBy("text_id", "size")
        .agg(sort_array(collect_list(token)).alias("tokens"))
        .filter(F.size("tokens") >= _min_overlap(threshold))
    )


def _assign_cells(
    ordered: DataFrame, threshold: Fraction, sets_per_tile: int
) -> DataFrame:
    """Assign sets to cells so that any two similar sets share at least one cell.

    Returns `(cell, text_id)` with each cell's `tiles`, `count` and `smallest` set. Two sets only need to be co-located
    by their first shared token, so a positional filter skips a token when the set has too few tokens remaining from
    that position to match even the token's smallest set.
    """
    length = F.size("tokens").alias("length")
    prefix = F.slice("tokens", 1, (length - _min_overlap(threshold) + 1).cast("int"))
    postings = ordered.select(
        "text_id", "size", length, posexplode(prefix).alias("place", "token")
    )
    token_cells = postings.groupBy("token").agg(
        F.min(xxhash64("text_id")).alias("cell"),
        F.min("size").alias("least_size"),
        F.count("*").alias("count"),
    )
    remaining = (col("length") - col("place")).cast("long")
    may_match = (
        remaining * threshold.denominator
        >= (col("size") + col("least_size") - remaining) * threshold.numerator
    )
    members = join_lookup(
        postings, store(token_cells.filter("count > 1")), ["token"], counted_in="count"
    )
    members = store(
        members.filter(may_match).select("cell", "text_id", "size", "length").distinct()
    )

    tile_load = greatest(col("length") / _TOKENS_PER_TILE, lit(1 / sets_per_tile))
    cell_stats = members.groupBy("cell").agg(
        ceil(F.sum(tile_load)).alias("tiles"),
        F.count("*").alias("count"),
        min_by("text_id", "size").alias("smallest"),
    )
    return join_lookup(
        members.select("cell", "text_id"),
        store(cell_stats.filter("count > 1")),
        ["cell"],
        counted_in="count",
    )


def _join_tile(threshold: Fraction, spanning: bool, tile: pa.Table) -> pa.Table:
    ids, sizes, groups = (
        tile[name].to_numpy() for name in ("text_id", "size", "group")
    )
    trie = SetTrie(
        *map(np.asarray, flatten_list_array(tile["tokens"].combine_chunks())), sizes
    )
    left, right, overlaps = (
        np.array(list(trie.links(threshold, groups, spanning)), int).reshape(-1, 3).T
    )
    a, b = np.sort([ids[left], ids[right]], axis=0)
    return pa.table(
        {"a": a, "b": b, "jaccard": overlaps / (sizes[left] + sizes[right] - overlaps)}
    )


def _join_tiles(
    placed: DataFrame, ordered: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return the similarity edges within each tile, given `(cell, tile, turn, text_id, group)` tile assignments."""
    tiles = placed.join(ordered, "text_id").groupBy("cell", "tile", "turn")
    return tiles.applyInArrow(
        lambda tile: _join_tile(threshold, spanning, tile), _EDGE_SCHEMA
    )


def _hash_bucket(num_buckets_col: str, seed: Column) -> Column:
    return pmod(xxhash64("cell", "text_id", seed), col(num_buckets_col))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _assign_within_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cell into tiles so that a large group can be connected in a single pass.

    A multi-tile cell is partitioned twice, with different seeds. Its smallest set is replicated to every tile, since
    it is the closest to a template that the other sets extend.
    """
    members_by_round = members.withColumn(
        "turn", _explode_range(least("tiles", lit(2)))
    )
    hashed_tile = array(_hash_bucket("tiles", col("turn")))
    tile_ids = when(
        col("text_id") == col("smallest"), sequence(lit(0), col("tiles") - 1)
    ).otherwise(hashed_tile)
    return members_by_round.select(
        "cell",
        explode(tile_ids).alias("tile"),
        "turn",
        "text_id",
        col("text_id").alias("group"),
    )


def _replicate_across_tiles(members: DataFrame) -> DataFrame:
    """Replicate the members flagged `outsider` to every tile of their cell, in one tile-sized batch per `turn`."""
    num_rounds = ceil(F.count("*") * F.max("tiles") / F.max("count")).alias("turns")
    members = join_lookup(
        members,
        store(members.filter("outsider").groupBy("cell").agg(num_rounds)),
        ["cell"],
    )
    partitioned = members.withColumn("tile", _hash_bucket("tiles", lit(0))).withColumn(
        "turn", _explode_range(col("turns"))
    )
    replicated = members.filter("outsider AND tiles > 1").withColumn(
        "turn", _hash_bucket("turns", lit(1))
    )
    replicated = replicated.withColumn("tile", _explode_range(col("tiles")))
    return partitioned.unionByName(replicated).select(
        "cell", "tile", "turn", "text_id", "group"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return store(
        connected_components(edges).select(
            col("node").alias("text_id"), col("component").alias("group")
        )
    )


def _find_similarity_groups(
    ordered: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `(text_id, group)` for texts with a match, where `group` is the component's lowest `text_id`."""
    groups = _label_components(
        _join_tiles(_assign_within_tiles(members), ordered, threshold, spanning=True)
    )
    multi_tile_members = members.filter("tiles > 1").join(groups, "text_id", "left")
    multi_tile_members = store(
        multi_tile_members.withColumn("group", coalesce("group", "text_id"))
    )
    if multi_tile_members.isEmpty():
        return groups
    group_sizes = multi_tile_members.groupBy("cell", "group").agg(
        F.count("*").alias("sets")
    )
    largest_groups = group_sizes.groupBy("cell").agg(
        F.max(struct("sets", "group"))["group"].alias("largest")
    )
    flagged_members = join_lookup(
        multi_tile_members, largest_groups, ["cell"]
    ).withColumn("outsider", col("group") != col("largest"))
    cross_tile_edges = store(
        _join_tiles(
            _replicate_across_tiles(flagged_members), ordered, threshold, spanning=True
        ).drop("jaccard")
    )
    return (
        groups
        if cross_tile_edges.isEmpty()
        else _label_components(cross_tile_edges.union(groups))
    )


def _validate_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("needs shingle_words >= 1 and 0 < threshold <= 1")
    return Fraction(threshold).limit_denominator(10**6)


def _prepare_candidate_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return every text's shingle set size, and the rarity-ordered sets of the texts that may have a match."""
    singletons = store(_find_singletons(texts, width, threshold))
    candidate_ids = store(
        texts.select("text_id").join(singletons, "text_id", "left_anti")
    )
    shingle_sets = store(
        _build_shingle_sets(
            join_lookup(texts, candidate_ids, ["text_id"], skewed=False), width
        )
    )
    return singletons.union(shingle_sets.select("text_id", "size")), store(
        _order_sets_by_rarity(shingle_sets, threshold)
    )


def _compute_sizes_and_groups(
    width: int, threshold: Fraction, sets_per_tile: int, texts: DataFrame
) -> DataFrame:
    """Return `(text_id, size, name)`, where `name` is the group's lowest `doc_id`, or null for unmatched texts."""
    sizes, ordered = _prepare_candidate_sets(texts, width, threshold)
    groups = _find_similarity_groups(
        ordered, _assign_cells(ordered, threshold, sets_per_tile), threshold
    )
    group_labels = texts.select(
        col("text_id").alias("group"), col("first_id").alias("name")
    )
    return sizes.join(
        join_lookup(groups, group_labels, ["group"]).drop("group"), "text_id", "left"
    )


def with_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the lowest `doc_id` in the row's connected component of similar texts.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated as
    a single shingle. Null and blank texts have no shingles and match nothing, not even each other. The threshold is
    inclusive. Duplicate rows are preserved and get identical results. `component_id` is null only if every id in the
    group is null.
    """
    search = partial(
        _compute_sizes_and_groups,
        shingle_words,
        _validate_threshold(shingle_words, threshold),
        sets_per_tile,
    )
    result_col = temp_column_name("found")
    size, group_label, first_id = (
        col(result_col)[field] for field in ("size", "name", "first_id")
    )
    component_id = when(size > 0, coalesce(group_label, first_id)).otherwise(
        col("doc_id")
    )
    return (
        with_distinct_text_results(docs, search, result_col)
        .withColumns({"n_shingles": size, "component_id": component_id})
        .drop(result_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return `(doc_a, doc_b, jaccard)` for every similar pair of distinct texts, each under its lowest `doc_id`.

    Matching follows the same rules as `with_near_duplicate_groups`. Prefer that function when a text may have many
    near-duplicates, since the number of pairs grows quadratically.
    """
    exact_threshold = _validate_threshold(shingle_words, threshold)
    texts = deduplicate_texts(docs)
    _, ordered = _prepare_candidate_sets(texts, shingle_words, exact_threshold)
    members = _assign_cells(ordered, exact_threshold, sets_per_tile)
    placed = _replicate_across_tiles(
        members.withColumns({"group": col("text_id"), "outsider": lit(True)})
    )
    pairs = store(
        _join_tiles(placed, ordered, exact_threshold, spanning=False).distinct()
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, texts.select("text_id", "first_id").toDF(side, f"doc_{side}"), [side]
        )
    return pairs.select("doc_a", "doc_b", "jaccard")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the lowest `doc_id`, unchanged, from each group found by `with_near_duplicate_groups`.

    Ties on `doc_id` are broken by text, then by the other columns. Rows with a null id are dropped.
    """
    representatives = with_near_duplicate_groups(
        docs.select("doc_id", "text"), **options
    ).filter("doc_id = component_id")
    tiebreaker = to_json(
        struct(*(col(f"`{name}`") for name in docs.columns if name != "text"))
    )
    temp_col = temp_column_name("place")
    id_window = Window.partitionBy("doc_id").orderBy("text", tiebreaker)
    first_row_per_id = (
        docs.withColumn(temp_col, row_number().over(id_window))
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )
    representative_ids = representatives.select(
        col("doc_id").alias(temp_col)
    ).distinct()
    return first_row_per_id.join(
        representative_ids, col("doc_id") == col(temp_col), "left_semi"
    )
