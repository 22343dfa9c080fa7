"""Benchmark decontamination: find and remove documents that contain benchmark items."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, octet_length, pmod, size, xxhash64

from callpulse.llm.columns import text_or_empty
from callpulse.llm.texts import list_array, apply_block_udf, struct_array
from callpulse.llm.walk_index import MIN_CHARS, WalkIndex
from callpulse.sources.workspace import materialize


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for leak detection.

    Attributes:
        max_edit_share: Maximum fraction of an item's words that may be inserted, deleted or substituted.
        recall: Target recall for the most heavily edited leaks. Exact matches are always found.
        min_words: Items with fewer words must match exactly, since fuzzy matches occur in clean text by chance.
        shard_bytes: Approximate size of each benchmark shard that is indexed and sent to the executors. Each shard
            requires one pass over the documents.
        min_chars: Items under `min_words` are ignored if they have fewer letters and digits than this, since they
            occur verbatim in clean text. Letters in scripts written without spaces count twice.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    shard_bytes: int = 2 << 20
    seed: int = 0
    min_chars: int = MIN_CHARS

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.recall <= 1
            and self.min_words >= 2
        ):
            raise ValueError(
                "needs 0 <= max_edit_share < 0.5, 0 < recall <= 1 and min_words >= 2"
            )
        if self.min_chars < 1:
            raise ValueError("needs min_chars >= 1")


def _match_benchmark_items(
    index: WalkIndex, item_ids: pa.Array, texts: pa.Array
) -> pa.ListArray:
    doc_indices, item_indices, edits, starts, ends = (
        np.array(index.search(texts), np.int32).reshape(-1, 5).T
    )
    matches = struct_array(
        item_id=item_ids.take(item_indices),
        edits=edits,
        start_word=starts,
        end_word=ends,
    )
    return list_array(np.searchsorted(doc_indices, np.arange(len(texts) + 1)), matches)


def _leak_columns_by_shard(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one array column per benchmark shard, listing each document's leaks from that shard."""
    items_df = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    num_shards = (
        items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // config.shard_bytes + 1
    leak_schema = f"item_id: {items_df.schema['item_id'].dataType.simpleString()}, edits: int, start_word: int, end_word: int"
    for shard in range(num_shards):
        shard_table = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        ids, texts = (
            column.combine_chunks()
            for column in shard_table.sort_by(
                [(name, "ascending") for name in items_df.columns]
            )
        )
        index = WalkIndex(
            texts,
            config.max_edit_share,
            config.recall,
            config.min_words,
            config.seed,
            config.min_chars,
        )
        yield apply_block_udf(
            partial(_match_benchmark_items, index, ids),
            f"array<struct<{leak_schema}>>",
            text_or_empty(),
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `(doc_id, item_id, edits, start_word, end_word)` for each benchmark item found in each row of `docs`.

    `benchmark` must have `item_id` and `text` columns. Words are case-insensitive runs of letters and digits. Word
    offsets are zero-based and end-exclusive. If an item occurs more than once, the match with the fewest edits is
    returned, with ties going to the earliest. Null and empty texts never match, and null IDs are preserved. Duplicate
    documents produce duplicate rows, while benchmark items are deduplicated.
    """
    shard_dfs: list[DataFrame] = []
    for leaks in _leak_columns_by_shard(benchmark, config):
        shard_dfs[-1:] = [
            *map(materialize, shard_dfs[-1:]),
            docs.select("doc_id", inline(leaks)),
        ]
    return reduce(DataFrame.union, shard_dfs)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows whose `text` has no `find_leaks` match, unchanged. Ignores IDs and does not shuffle `docs`."""
    for shard, leaks in enumerate(_leak_columns_by_shard(benchmark, config)):
        docs = (materialize(docs) if shard else docs).filter(size(leaks) == 0)
    return docs
