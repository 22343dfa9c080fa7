"""Flat-array representations of text blocks, and Arrow UDF helpers for processing them in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from callpulse.llm.arrays import (
    hash_spans,
    hash_windows,
    sizes_to_offsets,
    concat_ranges,
)

# To bound memory use, a task processes at most this much text at a time, or a single oversized text.
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 4096

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | list) -> "Texts":
        """Build from strings or bytes, treating nulls as empty."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each span as an Arrow array."""
        # Slice a copy to avoid a memory leak: Arrow never releases a memoryview that it has converted.
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


class Words(NamedTuple):
    """Byte spans and hashes of the words in a batch of texts. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Tokenize on ASCII whitespace. Hashes are case-insensitive for ASCII letters only."""
        data = texts.data
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        lowercased = data + (data - np.uint8(65) < 26) * np.uint8(32)
        return cls(
            starts,
            ends,
            hash_spans(lowercased, starts, ends),
            np.searchsorted(starts, texts.offsets),
        )

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word n-grams within each text, and each text's offset into them."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return hash_windows(self.hashes, width)[
            concat_ranges(self.offsets[:-1], counts)
        ], sizes_to_offsets(counts)


def blocks(
    texts: pa.Array, max_rows: int = BLOCK_ROWS, max_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a column into slices of whole texts within both limits. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already configures a limit.

    Several copies of each batch are held off-heap, and the default batch size is up to 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8 * BLOCK_BYTES)


def apply_block_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_cols: Column,
    **limits: int,
) -> Column:
    """Apply `func` as an Arrow UDF to each block of `text` and the corresponding rows of `other_cols`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for block in blocks(columns[0], **limits):
                yield func(*(column[block] for column in columns))
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(SparkSession.active())
    input_cols = (column.alias(f"_{i}") for i, column in enumerate((text, *other_cols)))
    # Mark the UDF nondeterministic, or Spark re-evaluates it for every filter on its result, even inferred filters.
    return arrow_udf(apply, return_type).asNondeterministic()(struct(*input_cols))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of a DataFrame with a `text` column and return the resulting rows."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], max_bytes=max_bytes):
                yield func(batch[block])
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
