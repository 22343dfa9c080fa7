"""Idempotent sinks: replaying a micro-batch after a restart does not duplicate rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    isnull,
    lit,
    row_number,
    shiftright,
)

from callpulse.operators.joins import semi_join, anti_join
from callpulse.sources.versioned import DEFAULT_PART, VersionedTable

_MAX_RANGES = 64


def _batch_part_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _build_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate from a few narrow ranges that cover every integer in `keys_df[column]`."""
    shifts = range(0, 64, 4)
    counts = keys_df.agg(
        *(approx_count_distinct(shiftright(column, shift), 0.2) for shift in shifts)
    ).first()
    shift = next(shift for shift, count in zip(shifts, counts) if count <= _MAX_RANGES)
    buckets = (
        keys_df.groupBy(shiftright(column, shift))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (
        isnull(column) if low is None else col(column).between(low, high)
        for _, low, high in buckets
    )
    return reduce(or_, predicates, lit(False))


class AppendTable:
    """An append-only sink for micro-batches, with files optionally sorted by the `sorted_by` column."""

    def __init__(self, spark: SparkSession, root: str, sorted_by: str | None = None):
        self.storage = VersionedTable(spark, root)
        self.sorted_by = sorted_by

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.storage.exists()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless an earlier attempt committed it, and return its committed rows."""
        part = _batch_part_name(batch_id)
        if part not in self.storage.version().parts:
            self.storage.append(part, df, sorted_by=self.sorted_by)
        return self.storage.read([part])

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.storage.read()

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which must include the table's integer sort column.

        The scan skips files and pages outside the key ranges, so unrelated history isn't read.
        """
        return semi_join(
            self.read().filter(_build_range_filter(keys_df, self.sorted_by)), keys_df
        )


class UpsertTable:
    """A merge-on-read table in which each micro-batch writes only its upserts and deletes.

    Reads merge these deltas with the base rows. Every `fold_every` batches the deltas are compacted, and merged
    into the base if they have reached a quarter of its size. This keeps the rewrite cost proportional to the
    input volume instead of rewriting the table on every batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: Sequence[str], fold_every: int = 16
    ):
        self.storage = VersionedTable(spark, root)
        self.key = key
        self.fold_every = fold_every

    def exists(self) -> bool:
        """Return whether the table has been seeded or any batch has been committed."""
        return self.storage.exists()

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from `df`, which may contain duplicate keys. No-op if the table exists."""
        if not self.exists():
            self.storage.replace(_add_batch_metadata(df, -1))

    def holds(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        last_batch_id = self.storage.version().mark
        return last_batch_id is not None and last_batch_id >= batch_id

    def upsert(
        self, changes_df: DataFrame, batch_id: int, deleted: str | None = None
    ) -> None:
        """Upsert `changes_df`, which must have one row per key, replacing all existing rows with that key.

        If `deleted` names a boolean column, keys for which it is true are deleted instead.
        """
        if deleted:
            delta_df = _add_batch_metadata(changes_df, batch_id, col(deleted)).drop(
                deleted
            )
        else:
            delta_df = _add_batch_metadata(changes_df, batch_id)
        self.storage.put(_batch_part_name(batch_id), delta_df, mark=batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self._fold(batch_id)

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, optionally filtered by `filter_fn`.

        The filter is applied before row versions are merged. If it keeps one version of a key, it must also keep
        all later versions, including tombstones.
        """
        version = self.storage.version()
        delta_parts = [part for part in version.parts if part != DEFAULT_PART]
        changes_df = filter_fn(self.storage.read(delta_parts, version))
        merged_df = self._latest(changes_df) if len(delta_parts) > 1 else changes_df
        if DEFAULT_PART in version.parts:
            base_df = filter_fn(self.storage.read([DEFAULT_PART], version))
            merged_df = merged_df.unionByName(
                anti_join(base_df, changes_df.select(*self.key), skewed=False)
            )
        return merged_df.filter("NOT _deleted").drop("_batch", "_deleted")

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.key).orderBy(desc("_batch"))
        return (
            changes_df.withColumn("_place", row_number().over(latest_first))
            .filter("_place = 1")
            .drop("_place")
        )

    def _fold(self, batch_id: int) -> None:
        sizes = self.storage.sizes()
        base_size = sizes.pop(DEFAULT_PART, 0)
        if 4 * sum(sizes.values()) >= base_size:
            self.storage.replace(
                _add_batch_metadata(self.read(), batch_id), mark=batch_id
            )
        else:
            self.storage.put(
                "changes",
                self._latest(self.storage.read(sizes)),
                mark=batch_id,
                instead_of=sizes,
            )


def _add_batch_metadata(
    df: DataFrame, batch_id: int, deleted: Column | bool = False
) -> DataFrame:
    return df.withColumns(
        {"_batch": lit(batch_id).cast("long"), "_deleted": lit(deleted)}
    )
