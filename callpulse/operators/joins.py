"""Skew-aware joins against lookup tables that may grow with the data."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

logger = logging.getLogger(__name__)

# A lookup up to this size, such as the topic catalog, is broadcast even when automatic broadcasts are disabled.
ALWAYS_BROADCAST_BYTES = 1 << 20

# A key is hot if its row count exceeds both this value and half the average number of rows per shuffle partition.
HOT_ROWS = 2000
# Any key beyond this limit has less than 0.5% of the rows and is left to adaptive query execution (AQE).
MAX_HOT_KEYS = 256
# Streaming keys cannot be counted in advance, so every key is salted into this many buckets.
STREAMING_SALT_BUCKETS = 16
# Compressed input bytes per task for tasks that hold their rows in memory; the decompressed size is many times larger.
TASK_BYTES = 8 << 20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return max(conf.autoBroadcastJoinThreshold(), ALWAYS_BROADCAST_BYTES)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the partition count for at most `TASK_BYTES` per task, with `get_shuffle_partitions` as the minimum.

    Uses the sizes of the plan's leaf relations, because joins multiply size estimates. Unknown sizes are ignored.
    """
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return max(
        get_shuffle_partitions(df),
        math.ceil(sum(size for size in sizes if size < unknown_size) / TASK_BYTES),
    )


def can_broadcast(lookup: DataFrame, lookup_bytes: int | None = None) -> bool:
    """Return whether `join_lookup` would broadcast this lookup."""
    return (
        _estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= _get_broadcast_threshold(lookup)


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _join_on_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: _unique_column_name(f"_lookup_{key}", rows, lookup) for key in keys}
    key_pairs = ((col(key), col(alias)) for key, alias in aliases.items())
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], counted_in: str | None = None
) -> dict[int, int]:
    """Return a mapping from the hash of each hot key in `rows` to its number of salt buckets.

    Key frequencies are estimated with a sketch in one pass, without a shuffle. If `rows` is already aggregated to
    one row per key, `counted_in` names its count column.
    """
    key_hash = xxhash64(*keys).alias("item")
    if counted_in:
        counts = rows.select(key_hash, col(counted_in).alias("count"))
        top_keys = (
            counts.filter(col("count") > HOT_ROWS)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        total = counts.agg(F.sum("count")).first()[0] if top_keys else 0
    else:
        sketch = expr(f"approx_top_k(item, {MAX_HOT_KEYS}, {MAX_HOT_KEYS})")
        total, top_keys = rows.select(key_hash).agg(F.count("*"), sketch).first()
    threshold = max(total / get_shuffle_partitions(rows) / 2, HOT_ROWS)
    return {
        key: 2 * math.ceil(count / threshold)
        for key, count in top_keys
        if count > threshold
    }


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    skewed: bool = True,
    skew_of: DataFrame | None = None,
    counted_in: str | None = None,
    lookup_bytes: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup of any size, broadcasting it if small and otherwise shuffling with salted hot keys.

    The result has the columns of `rows`, followed by the lookup's columns other than `keys`.

    The size limit is `spark.sql.autoBroadcastJoinThreshold`. If both sides exceed it, the keys are counted eagerly.
    Each hot key is salted in proportion to its row count, and only the lookup rows of hot keys are replicated.
    A row's salt is derived from its partition ID, so a retried task sends it to the same shuffle partition.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        nulls_match: Whether to compare join keys with null-safe equality.
        skewed: Set to False to skip hot key detection when no key can be hot.
        skew_of: A DataFrame that has the same hot keys as `rows` and is cheaper to scan.
        counted_in: The column of `skew_of`, or otherwise of the lookup, that holds each key's row count.
        lookup_bytes: The lookup's size, for when it is larger than its source files, such as after exploding
            arrays. Defaults to Spark's estimate from those files.
        tasks: The number of partitions for a shuffle join. Defaults to the session's setting.
    """

    def shuffle_join(
        rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return _join_on_keys(
            rows.repartition(tasks, *keys) if tasks else rows,
            lookup,
            keys,
            how,
            nulls_match,
        )

    if can_broadcast(lookup, lookup_bytes):
        return _join_on_keys(rows, broadcast(lookup), keys, how, nulls_match)
    if lookup_bytes is not None:
        # Force a sort-merge join; Spark might otherwise broadcast the lookup based on its own size estimate.
        lookup = lookup.hint("merge")

    if rows.isStreaming:
        row_buckets = lookup_buckets = lit(STREAMING_SALT_BUCKETS)
    else:
        skew_source = skew_of if skew_of is not None else lookup if counted_in else rows
        hot = (
            detect_hot_keys(skew_source, keys, counted_in)
            if skewed and not can_broadcast(rows)
            else {}
        )
        logger.info(
            "the lookup by %s may be too large to broadcast; %d keys are hot",
            ", ".join(keys),
            len(hot),
        )
        if not hot:
            return shuffle_join(rows, lookup, keys)
        row_buckets = _salt_bucket_count(hot, rows, keys, rows)
        lookup_buckets = _salt_bucket_count(hot, lookup, keys, rows)
    salt_col = _unique_column_name("_salt", rows, lookup)
    rows = rows.withColumn(salt_col, spark_partition_id() % row_buckets)
    lookup = lookup.withColumn(salt_col, explode(sequence(lit(0), lookup_buckets - 1)))
    return shuffle_join(rows, lookup, [*keys, salt_col]).drop(salt_col)


def _salt_bucket_count(
    hot: dict[int, int], df: DataFrame, keys: Sequence[str], reference_df: DataFrame
) -> Column:
    """Return each row's salt bucket count. Keys are cast to the types in `reference_df` so both sides hash alike."""
    key_types = {key: reference_df.schema[key].dataType.simpleString() for key in keys}
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(
        *(
            col(key) if dtypes[key] == dtype else col(key).try_cast(dtype)
            for key, dtype in key_types.items()
        )
    )
    entries = ", ".join(f"{key}L, {num_buckets}" for key, num_buckets in hot.items())
    return coalesce(try_element_at(expr(f"map({entries})"), key_hash), lit(1))


def semi_join(rows: DataFrame, keys_df: DataFrame, skewed: bool = True) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all of its columns, using null-safe equality."""
    return join_lookup(
        rows,
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
        nulls_match=True,
        skewed=skewed,
    )


def anti_join(rows: DataFrame, keys_df: DataFrame, skewed: bool = True) -> DataFrame:
    """Return the rows with no match in `keys_df`, the complement of `semi_join`."""
    return join_lookup(
        rows,
        keys_df.distinct(),
        keys_df.columns,
        "left_anti",
        nulls_match=True,
        skewed=skewed,
    )


def cross_join_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of `totals`, a single-row aggregate, to every row."""
    totals_struct = totals.select(struct("*")).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")
