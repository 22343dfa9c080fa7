"""All-pairs self-joins within a key, tiled so that a large key is spread across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from callpulse.operators.joins import join_lookup, get_shuffle_partitions

TILE_SIZE = 256


def side(df: DataFrame, suffix: str, *shared_cols: str) -> DataFrame:
    """Append `_<suffix>` to every column name except those in `shared_cols`."""
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in shared_cols}
    )


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all ordered pairs of rows with the same `keys`, including self-pairs; other columns end in `_a` and `_b`.

    Each key's pair matrix is split by a hash of `member_col` into tiles of about `tile_size` rows per side. The
    partition count is fixed because AQE would otherwise coalesce partitions based on their small input size.
    """
    with_strip_counts = join_lookup(
        df, df.groupBy(*keys).agg(ceil(count("*") / tile_size).alias("_strips")), keys
    )
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(hash_col: str, replica_col: str) -> DataFrame:
        bucketed = with_strip_counts.withColumn(
            hash_col, pmod(xxhash64(member_col), "_strips")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), col("_strips") - 1))
        )
        return replicated.drop("_strips").repartition(
            get_shuffle_partitions(df), *tile_keys
        )

    left = side(assign_tiles("_row", "_column"), "a", *tile_keys)
    right = side(assign_tiles("_column", "_row"), "b", *tile_keys)
    return left.join(right.hint("merge"), tile_keys).drop("_row", "_column")
