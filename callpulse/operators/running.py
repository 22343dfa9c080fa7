"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from callpulse.sources.workspace import materialize


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add `<amount>_before`, the sum over the group's rows with a lower `order_col`, and `<amount>_total`.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned about evenly,
    so a large group spans many tasks and only one subtotal per partition is accumulated across them.

    `df` must be unique on `keys` and `order_col`, with no null keys. Range partitioning scans it twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .select(
            *keys,
            "_range",
            *(
                zeroifnull(F.sum(name).over(preceding_ranges)).alias(f"{name}_before")
                for name in amount_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amount_cols
            ),
        )
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + zeroifnull(F.sum(name).over(preceding_rows))
        for name in amount_cols
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(prefix_sums)
        .drop("_range")
    )
