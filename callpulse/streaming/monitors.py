"""Running aggregates over all incoming passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, datediff, zeroifnull

from callpulse.functions.scores import nan_to_null
from callpulse.streaming.job import KeyedAggregate

LATE_AFTER_DAYS = 30


class TickerList(KeyedAggregate):
    """Maintains the list of selectable tickers, each with its row count and first and last call date."""

    key = ("ticker",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.dropna(subset="ticker")
            .groupBy("ticker")
            .agg(
                count("*").alias("row_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )


class ArrivalMonitor(KeyedAggregate):
    """Tracks total, unscored, untagged and late row counts per load date, and the maximum call-to-load lag."""

    key = ("load_day",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lag_days = datediff("load_day", "date")
        return (
            stream_df.withColumn("load_day", col("created_at").cast("date"))
            .groupBy("load_day")
            .agg(
                count("*").alias("row_count"),
                count_if(nan_to_null().isNull()).alias("unscored_rows"),
                count_if(zeroifnull(array_size("topics")) == 0).alias("untagged_rows"),
                count_if(lag_days > LATE_AFTER_DAYS).alias("late_rows"),
                F.max(lag_days).alias("max_lag_days"),
            )
        )
