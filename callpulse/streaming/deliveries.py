"""Sessionize each company's incoming rows into deliveries to detect when a load has finished."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lag,
    lit,
    pmod,
    timestamp_add,
    when,
)

from callpulse.operators.joins import join_lookup
from callpulse.sources.workspace import materialize
from callpulse.streaming.job import StreamJob
from callpulse.streaming.sinks import AppendTable, UpsertTable

_DELIVERY_KEY = ["ticker", "first_at"]


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


class DeliverySessions(StreamJob):
    """Group each company's rows into sessions, splitting where consecutive load times are over `gap_minutes` apart.

    Rows are pre-aggregated by call and time slot. A slot is as long as the gap, so a session cannot split within
    one. Only the slots are sorted, which avoids skew from companies with very many rows. Each micro-batch recomputes
    only the affected time range of each company's history, where a late row may merge two sessions.

    Times are stored as epoch microseconds, because Parquet filter pushdown doesn't support `timestamp_ntz`.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.slots = AppendTable(spark, f"{folder}/slots", sorted_by="first_at")
        self.table = UpsertTable(spark, f"{folder}/table", _DELIVERY_KEY)
        self._gap = gap_minutes * 60_000_000

    def prepare(self, stream: DataFrame) -> DataFrame:
        # `timestamp_diff` would convert through the Spark session time zone and shift times that fall in a DST gap.
        epoch_seconds = (col("created_at") - _epoch()).cast("decimal(19,6)")
        epoch_micros = (epoch_seconds * 1_000_000).cast("long").alias("created_at")
        return stream.dropna(subset=["ticker", "created_at"]).select(
            "ticker", "id", epoch_micros
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            return
        new_slots = self.slots.append(self._slots_of(batch), batch_id)
        if not self.table.exists():
            self.table.upsert(self._deliveries(new_slots), batch_id)
            return
        affected_sessions = materialize(self.table.read(self._near(new_slots)))
        affected_intervals = new_slots.unionByName(
            affected_sessions, allowMissingColumns=True
        )
        recomputed = self._deliveries(
            materialize(self.slots.read().transform(self._near(affected_intervals)))
        )
        changes = recomputed.join(
            affected_sessions.select(*_DELIVERY_KEY, col("last_at").alias("former")),
            _DELIVERY_KEY,
            "full",
        )
        # A tombstone keeps its session's end time, so any filter that matches an earlier version also matches it.
        with_tombstones = changes.withColumns(
            {"merged": isnull("last_at"), "last_at": coalesce("last_at", "former")}
        )
        self.table.upsert(with_tombstones.drop("former"), batch_id, deleted="merged")

    def read(self) -> DataFrame:
        timestamp_cols = {
            name: timestamp_add("MICROSECOND", name, _epoch())
            for name in ("first_at", "last_at")
        }
        return self.table.read().withColumns(timestamp_cols)

    def _slots_of(self, df: DataFrame) -> DataFrame:
        slot = (col("created_at") - pmod("created_at", self._gap)).alias("slot")
        return df.groupBy("ticker", slot, "id").agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("row_count"),
        )

    def _near(self, reference_intervals: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Build a filter for intervals within the session gap of their ticker's time range in `reference_intervals`."""
        earliest = F.min("first_at") - self._gap
        latest = F.max("last_at") + self._gap
        ticker_bounds = materialize(
            reference_intervals.groupBy("ticker").agg(
                earliest.alias("earliest"), latest.alias("latest")
            )
        )
        # Global bounds across all tickers let the scan skip files outside the time range.
        start, end = ticker_bounds.agg(F.min("earliest"), F.max("latest")).first()

        def filter_overlapping(intervals: DataFrame) -> DataFrame:
            candidates = intervals.filter(
                (col("last_at") >= start) & (col("first_at") <= end)
            )
            overlapping = join_lookup(candidates, ticker_bounds, ["ticker"]).filter(
                "last_at >= earliest AND first_at <= latest"
            )
            return overlapping.drop("earliest", "latest")

        return filter_overlapping

    def _deliveries(self, slots: DataFrame) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("slot")
        is_same_session = (
            col("first_at") <= lag("last_at").over(ticker_window) + self._gap
        )
        session_starts = (
            slots.groupBy("ticker", "slot")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("opens", when(is_same_session, None).otherwise(col("first_at")))
            .select(
                "ticker", "slot", F.max("opens").over(ticker_window).alias("opened_at")
            )
        )
        return (
            join_lookup(slots, session_starts, ["ticker", "slot"])
            .groupBy("ticker", col("opened_at").alias("first_at"))
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("row_count").alias("row_count"),
                count_distinct("id").alias("call_count"),
            )
        )
