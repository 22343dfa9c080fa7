"""Alerts for watchlist companies' calls that contain multiple high-stress passages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from callpulse.functions.scores import is_finite
from callpulse.operators.dedup import replace_text_with_digest
from callpulse.operators.selection import FilterValues, filter_tickers
from callpulse.schema import PASSAGE_KEY, SCORE_COL
from callpulse.streaming.job import StreamJob
from callpulse.streaming.sinks import AppendTable, UpsertTable

_CALL_KEY = ["id", "ticker"]


def _deduplicate_passages(df: DataFrame) -> DataFrame:
    return df.groupBy(*PASSAGE_KEY, "ticker").agg(
        F.min("created_at").alias("created_at")
    )


class StressAlerts(StreamJob):
    """Emit one alert per call and watchlist ticker once `min_passages` distinct passages score at least `min_score`.

    Only qualifying passages are stored. Each micro-batch recomputes and upserts the alerts for the calls it affects.
    Alert timestamps use the passages' load time (`created_at`), not the stream's processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watchlist: FilterValues,
        min_score: float = 3.5,
        min_passages: int = 3,
    ):
        super().__init__(spark, folder)
        self.watched = watchlist
        self.level = min_score
        self.passages = min_passages
        self.sightings = AppendTable(spark, f"{folder}/sightings", sorted_by="id")
        self.table = UpsertTable(spark, f"{folder}/table", _CALL_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        high_stress = stream.filter(
            is_finite() & (col(SCORE_COL) >= self.level)
        ).dropna(subset=["id", "created_at"])
        return filter_tickers(
            replace_text_with_digest(high_stress).select(
                *PASSAGE_KEY, "ticker", "created_at"
            ),
            self.watched,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_passages = self.sightings.append(_deduplicate_passages(batch), batch_id)
        affected_call_passages = self.sightings.find(new_passages.select(*_CALL_KEY))
        self.table.upsert(
            self._alerts(_deduplicate_passages(affected_call_passages)), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _alerts(self, passages: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*_CALL_KEY).orderBy("created_at")
        )
        trigger_passages = passages.withColumn("place", row_num).filter(
            col("place") == self.passages
        )
        call_stats = passages.groupBy(*_CALL_KEY).agg(
            count("*").alias("passage_count"), F.max(SCORE_COL).alias("peak_score")
        )
        return trigger_passages.select(
            *_CALL_KEY, col("created_at").alias("alerted_at")
        ).join(call_stats, _CALL_KEY)
