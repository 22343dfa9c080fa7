"""Base classes for streaming jobs: file source setup, query startup and incremental runs."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callpulse.schema import UTTERANCES_SCHEMA
from callpulse.sources.files import Folder
from callpulse.sources.workspace import scratch_scope
from callpulse.streaming.sinks import UpsertTable

FILES_PER_BATCH = 1000

# No watermark bounds the state, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply `_STATE_STORE_CONFIG` to queries started in this context, without overriding session settings."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that keeps its output tables and checkpoint under `output_dir`."""

    input_schema: StructType = UTTERANCES_SCHEMA
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of the output of `prepare`. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the stream is running."""

    def arrivals(
        self, input_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream existing and new Parquet files from `input_path`, which may be a directory or a single file."""
        # The file source treats a plain path as a directory, but a glob pattern can also match a single file.
        source = (
            re.sub(r"[^/]+$", r"{\g<0>}", input_path)
            if Folder(self.spark, input_path).is_file()
            else input_path
        )
        # By default the source ignores a file that is more than a week older than the newest.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(self.input_schema)
            .options(**options)
            .parquet(source)
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. `every` is a trigger interval such as "1 minute"; if unset, use `availableNow`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_tidy)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(
        self, input_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all new files in `input_path` and return the result."""
        self.start(self.arrivals(input_path, files_per_batch)).awaitTermination()
        return self.read()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, batch_id)


class KeyedAggregate(StreamJob):
    """A stateful streaming aggregation by `key`. Each micro-batch upserts only the rows it changes."""

    output_mode = "update"
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = UpsertTable(spark, f"{output_dir}/table", self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
