"""Load the labeled passages into a catalog table that reports can prune by quarter and ticker."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from callpulse.functions.quarters import has_valid_calendar
from callpulse.schema import (
    PERIOD_COL,
    UTTERANCE_COLUMNS,
    UTTERANCES_SCHEMA,
    require_schema,
)
from callpulse.sources.files import StagingFolder, Folder
from callpulse.sources.versioned import VersionedTable

LOADED = "loaded"


def _load_status() -> Column:
    return (
        when(col("id").isNull() | col("sequence").isNull(), "no_key")
        .when(col("ticker").isNull(), "no_ticker")
        .when(has_valid_calendar(), LOADED)
        .otherwise("bad_period")
    )


def quarantine(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of rows rejected by the last load, with all their columns plus `outcome`."""
    return VersionedTable(spark, f"{folder}/quarantine")


def _register_external_table(spark: SparkSession, table: str, location: str) -> None:
    """Register `table` as an external table at `location`, renaming last so it is never read without partitions."""
    staging_table = f"{table}_staged_{uuid.uuid4().hex[:8]}"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({UTTERANCES_SCHEMA.toDDL()}) USING parquet PARTITIONED BY ({PERIOD_COL}) LOCATION :path",
        {"name": staging_table, "path": location},
    )
    spark.catalog.recoverPartitions(staging_table)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})
    spark.sql(
        "ALTER TABLE IDENTIFIER(:staged) RENAME TO IDENTIFIER(:name)",
        {"staged": staging_table, "name": table},
    )


def load_utterances(utterances: DataFrame, table: str, folder: str) -> None:
    """Replace the catalog table `table` with the valid rows, partitioned by quarter, and quarantine the rest.

    Files are written to a new location under `folder` before the catalog is updated, so a failed write
    leaves the previous table intact. Skewed quarters are split across multiple write tasks.
    """
    spark = utterances.sparkSession
    require_schema(utterances, UTTERANCES_SCHEMA)
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} exists and is not an external table, so a load may not replace it"
        )

    classified = utterances.select(*UTTERANCE_COLUMNS, _load_status().alias("outcome"))
    location = StagingFolder(Folder(spark, folder), "loads/").root
    valid_rows = classified.filter(col("outcome") == LOADED).drop("outcome")
    clustered = valid_rows.hint("rebalance", PERIOD_COL).sortWithinPartitions(
        PERIOD_COL, "ticker", "id", "sequence"
    )
    clustered.write.partitionBy(PERIOD_COL).parquet(location)
    quarantine(spark, folder).replace(classified.filter(col("outcome") != LOADED))
    _register_external_table(spark, table, location)


def summarize_load(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Count the written rows, calls and tags per loaded quarter and per quarantine reason."""
    loaded = spark.table(table).withColumn("outcome", lit(LOADED))
    rejected = quarantine(spark, folder).read().drop(PERIOD_COL)
    return (
        loaded.unionByName(rejected, allowMissingColumns=True)
        .groupBy("outcome", PERIOD_COL)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("call_count"),
            F.sum(zeroifnull(array_size("topics"))).alias("tag_count"),
        )
    )
