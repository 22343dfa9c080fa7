"""Convert raw documents to token ids after language filtering, fuzzy and substring deduplication, and decontamination.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Every stage accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from callpulse.llm.decontamination import decontaminate
from callpulse.llm.jaccard import drop_near_duplicates
from callpulse.llm.language import fit_language_prototypes, filter_known_languages
from callpulse.llm.passages import remove_repeated_passages
from callpulse.llm.pieces import load_vocabulary, sample_segmentations
from callpulse.session import build_session
from callpulse.sources.tables import read_table
from callpulse.sources.workspace import materialize_and_cleanup


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the `lang` labels.

    Documents with a null `lang` are excluded from training but are filtered like any other.
    """
    return filter_known_languages(docs, fit_language_prototypes(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the lowest `doc_id`. Drop rows with null ids."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also occur in a document with a lower id, and recompute `n_chars` for changed rows.

    Documents left empty by the removal are dropped. Those that were already null or empty are kept.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return (
        deduped_df.filter("n_removed = 0 OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `segmentations`: three distinct sampled tokenizations of the text, or all of them if there are fewer.

    The first is also exposed as `ids`, `n_tokens`, `log_prob`, `log_inclusion` and `round_trip`. Existing columns
    with any of these names are overwritten. A null or empty text has a single tokenization with no ids.
    """
    sampled_df = sample_segmentations(docs, load_vocabulary())
    first_sample = col("segmentations")[0]
    fields = {
        name: first_sample[name]
        for name in ("ids", "log_prob", "log_inclusion", "round_trip")
    }
    return sampled_df.withColumns({"n_tokens": size(first_sample["ids"]), **fields})


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token ids."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
