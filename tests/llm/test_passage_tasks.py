"""Test how passage search distributes comparisons across Spark tasks. The word hashes are synthetic."""

from pyspark.sql.functions import lit

from callpulse.llm import passages
from callpulse.llm.distinct import store
from callpulse.operators.joins import get_shuffle_partitions


def test_small_input_is_distributed_across_all_shuffle_partitions(spark):
    texts_df = spark.range(200).selectExpr("id AS text_id", "id AS first_id")
    words_df = store(texts_df.withColumn("words", lit(bytes(range(4 * 60)))))
    span_columns = {
        f"{side}_{bound}": lit(offset)
        for side in ("target", "source")
        for bound, offset in (("start", 0), ("end", 60))
    }
    candidates_df = (
        spark.range(1, 200, numPartitions=1)
        .selectExpr("id AS text_id", "0L AS source_id")
        .withColumns(span_columns)
    )
    aligned_df = passages._align_tiles(
        store(candidates_df), words_df, passages.PassageSearchConfig()
    )
    assert aligned_df.filter("start = 0 AND end = 60").count() == 199
    assert len(aligned_df.inputFiles()) == get_shuffle_partitions(aligned_df)
