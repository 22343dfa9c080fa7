"""Topic co-occurrence, lead-lag correlation, new mentions and reach.

Topic pairs are generated only for catalog topics, and only after passages have been aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    covar_pop,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from callpulse.functions.quarters import quarter_index
from callpulse.functions.scores import finite_or_null
from callpulse.operators.dedup import replace_text_with_digest
from callpulse.operators.joins import cross_join_totals
from callpulse.operators.selection import (
    confident_tags,
    filter_valid_quarters,
    filter_valid_scores_and_quarters,
)
from callpulse.schema import PASSAGE_KEY, PERIOD_COL, SCORE_COL
from callpulse.sources.workspace import materialize

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1.2%.
_SKETCH_BITS = 13


def compute_topic_cooccurrence(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the passage count, lift and mean stress score for each co-occurring pair of catalog topics.

    Passages are pre-aggregated by topic set, so only distinct sets are exploded into pairs. Self-pairs
    provide the per-topic counts used for lift.
    """
    topic_sets = (
        replace_text_with_digest(confident_tags(utterances, catalog))
        .groupBy(*PASSAGE_KEY)
        .agg(sort_array(collect_set("topic_label")).alias("labels"))
        .groupBy("labels")
        .agg(
            count("*").alias("passages"),
            count(finite_or_null()).alias("scores"),
            F.sum(finite_or_null()).alias("total"),
        )
    )
    topic_pairs = materialize(
        topic_sets.select("*", posexplode("labels").alias("place", "topic_a"))
        .withColumn(
            "topic_b", explode(F.slice("labels", col("place") + 1, size("labels")))
        )
        .groupBy("topic_a", "topic_b")
        .agg(
            F.sum("passages").alias("passage_count"),
            F.sum(when(col("place") == 0, col("passages"))).alias("as_first_topic"),
            try_divide(F.sum("total"), F.sum("scores")).alias("mean_score"),
        )
    )
    totals = topic_pairs.filter("topic_a = topic_b").agg(
        F.sum("as_first_topic").alias("all_passages"),
        map_from_entries(collect_list(struct("topic_a", "passage_count"))).alias("own"),
    )
    count_a, count_b = (
        try_element_at("own", topic_col) for topic_col in ("topic_a", "topic_b")
    )
    lift = col("passage_count") / count_a * col("all_passages") / count_b
    return cross_join_totals(topic_pairs.filter("topic_a != topic_b"), totals).select(
        "topic_a", "topic_b", "passage_count", lift.alias("lift"), "mean_score"
    )


def compute_topic_lead_lag(
    detail: DataFrame, max_lag: int = 4, min_pairs: int = 8
) -> DataFrame:
    """Correlate each topic's quarterly mean with every other topic's mean 0 to `max_lag` quarters later."""
    quarterly_means = materialize(
        filter_valid_scores_and_quarters(detail)
        .groupBy("topics", quarter_index().alias("number"))
        .agg(avg(SCORE_COL))
    )
    shifted_means = (
        quarterly_means.toDF("topic_a", "number", "a")
        .withColumn("lag_quarters", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("number", col("number") + col("lag_quarters"))
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        shifted_means.join(quarterly_means.toDF("topic_b", "number", "b"), "number")
        .filter("topic_a != topic_b")
        .groupBy("topic_a", "topic_b", "lag_quarters")
        .agg(
            count("*").alias("pair_count"),
            when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def find_new_topic_mentions(
    detail: DataFrame, lookback_quarters: int = 4, min_rows: int = 2
) -> DataFrame:
    """Find topics a company mentions after discussing only other topics in the previous `lookback_quarters` quarters."""
    ticker_window = Window.partitionBy("ticker").orderBy("number")
    ticker_topic_window = Window.partitionBy("ticker", "topics").orderBy("number")
    last_mentioned = col("last_mentioned")
    return (
        filter_valid_quarters(detail)
        .groupBy("ticker", "topics", PERIOD_COL)
        .agg(count("*").alias("row_count"), avg(finite_or_null()).alias("mean_score"))
        .withColumn("number", quarter_index())
        .withColumn(
            "last_spoke",
            F.max("number").over(
                ticker_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("last_mentioned", lag(PERIOD_COL).over(ticker_topic_window))
        .filter(
            (col("row_count") >= min_rows)
            & (col("number") - col("last_spoke") <= lookback_quarters)
        )
        .filter(
            last_mentioned.isNull()
            | (col("number") - quarter_index(last_mentioned) > lookback_quarters)
        )
        .drop("number", "last_spoke")
    )


def approx_topic_reach(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate distinct calls, tickers and speakers per topic and year, with all-years totals under a null year.

    The yearly HyperLogLog sketches are merged for the totals, so only sketches are shuffled.
    """
    source_col_by_metric = {
        "call_count": "id",
        "ticker_count": "ticker",
        "speaker_count": "speaker",
    }

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        )

    return (
        confident_tags(utterances.dropna(subset="calendar_year"), catalog)
        .groupBy(col("topic_label").alias("topic"), "calendar_year")
        .agg(
            *(
                build_sketch(column).alias(metric)
                for metric, column in source_col_by_metric.items()
            )
        )
        .groupingSets(
            [("topic", "calendar_year"), ("topic",)], "topic", "calendar_year"
        )
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(metric)).alias(metric)
                for metric in source_col_by_metric
            )
        )
    )
