"""Tests that results are independent of row order, partitioning, block size and join strategy."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, lit, rand, spark_partition_id, xxhash64

from callpulse import detail_report
from callpulse.operators.joins import detect_hot_keys, join_lookup, semi_join, anti_join
from callpulse.operators.periods import join_validity_periods
from callpulse.operators.running import add_running_totals
from callpulse.plans.calls import sequences
from callpulse.plans.standard import standard_request
from callpulse.sources.tables import read_utterances
from tests.build import passage, table
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_tuples

# Queries that join lookup tables that grow with the data, or that compute running totals across partitions.
DISTRIBUTED_QUERIES = (
    "analyst_peer_groups",
    "assign_groups",
    "call_stress_arc",
    "company_ranking",
    "detail_report",
    "industry_peer_gap",
    "renamed_company_trend",
    "request_empty_selections",
    "request_trend_batch",
    "revision_impact",
    "robust_topic_trend",
    "score_quantiles",
    "sector_trend",
    "selection_funnel",
    "speaker_baseline",
    "stats_incremental_refresh",
    "stream_detail_report",
    "stream_stress_alerts",
    "topic_tags",
    "trend_change_drivers",
    "utterance_upsert",
)


def test_detail_report_is_unaffected_by_duplicates_and_row_order(spark, awkward_dir):
    utterances_df = read_utterances(spark, awkward_dir)
    shuffled_df = (
        utterances_df.union(utterances_df).repartition(7).sortWithinPartitions(rand(1))
    )
    detail_df = detail_report(shuffled_df, standard_request(spark, awkward_dir))
    assert_same_rows(detail_df, run_reference_query("detail_report", awkward_dir))


def test_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(0, 6400, numPartitions=16).withColumn("key", lit("hot"))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold", 2)], "key string, value int"
    )
    joined_df = join_lookup(df, lookup_df, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) <= 6400 / 3


def test_salts_only_hot_keys_in_proportion_to_frequency(spark):
    df = spark.range(60_000).select(
        expr("if(id < 30000, -1, if(id < 36000, -2, id))").alias("key")
    )
    key_hashes = dict(
        df.filter("key < 0").distinct().select("key", xxhash64("key")).collect()
    )
    assert detect_hot_keys(df.groupBy("key").count(), ["key"], counted_in="count") == {
        key_hashes[-1]: 16,
        key_hashes[-2]: 4,
    }
    assert detect_hot_keys(df, ["key"]).keys() == set(key_hashes.values())
    assert (
        detect_hot_keys(df.filter("key >= 0"), ["key"])
        == detect_hot_keys(df.limit(0), ["key"])
        == {}
    )


def test_salted_join_handles_key_type_mismatch_and_salt_column_collision(
    spark, as_on_a_cluster
):
    df = spark.range(0, 640, numPartitions=8).select(
        lit(7).cast("long").alias("key"), lit("own").alias("_salt")
    )
    joined_df = join_lookup(
        df, spark.createDataFrame([(7, "found")], "key int, value string"), ["key"]
    )
    assert collect_sorted_tuples(joined_df.groupBy(*joined_df.columns).count()) == [
        (7, "own", "found", 640)
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_semi_and_anti_joins_are_null_safe(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("as_on_a_cluster")
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, None), (None, None), (0, "")], "id long, name string"
    )
    keys_df = spark.createDataFrame(
        [(1, "a"), (None, None), (None, None)], "id int, name string"
    )
    assert collect_sorted_tuples(semi_join(df, keys_df)) == [
        (None, None),
        (1, "a"),
        (1, "a"),
    ]
    assert collect_sorted_tuples(anti_join(df, keys_df)) == [(0, ""), (1, None)]


def test_running_totals_accumulate_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(3)
    amounts = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in {"a": 1, "hot": 400, "z": 30}.items()
    }
    rows = [
        (key, position, amount)
        for key, values in amounts.items()
        for position, amount in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, n long"
    )
    expected = [
        (key, position, sum(amounts[key][:position]), sum(amounts[key]))
        for key, position, _ in rows
    ]
    assert (
        collect_sorted_tuples(
            add_running_totals(df, ["key"], "place", ["n"]),
            "key",
            "place",
            "n_before",
            "n_total",
        )
        == expected
    )


def test_validity_join_picks_max_value_among_overlapping_periods(spark):
    rng = random.Random(9)
    dates = [date(1969, 1, 1) + timedelta(days=offset) for offset in range(800)]
    periods = [
        ("hot", None, dates[50], -1),
        ("hot", dates[750], None, -2),
        ("other", None, None, 10**6),
    ]
    for start in rng.choices(dates, k=120):
        periods.append(
            (
                "hot",
                start,
                start + timedelta(days=rng.choice([-3, 0, 1, 5, 20])),
                rng.randint(0, 999),
            )
        )
    periods.append(("hot", dates[200], dates[600], 500))

    def get_active_values(day: date) -> list[int]:
        return [
            n
            for key, start, end, n in periods
            if key == "hot" and (start or day) <= day < (end or date.max)
        ]

    joined_df = join_validity_periods(
        spark.createDataFrame(
            [("hot", day) for day in [None, *dates, *dates]], "key string, date date"
        ),
        spark.createDataFrame(
            periods, "key string, valid_from date, valid_to date, n int"
        ),
        key="key",
        value="n",
    )
    assert collect_sorted_tuples(joined_df) == [
        ("hot", day, max(get_active_values(day)))
        for day in dates
        if get_active_values(day)
    ]


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_episodes_continue_across_blocks(spark, block_size):
    high_stress_sequences = [
        *range(-6, 14),
        15,
        16,
        19,
        20,
        21,
        2**63 - 3,
        2**63 - 2,
        2**63 - 1,
    ]
    rows = [
        passage(sequence=sequence, score=3.0) for sequence in high_stress_sequences
    ] + [passage(sequence=14, score=2.9)]
    episodes_df = sequences.stress_episodes(table(spark, rows), block_size=block_size)
    assert collect_sorted_tuples(episodes_df, "first_sequence", "position_count") == [
        (-6, 20),
        (19, 3),
        (2**63 - 3, 3),
    ]
