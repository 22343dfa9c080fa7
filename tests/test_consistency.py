"""Reconciliation tests: metrics that different reports derive from the same passages must agree."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from callpulse.operators import dedup, statistics
from callpulse.operators.detail import filter_qualifying_tags
from callpulse.plans.quality import sensitivity
from callpulse.plans.standard import build_standard_facts, standard_request
from callpulse.plans.trends import changes
from callpulse.schema import COUNT_COL, PERIOD_COL
from callpulse.sources.tables import read_utterances
from callpulse.sources.workspace import materialize
from tests.compare import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return read_utterances(spark, awkward_dir), standard_request(spark, awkward_dir)


@pytest.fixture(scope="module")
def facts(spark, awkward_dir):
    return materialize(build_standard_facts(spark, awkward_dir))


def test_score_count_of_every_grouping_matches_final_funnel_stage(inputs, facts):
    stats_fns = (
        statistics.stats_by_topic,
        statistics.stats_by_group,
        statistics.stats_by_group_topic,
    )
    totals = {
        stats_fn(facts).agg(F.sum(COUNT_COL)).first()[0] for stats_fn in stats_fns
    }
    assert totals == {
        collect_sorted_tuples(sensitivity.selection_funnel(*inputs))[-1][-1]
    }


def test_higher_threshold_never_increases_passage_count(inputs, facts):
    counts_by_threshold = dict(
        collect_sorted_tuples(
            sensitivity.threshold_sweep(*inputs).groupBy("threshold").sum("row_count")
        )
    )
    assert list(counts_by_threshold.values()) == sorted(
        counts_by_threshold.values(), reverse=True
    )
    assert counts_by_threshold[0.9] == facts.count()


def test_deduplication_is_idempotent(inputs):
    deduped_df = dedup.dedup_utterances(filter_qualifying_tags(*inputs))
    assert_same_rows(dedup.dedup_utterances(deduped_df), deduped_df)


def test_company_contributions_sum_to_group_change(facts):
    group_changes_df = changes.compute_trend_changes(
        facts.withColumn("topics", lit("all"))
    ).dropna(subset="qoq_change")
    totals_df = (
        changes.compute_change_contributions(facts)
        .groupBy("group_name", PERIOD_COL)
        .agg(F.sum("contribution"))
    )
    columns = ("group_name", PERIOD_COL, "qoq_change")
    assert_same_rows(totals_df.toDF(*columns), group_changes_df.select(*columns))
