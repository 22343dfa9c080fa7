"""Named queries for data quality audits and sensitivity analysis of the standard report."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.quality import audits, continuity, repairs, sensitivity
from callpulse.plans.standard import build_standard_facts, standard_request
from callpulse.sources.tables import read_table, read_utterances


def quarter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data volume per calendar quarter, including empty quarters.

    Check this before choosing a report range: quarters with little data give noisy estimates.
    """
    return audits.compute_quarter_coverage(read_utterances(spark, data_dir))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls with missing, malformed or inconsistent calendar columns.

    Trends silently drop these rows or assign them to the wrong quarter. `calendar_repair` suggests
    corrections.
    """
    return audits.audit_calendar(read_utterances(spark, data_dir))


def tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown labels, unused topics and invalid confidence scores in the tags.

    Use this to detect when the upstream tagger and the topic catalog are out of sync.
    """
    return audits.audit_tags(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "topic_catalog")
    )


def call_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, missing or duplicate sequence numbers, and distinct tickers per call.

    Identifies calls that were loaded twice or only partially and need to be redelivered.
    """
    return audits.call_integrity_audit(read_utterances(spark, data_dir))


def calendar_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with invalid calendar columns, each with its inferred quarter.

    Review the suggestions, then apply them with `repairs.repair_calendar` to include these rows in the trends.
    """
    return repairs.suggest_calendar_repairs(read_utterances(spark, data_dir))


def topic_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels missing from the catalog, each with its closest fuzzy-matched topic, if any.

    `confident_tags` is the number of tags excluded from reports until the label is corrected or added to the catalog.
    """
    return repairs.suggest_topic_label_repairs(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "topic_catalog")
    )


def ticker_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that fail to match their company's group because of case or whitespace differences.

    Either correct the rows or add the variant to the same group.
    """
    return repairs.find_ticker_variants(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "group_members")
    )


def call_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter ranges in which a company has no calls.

    A group's mean can shift just because one of its companies is missing. Report these gaps to the data provider.
    """
    return continuity.call_gaps(read_utterances(spark, data_dir))


def classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlaps and gaps between each company's classification periods.

    Sector metrics fall back to a tiebreaker for overlaps and to a null sector for gaps.
    """
    return continuity.audit_classifications(read_table(spark, data_dir, "companies"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each quarter's score distribution against the previous four quarters.

    A change in upstream scoring shifts every series at once and is easily mistaken for a real trend.
    """
    return continuity.compute_score_drift(read_utterances(spark, data_dir))


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the standard report.

    When a count looks too low, this shows which filter dropped the rows.
    """
    return sensitivity.selection_funnel(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and stress per topic at seven confidence thresholds.

    A lower threshold yields more passages but also more false positives. Choose one at which the means stabilize.
    """
    return sensitivity.threshold_sweep(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )


def multi_topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly topic statistics, counting each passage under all of its qualifying topics.

    Reports assign one topic per passage. Compare `single_topic_count` with `count` to see how many this excludes.
    """
    return sensitivity.multi_topic_stats(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much passages loaded after quarter end changed each group's mean.

    Indicates how much the figures for a recently closed quarter may still change.
    """
    return sensitivity.compute_late_data_restatement(
        build_standard_facts(spark, data_dir)
    )
