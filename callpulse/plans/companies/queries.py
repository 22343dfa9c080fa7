"""Named queries about individual companies."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.companies import (
    classification,
    coverage,
    history,
    lineage,
    point_in_time,
    profiles,
    ranking,
)
from callpulse.plans.standard import build_standard_facts, standard_request
from callpulse.sources.tables import read_table, read_utterances


def sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly stress by sector and topic family, using each company's sector as of the call date.

    When a company changes sector, its earlier calls stay in the previous sector, so history is not restated.
    """
    companies, catalog = (
        read_table(spark, data_dir, name) for name in ("companies", "topic_catalog")
    )
    return classification.sector_trend(
        build_standard_facts(spark, data_dir), companies, catalog
    )


def industry_peer_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's quarterly stress with the rest of its industry.

    `gap` removes industry-wide effects to isolate company-specific stress.
    """
    return classification.industry_peer_gap(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "companies")
    )


def company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by mean stress in each quarter, overall and within their group.

    Rank 1 is the most stressed. A company needs at least five scores in a quarter to be ranked.
    """
    return ranking.company_ranking(build_standard_facts(spark, data_dir))


def stress_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters in which a company's stress is far above its trailing two-year baseline.

    Useful as a watch list, since each company is measured against its own typical level.
    """
    return history.detect_stress_spikes(read_utterances(spark, data_dir))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarter with the strongest shift in each company's stress level.

    Unlike a spike, a change point is a sustained shift. Compare `mean_before` and `mean_after` to assess its size.
    """
    return history.detect_change_points(read_utterances(spark, data_dir))


def company_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's stress for the next four quarters using a linear trend with seasonality.

    Provides expected values to compare upcoming calls against. A company needs at least twelve quarters of data
    covering all four seasons.
    """
    return history.forecast_company_trends(read_utterances(spark, data_dir))


def point_in_time_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's trailing-year stress as known at the start of each month.

    For backtests, join on `ticker` and `as_of`. Rows loaded on or after `as_of` are excluded.
    """
    return point_in_time.compute_point_in_time_stress(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the current ticker of every renamed or acquired company.

    Chains of any length are followed. Null `hops` indicates a cycle in the ticker changes that needs correcting.
    """
    return lineage.resolve_ticker_lineage(read_table(spark, data_dir, "ticker_changes"))


def renamed_company_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one quarterly time series per company across all of its former and acquired tickers.

    This keeps a ticker change from splitting a company's history into separate series.
    """
    changes = read_table(spark, data_dir, "ticker_changes")
    return lineage.renamed_company_trend(read_utterances(spark, data_dir), changes)


def analyst_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that are linked by at least three shared analysts.

    Analysts tend to cover comparable companies, so this suggests peer groups without classification data.
    """
    return coverage.analyst_peer_groups(read_utterances(spark, data_dir))


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five most similar companies by topic distribution.

    Use it to build a peer group from a seed company. A company needs at least twenty passages in the report.
    """
    return profiles.find_similar_companies(build_standard_facts(spark, data_dir))


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five suggested groups by topic distribution.

    `distance` from the cluster centroid distinguishes typical members from outliers. Results are deterministic
    across runs.
    """
    return profiles.cluster_companies(build_standard_facts(spark, data_dir))
