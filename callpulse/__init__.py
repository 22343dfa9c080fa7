"""Quarterly stress trends in scored, topic-tagged company calls, computed on Spark."""

from callpulse.operators.groups import distinct_tickers
from callpulse.plans.reports.single import (
    detail_and_trend,
    detail_report,
    series_slice,
    trend_report,
    whole_report,
)
from callpulse.request import ReportRequest
from callpulse.schema import SchemaError
from callpulse.sources.tables import scan_utterances
from callpulse.sources.versioned import VersionedTable
from callpulse.sources.workspace import scratch_scope

__all__ = [
    "ReportRequest",
    "SchemaError",
    "VersionedTable",
    "detail_and_trend",
    "detail_report",
    "distinct_tickers",
    "scan_utterances",
    "scratch_scope",
    "series_slice",
    "trend_report",
    "whole_report",
]
