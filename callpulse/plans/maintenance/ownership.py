"""Fingerprints that tie a stored result to the selection it was built from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, explode, lit, xxhash64

from callpulse.operators.groups import build_group_listings
from callpulse.request import ReportRequest
from callpulse.sources.versioned import VersionedTable


def compute_selection_fingerprint(spark: SparkSession, request: ReportRequest) -> str:
    """Return a fingerprint of the request's groups, topics, range and threshold, independent of row order."""
    topics = request.topics
    if not isinstance(topics, DataFrame):
        topics = spark.range(1).select(
            explode(lit(list(topics)).cast("array<string>")).alias("topic")
        )
    listing_hashes = build_group_listings(spark, request.groups).select(
        xxhash64("group_no", "group_name", "ticker")
    )
    hashes = (
        listing_hashes.union(topics.select(xxhash64("topic"))).toDF("entry").distinct()
    )
    checksum = hashes.agg(bit_xor("entry")).first()[0]
    return f"{request.start} to {request.end} at {float(request.threshold)}, groups and topics {checksum}"


def require_same_selection(store: VersionedTable, request: ReportRequest) -> str:
    """Return the request's selection fingerprint, raising `ValueError` if the store has a different one."""
    fingerprint = compute_selection_fingerprint(store.spark, request)
    if store.exists() and store.version().mark != fingerprint:
        raise ValueError(
            f"{store.folder.root} belongs to another request; give this one a new folder"
        )
    return fingerprint
