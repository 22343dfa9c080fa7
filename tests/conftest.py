import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from callpulse.operators import joins
from callpulse.session import build_session
from tests.awkward import write_edge_case_tables

# Tests run many small plans once each, so compiling them costs more than running them.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(output_dir, empty=True)
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_on_a_cluster(settings, monkeypatch):
    """Simulate cluster-scale plans: disable broadcast joins and partition coalescing, and lower the skew threshold."""
    monkeypatch.setattr(joins, "ALWAYS_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(overrides):
        yield
