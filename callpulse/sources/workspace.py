"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is held on executors alone, so a job survives the loss of any of them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from callpulse.sources.files import StagingFolder, Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_results: ContextVar[list[StagingFolder] | None] = ContextVar(
    "scoped_results", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callpulse-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for jobs run without an output directory."""
    return f"{get_shared_dir(spark)}/callpulse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write `df` to the shared directory and read it back, truncating its lineage.

    A written table gives the optimizer accurate size statistics for planning later joins. A checkpoint would keep
    the original plan's size estimate, which multiplies with every join in an iterative job.

    The data is deleted when the enclosing `scratch_scope` exits or, outside a scope, when the application exits.
    """
    return _write(df, _scoped_results.get(), partition_by)


def materialize_and_cleanup(
    build_fn: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of `build_fn(*args)` and delete the intermediate results created while building it."""
    outer_scope_dirs = _scoped_results.get()
    with scratch_scope():
        return _write(build_fn(*args), outer_scope_dirs)


def _write(
    df: DataFrame,
    scope_dirs: list[StagingFolder] | None,
    partition_by: str | None = None,
) -> DataFrame:
    spark = df.sparkSession
    staging_dir = StagingFolder(
        Folder(spark, get_shared_dir(spark)), "callpulse/scratch/"
    )
    df.write.parquet(staging_dir.root, partitionBy=partition_by)
    if scope_dirs is None:
        staging_dir.discard_on_exit()
    else:
        scope_dirs.append(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir.root)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized in this scope on exit, to limit storage use in long-running applications."""
    scope_dirs: list[StagingFolder] = []
    token = _scoped_results.set(scope_dirs)
    try:
        yield
    finally:
        _scoped_results.reset(token)
        for staging_dir in scope_dirs:
            staging_dir.discard()
