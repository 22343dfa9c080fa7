"""Versioned Parquet tables with atomic overwrites and appends.

Data is always written to a new directory under `data/`. A numbered manifest under `versions/` then lists the
directories that make up the table. A job that fails before writing the manifest leaves the table unchanged, and
directories in use are never overwritten. Concurrency is optimistic: if two writers start from the same version,
the second to commit fails.
"""

import json
import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from callpulse.sources.files import StagingFolder, Folder

logger = logging.getLogger(__name__)

DEFAULT_PART = "whole"
MAX_PARTS = 32

CommitMarker = int | str | None


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the directory of each named part, the schema and the writer's commit marker."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None
    mark: CommitMarker = None


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"


def _data_prefix(version_number: int) -> str:
    return f"data/{version_number:012d}-"


class VersionedTable:
    """A table made up of named parts (logical partitions), such as quarters, years or micro-batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._known = TableVersion()

    def version(self) -> TableVersion:
        """Return the latest version, which is number 0 before the first commit."""
        version_number, step = self._known.number, 1
        while step:
            if self.folder.exists(_version_file(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._known.number:
            self._known = TableVersion(
                **json.loads(self.folder.read_text(_version_file(version_number)))
            )
        return self._known

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version().number > 0

    def read(
        self, parts: Collection[str] | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read `parts` at `version`, defaulting to all parts and the latest version."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.root}")
        paths = [
            self.folder.path(version.parts[part])
            for part in (version.parts if parts is None else parts)
        ]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def sizes(self) -> dict[str, int]:
        """Return the size of each part in bytes."""
        return {
            part: self.folder.size(path) for part, path in self.version().parts.items()
        }

    def draft(self) -> StagingFolder:
        """Return a new staging directory for the next version. Call `commit` to add it to the table."""
        return StagingFolder(self.folder, _data_prefix(self.version().number + 1))

    def commit(
        self,
        parts: dict[str, str],
        schema: StructType | None = None,
        mark: CommitMarker = None,
    ) -> None:
        """Commit a new version containing exactly `parts`, a mapping from part names to written directories.

        Raises `FileExistsError` if another writer has committed since `version` was last called.
        """
        version = TableVersion(
            self._known.number + 1, parts, schema and schema.jsonValue(), mark
        )
        self.folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version
        logger.info(
            "committed version %d of %s with %d parts",
            version.number,
            self.folder.root,
            len(parts),
        )

    def _write(self, df: DataFrame) -> str:
        staging_dir = self.draft()
        df.write.parquet(staging_dir.root)
        return staging_dir.name

    def replace(self, df: DataFrame, mark: CommitMarker = None) -> None:
        """Overwrite the entire table with `df`."""
        self.commit({DEFAULT_PART: self._write(df)}, df.schema, mark)

    def put(
        self,
        part: str,
        df: DataFrame,
        mark: CommitMarker = None,
        instead_of: Collection[str] = (),
    ) -> None:
        """Write `df` as `part`, replacing any existing part with that name and the parts listed in `instead_of`."""
        retained_parts = {
            name: path
            for name, path in self.version().parts.items()
            if name not in instead_of
        }
        self.commit(retained_parts | {part: self._write(df)}, df.schema, mark)

    def append(
        self,
        part: str,
        df: DataFrame,
        most_parts: int = MAX_PARTS,
        sorted_by: str | None = None,
    ) -> None:
        """Append `df` as `part`, first compacting the smaller half of the parts if there are `most_parts` or more.

        Setting `sorted_by` sorts the files by that column, which enables data skipping for filters on it.
        """
        if len(self.version().parts) >= most_parts:
            sizes = self.sizes()
            parts_to_compact = sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1]
            compacted = self.read(parts_to_compact)
            self.put(
                f"before-{part}",
                compacted.orderBy(sorted_by) if sorted_by else compacted,
                instead_of=parts_to_compact,
            )
        self.put(part, df.sortWithinPartitions(sorted_by) if sorted_by else df)

    def replace_parts(
        self,
        df: DataFrame,
        partition_col: Column,
        target_parts: Collection[str] | None = None,
        mark: CommitMarker = None,
    ) -> None:
        """Partition `df` by `partition_col` and overwrite `target_parts`, or all parts by default.

        Partition values must be alphanumeric. An overwritten part is dropped if `df` has no rows for it.
        """
        staging_dir = self.draft()
        df.withColumn("part", partition_col).write.partitionBy("part").parquet(
            staging_dir.root
        )
        prefix = f"{staging_dir.name}/part="
        partition_dirs = [
            name
            for name in self.folder.children(staging_dir.name)
            if name.startswith(prefix)
        ]
        written_parts = {path.removeprefix(prefix): path for path in partition_dirs}
        retained_parts = {
            name: path
            for name, path in self.version().parts.items()
            if target_parts is not None and name not in target_parts
        }
        self.commit(retained_parts | written_parts, df.schema, mark)

    def unused_folders(self) -> list[str]:
        """List directories the latest version doesn't reference, for a retention job to delete once readers finish.

        Directories that a running job is writing for the next version are excluded.
        """
        version = self.version()
        referenced_dirs = {
            "/".join(path.split("/")[:2]) for path in version.parts.values()
        }
        candidate_dirs = [
            name
            for name in self.folder.children("data")
            if name < _data_prefix(version.number + 1)
        ]
        return [
            self.folder.path(name)
            for name in candidate_dirs
            if name not in referenced_dirs
        ]
