"""Versioned outputs with atomic commits.

Spark writes each new set of data files, a *part*, to its own directory. A small version file then
acts as a manifest of the parts that make up the output. Readers use the latest version file, so
they never see a partially written part, and a failed rerun leaves the last good output in place.
Nothing is overwritten or deleted. Each output supports a single writer at a time.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfold import storage
from wayfold.workspace import run_concurrently

_VERSION_FILE = re.compile(r"_version-(\d+)\.json")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a table version since this job opened the table."""


@dataclass(frozen=True)
class Version:
    """An output's parts, plus `progress`: checkpoint metadata recording the input they cover."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


class VersionedFolder:
    """A directory of immutable parts and the version files that publish them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = storage.qualify_path(spark, path)

    def latest(self) -> Version:
        """Return the current version, or version 0 if nothing has been published."""
        names = storage.file_sizes(self.folder, recursive=False)
        versions = [
            int(match[1]) for name in names if (match := _VERSION_FILE.fullmatch(name))
        ]
        if not versions:
            return Version()
        with storage.open_file(self._version_file(max(versions))) as stream:
            return Version(max(versions), **json.loads(stream.read()))

    def new_part(self) -> str:
        """Generate a unique name for a new part."""
        return f"v{self.latest().number + 1:06d}-{uuid.uuid4().hex[:8]}"

    def path_of(self, part: str) -> str:
        """Return the directory containing the part's files."""
        return f"{self.folder}/{part}"

    def current_path(self) -> str:
        """Return the current data directory of an output that is always fully replaced."""
        parts = self.latest().parts
        if not parts:
            raise FileNotFoundError(f"Nothing was written to {self.folder} yet.")
        return self.path_of(parts[-1])

    def publish(self, parts: list[str], progress: dict | None = None) -> None:
        """Publish a new version consisting of `parts`."""
        manifest = json.dumps({"parts": parts, "progress": progress or {}}, indent=1)
        storage.write_file(
            self._version_file(self.latest().number + 1), manifest.encode()
        )

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_version-{version:06d}.json"


class ParquetTable(VersionedFolder):
    """A Parquet table whose rows and progress metadata are published atomically.

    This makes restarts safe: input is marked as processed exactly when its rows become visible.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema
        self._known_version = self.latest().number

    def publish(self, parts: list[str], progress: dict | None = None) -> None:
        """Publish `parts`, or raise on a concurrent write, as they may be based on stale rows."""
        if self.latest().number != self._known_version:
            raise ConcurrentWriteError(
                f"Another job has changed {self.folder}; open it again."
            )
        super().publish(parts, progress)
        self._known_version += 1

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of `parts` (default: all current parts), unaffected by later writes."""
        paths = map(self.path_of, self.latest().parts if parts is None else parts)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def appending(self, rows: DataFrame, **progress) -> "Change":
        """Build a change that appends `rows` and updates the given progress metadata entries."""
        return self.replacing(rows, parts=[], **progress)

    def replacing(
        self, rows: DataFrame, parts: Sequence[str] | None = None, **progress
    ) -> "Change":
        """Build a change that replaces `parts` (default: all) with `rows`, which may read them."""
        base_version = self.latest()
        replaced_parts = set(base_version.parts if parts is None else parts)
        retained_parts = [
            part for part in base_version.parts if part not in replaced_parts
        ]
        return Change(
            self,
            rows,
            retained_parts,
            self.new_part(),
            base_version.progress | progress,
        )


@dataclass(frozen=True)
class Change:
    """A pending table version consisting of the `kept` parts and `rows`, applied by `commit`."""

    table: ParquetTable
    rows: DataFrame
    kept: list[str]
    part: str
    progress: dict

    def write(self) -> None:
        """Stage the rows in a new part that is not yet visible to readers."""
        self.rows.select(*self.table.schema.names).write.parquet(
            self.table.path_of(self.part)
        )

    def written_parts(self) -> list[str]:
        return [self.part]


def commit(*changes: Change) -> None:
    """Write all parts concurrently, then publish them sequentially in the given order."""
    if changes:
        run_concurrently(changes[0].table.spark, [change.write for change in changes])
    for change in changes:
        change.table.publish(change.kept + change.written_parts(), change.progress)
