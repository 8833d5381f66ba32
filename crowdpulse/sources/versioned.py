"""Versioned Parquet tables with atomic, idempotent writes.

Overwriting a directory is not atomic, and retrying an append duplicates rows. Each write therefore
goes to a new `commit=<name>` directory, which becomes visible once the marker `_commits/<name>`
exists. Writes are versioned by micro-batch or load number, and a repeated version is a no-op.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from crowdpulse.primitives.ranking import get_top_k_per_group
from crowdpulse.sources.files import Folder

# Set by Spark during a micro-batch. The ID is stable across restarts from the same checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class _Commit(NamedTuple):
    """A commit covering versions `first` to `version`, with its streaming query ID, if any."""

    version: int
    first: int
    stream: str
    name: str

    @classmethod
    def new(cls, version: int, first_version: int, query_id: str) -> _Commit:
        scope = {version: "part", 0: "whole"}.get(first_version, first_version)
        return cls.named(f"{version:012d}-{scope}-{uuid.uuid4().hex[:12]}{query_id}")

    @classmethod
    def named(cls, name: str) -> _Commit:
        version, scope, suffix = name.split("-", 2)
        first_version = {"part": version, "whole": 0}.get(scope, scope)
        return cls(int(version), int(first_version), suffix[12:], name)


class VersionedTable:
    """A single-writer versioned table. If `key` is set, writes are upserts on that key.

    Tiered compaction merges every `compact_every` commits with a similar version span, so the
    number of directories read grows logarithmically with the version count. Commits superseded for
    `keep_versions` versions are deleted, but only if this instance wrote them; `None` disables
    cleanup. `folder_per` is an optional top-level partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        folder_per: str | None = None,
        compact_every: int = 16,
        keep_versions: int | None = 30,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._folder_per = folder_per
        self._compact_every = compact_every
        self._keep_versions = keep_versions
        self._found: list[_Commit] | None = None
        self._written: list[_Commit] = []

    def versions(self) -> list[int]:
        """Return the stored versions in ascending order."""
        return sorted({commit.version for commit in self._commits()})

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 if there are no commits."""
        return max(self.versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot or, for safe retries, the one preceding version `before`."""
        return self._rows(self._current(before))

    def write(self, df: DataFrame, version: int, retain: Column | None = None) -> None:
        """Upsert `df`, or append it if the table has no key.

        Existing rows that fail the `retain` predicate are expired and dropped during compaction.
        """
        if self._is_new(df, version):
            while self._are_mergeable(
                commits := self._current()[-self._compact_every :]
            ):
                merged_df = (
                    self._rows(commits)
                    if retain is None
                    else self._rows(commits).filter(retain)
                )
                merged_commit = _Commit.new(
                    commits[-1].version, commits[0].first, self._stream()
                )
                self._store(merged_df, merged_commit)
            self._store(df, _Commit.new(version, version, self._stream()))

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with `df`."""
        if self._is_new(df, version):
            self._store(df, _Commit.new(version, 0, self._stream()))

    def compact(self) -> None:
        """Rewrite the latest version as a single full snapshot."""
        if len(commits := self._current()) > 1:
            self._store(
                self.read(), _Commit.new(commits[-1].version, 0, commits[-1].stream)
            )

    def _stream(self) -> str:
        return self._spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY) or ""

    def _is_new(self, df: DataFrame, version: int) -> bool:
        """Return False for a retry. Raise on a stale version or if another query owns the table."""
        if self._found is None:
            self._found = self._commits()
        if {commit.stream for commit in self._commits()} - {"", self._stream()}:
            raise ValueError(
                f"{self._folder.path} belongs to another stream. "
                "Resume that one from its checkpoint, or choose a new output."
            )
        if version < (latest_version := self.next_version() - 1):
            raise ValueError(
                f"{self._folder.path} is at version {latest_version} and cannot go back to {version}. "
                "Changes must come in order."
            )
        if version == latest_version:
            # A retried micro-batch must still be evaluated so that the query can commit its state.
            df.write.format("noop").mode("append").save()
        return version > latest_version

    def _are_mergeable(self, commits: Sequence[_Commit]) -> bool:
        def get_tier(commit: _Commit) -> int:
            version_span = commit.version - commit.first + 1
            return next(
                power for power in count() if version_span < self._compact_every**power
            )

        return len(commits) == self._compact_every and get_tier(commits[0]) <= get_tier(
            commits[-1]
        )

    def _store(self, df: DataFrame, commit: _Commit) -> None:
        columns = [col(field.name).cast(field.dataType) for field in self._schema]
        df = df.select(*columns, lit(commit.version).cast("long").alias("_version"))
        if self._folder_per:
            writer = df.withColumn("commit", lit(commit.name)).write.mode("append")
            writer.partitionBy(self._folder_per, "commit").parquet(self._folder.path)
        else:
            df.write.parquet(self._folder / f"commit={commit.name}")
        self._folder.touch(f"_commits/{commit.name}")
        self._written.append(commit)
        if self._keep_versions:
            self._discard_superseded(
                oldest_kept=commit.version - self._keep_versions + 1
            )

    def _discard_superseded(self, oldest_kept: int) -> None:
        required = self._current(before=oldest_kept + 1)
        partition_glob = "*/" if self._folder_per else ""
        for commit in [
            c for c in self._written if c.version <= oldest_kept and c not in required
        ]:
            self._written.remove(commit)
            self._folder.remove(f"_commits/{commit.name}")
            for data_dir in self._folder.find(f"{partition_glob}commit={commit.name}"):
                self._folder.remove(data_dir)

    def _commits(self) -> list[_Commit]:
        """Return all commits. A writer lists the markers once and caches the result."""
        if self._found is not None:
            return self._found + self._written
        markers = self._folder.find("_commits/[0-9]*")
        return [_Commit.named(marker.partition("/")[2]) for marker in markers]

    def _current(self, before: int | None = None) -> list[_Commit]:
        """Return the minimal set of commits that make up the snapshot, oldest first."""
        selected = []
        for commit in sorted(self._commits(), key=lambda c: (-c.version, c.first)):
            if before is None or commit.version < before:
                selected.append(commit)
                before = commit.first
        return selected[::-1]

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(list(self._schema)).add("_version", "long")
        commit_names = [commit.name for commit in commits]
        if not commit_names:
            df = self._spark.createDataFrame([], schema).limit(0)
        elif self._folder_per:
            reader = self._spark.read.schema(schema.add("commit", "string"))
            df = reader.parquet(self._folder.path).filter(
                col("commit").isin(commit_names)
            )
        else:
            paths = [self._folder / f"commit={name}" for name in commit_names]
            df = self._spark.read.schema(schema).parquet(*paths)
        if self._key and len(commit_names) > 1:
            df = get_top_k_per_group(df, self._key, [desc("_version")], 1)
        return df.select(*self._schema.names)
