"""Versioned tables with atomic commits, stored as plain Parquet folders.

Each write goes to a new subfolder, ``commit=<version>-<kind>-<attempt>``, and becomes visible only once
Spark has written its ``_SUCCESS`` marker, so an interrupted job leaves the previous snapshot readable.
Appending an existing version is a no-op, which makes batch retries idempotent. Nothing is overwritten
or deleted: ``superseded()`` lists the folders that a retention job may drop. Each table supports only
one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pricewright.distributed.joins import (
    bloom_anti_join,
    lookup_join,
    prefilter_scan,
    bloom_semi_join,
)
from pricewright.functions.sql import with_columns
from pricewright.sources import files

# A ``full`` commit is a complete snapshot; a ``delta`` holds changes on top of earlier commits.
FULL, DELTA = "full", "delta"
COMMIT_NAME_PATTERN = re.compile(rf"commit=(\d+)-({FULL}|{DELTA})-(\w+)")

# Merge flags for keyed tables: whether a row supersedes earlier rows with its key, and whether it is a delete marker.
_OVERRIDES = "_overrides"
_TOMBSTONE = "_tombstone"
_VERSION = "CAST(substring_index(`commit`, '-', 1) AS BIGINT)"
_FIRST_COMPACTION = 16


class Commit(NamedTuple):
    version: int
    attempt: str
    kind: str
    path: str


class Table:
    """A versioned table that supports full overwrites and appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._schema: StructType | str | None = schema

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if the table does not exist."""
        return next((commit.version for commit in self._newest_first()), None)

    def next_version(self) -> int:
        """Return the next version to write, starting at 0."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def holds(self, version: int) -> bool:
        """Return whether the table is already at or past ``version``."""
        return version < self.next_version()

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the new snapshot."""
        self._write(df, self.next_version(), FULL)
        return self.read()

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df``, unless this version is already committed."""
        if not self.holds(version):
            self._write(df, version, DELTA)

    def write_version(self, df: DataFrame, version: int, kind: str) -> None:
        """Write the latest version or a later one, superseding any earlier attempt at that version."""
        self._write(df, version, kind)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live_commits()).drop("commit")

    def added(self, version: int) -> DataFrame:
        """Return the rows added by the delta commit for ``version``."""
        deltas = (
            commit
            for commit in self._newest_first()
            if commit.version == version and commit.kind == DELTA
        )
        return self._scan(list(islice(deltas, 1))).drop("commit")

    def folders(self) -> list[str]:
        """List the commit folders in the current snapshot."""
        return [commit.path for commit in self._live_commits()]

    def superseded(self) -> list[str]:
        """List the folders of older versions and abandoned attempts that new readers no longer need."""
        min_live_version = min(
            (commit.version for commit in self._live_commits()), default=0
        )
        return [
            attempt.path
            for attempt in self._attempts()
            if attempt.version < min_live_version
        ]

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        attempt = sum(commit.version == version for commit in self._attempts())
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/commit={version:012d}-{kind}-{attempt:04d}{uuid.uuid4().hex[:8]}"
        )
        self._schema = df.schema

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(self.partition_by)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"Nothing is stored in {self.path}")
        paths = [commit.path for commit in commits]
        return self.spark.read.load(
            paths, format="parquet", schema=self._schema, basePath=self.path
        )

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(COMMIT_NAME_PATTERN.fullmatch, files.children(self.spark, self.path)),
        )
        return sorted(
            Commit(int(match[1]), match[3], match[2], f"{self.path}/{match[0]}")
            for match in matches
        )

    def _newest_first(self) -> Iterator[Commit]:
        """Iterate over successful commits, newest first, checking ``_SUCCESS`` markers lazily."""
        return (
            attempt
            for attempt in self._attempts()[::-1]
            if files.exists(self.spark, f"{attempt.path}/_SUCCESS")
        )

    def _live_commits(self) -> list[Commit]:
        commits_by_version: dict[int, Commit] = {}
        for commit in self._newest_first():
            if commits_by_version.setdefault(commit.version, commit).kind == FULL:
                break
        return sorted(commits_by_version.values())


class KeyedTable(Table):
    """A merge-on-read table that supports upserts and deletes, with null-safe key matching.

    A merge writes only the changed keys, and reads resolve each key to its latest commit. Commits are
    compacted every ``compact_after`` merges. By default this happens whenever the commit count doubles,
    which keeps total rewrite cost proportional to table size. Files are sorted by key and use Parquet
    Bloom filters and small pages, so point lookups read only a few pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def replace(self, df: DataFrame) -> DataFrame:
        return super().replace(_add_merge_flags(df))

    def append(self, df: DataFrame, version: int) -> None:
        self.merge(df, version, new_where="true")

    def merge(
        self,
        df: DataFrame,
        version: int,
        delete_where: str = "false",
        new_where: str = "false",
    ) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys, unless this version is already committed.

        Rows matching ``delete_where`` become tombstones, which delete the stored rows for their key.
        ``new_where`` optionally marks insert-only rows, so later reads can skip checking for rows that
        they replace.
        """
        if self.holds(version):
            return
        live_commits = self._live_commits()
        if len(live_commits) > (
            self.compact_after
            or max(_FIRST_COMPACTION, len(self._attempts()) - len(live_commits))
        ):
            self._write(_add_merge_flags(self.read()), live_commits[-1].version, FULL)
        self._write(_add_merge_flags(df, delete_where, new_where), version, DELTA)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, shuffling only rows that a later commit may have superseded.

        ``near`` is a single-column DataFrame of values to prefilter on. The result contains all matching
        rows and may include false positives.
        """
        live_commits = self._live_commits()
        stored = self._scan(live_commits)
        df = stored if near is None else prefilter_scan(stored, near)
        if len(live_commits) == 1:
            return _drop_tombstones_and_flags(df)

        is_filtered_by_key = near is not None and near.columns[0] in self.keys
        overrides = (df if is_filtered_by_key else stored).where(
            f"{_OVERRIDES} AND {_VERSION} > {live_commits[0].version}"
        )
        latest_versions = overrides.groupBy(*self.keys).agg(
            expr(f"max({_VERSION}) AS _amended_in")
        )
        candidates = bloom_semi_join(df, overrides, self.keys) if near is None else df
        current = lookup_join(
            candidates,
            latest_versions,
            self.keys,
            "left_anti",
            f"_amended_in > {_VERSION}",
        )
        return _drop_tombstones_and_flags(
            current.union(bloom_anti_join(df, overrides, self.keys))
            if near is None
            else current
        )

    def written(self, near: DataFrame) -> DataFrame:
        """Return prefiltered rows like ``read``, but without a shuffle. May include superseded or deleted rows."""
        return _drop_tombstones_and_flags(
            prefilter_scan(self._scan(self._live_commits()), near)
        )

    def upserts(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the merge at ``version``."""
        return _drop_tombstones_and_flags(self.added(version))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            f"parquet.bloom.filter.enabled#{self.keys[0]}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.block.size": 16 << 20,
            "parquet.page.row.count.limit": 2000,
        }
        return df.sortWithinPartitions(*self.keys).write.options(**options)


def _add_merge_flags(
    df: DataFrame, delete_where: str = "false", new_where: str = "true"
) -> DataFrame:
    return with_columns(
        df,
        **{
            _OVERRIDES: f"({new_where}) IS NOT TRUE",
            _TOMBSTONE: f"({delete_where}) IS TRUE",
        },
    )


def _drop_tombstones_and_flags(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {_TOMBSTONE}").drop("commit", _OVERRIDES, _TOMBSTONE)
