"""Versioned Parquet tables with atomic commits.

Every write goes to a new ``commit=N`` directory and becomes visible only once its empty marker file exists, so
an interrupted job leaves the table unchanged. The marker name includes a label, which serves as an idempotency
key for reruns and replayed batches. Supports a single writer and any number of concurrent readers.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from enum import StrEnum, auto
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.plans.lineage import measured
from reelrank.plans.ordering import sort_for_write
from reelrank.sources.filesystem import create_marker, list_entry_names, remove
from reelrank.sources.tables import create_empty_df

# Each upsert since the last full snapshot adds read overhead, so compact after this many.
UPSERTS_BEFORE_COMPACTION = 16

Metrics = dict[str, Any]
MetricsValidator = Callable[[Metrics], None] | None


class CommitKind(StrEnum):
    """Commit type. Replacements and compactions are full snapshots, but only replacements reset the label history."""

    REPLACEMENT = auto()
    CHANGE = auto()
    COMPACTION = auto()


class Commit(NamedTuple):
    number: int
    kind: CommitKind
    label: str


@dataclass(frozen=True)
class FileLayout:
    """Partition columns and sort order for the files of each commit.

    With ``few_folders``, every task may write to every partition, which avoids a shuffle for unsorted output.
    """

    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()
    few_folders: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition, so that not every task writes a file to every partition directory."""
        if self.order_by:
            return sort_for_write(df, [*self.partition_by, *self.order_by])
        if self.few_folders or not self.partition_by:
            return df
        return df.hint("rebalance", *map(F.col, self.partition_by))


def compute_content_hash(df: DataFrame) -> str:
    """Return a hash of the rows for use as a commit label, independent of row order and partitioning."""
    # Null flags distinguish (null, 'a') from ('a', null), which would otherwise collide.
    row_hash = F.xxhash64(*df.columns, *[F.isnull(name) for name in df.columns])
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}x{int(hash_sum or 0) % 2**64:016x}"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table with an explicit schema. Changes are upserted if ``key`` is set and appended otherwise."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    layout: FileLayout = field(default_factory=FileLayout)
    _own_commits: list[Commit] = field(default_factory=list, init=False, repr=False)

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def commits(self) -> list[Commit]:
        """Return the completed commits from the last replacement onward, oldest first."""
        markers = (
            name.split("-", 2)
            for name in list_entry_names(self.spark, f"{self.path}/_commits")
        )
        commits = sorted(
            Commit(int(number), CommitKind(kind), label)
            for number, kind, label in markers
        )
        return _commits_from_last(CommitKind.REPLACEMENT, commits)

    def has(self, label: str) -> bool:
        """Return whether a load or batch with this label has already been committed."""
        return any(commit.label == label for commit in self.commits())

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Return the current rows, empty before the first commit. Predicate pushdown and column pruning apply.

        ``key_filter`` must reference only key columns. It also narrows the lookup of newer row versions.
        """
        live_commits = self._live_commits()
        df = self.read_commits(live_commits).filter(key_filter)
        if self.key and len(live_commits) > 1:
            upserted = df.filter(F.col("commit") > live_commits[0].number)
            latest_per_key = upserted.groupBy(*self.key).agg(
                F.max("commit").alias("commit")
            )
            keys_match = " AND ".join(
                f"stored.{name} = newest.{name}" for name in self.key
            )
            is_superseded = F.expr(f"{keys_match} AND stored.commit < newest.commit")
            # Rows in the last commit cannot be superseded, so they bypass the anti join.
            is_last_commit = F.col("commit") == live_commits[-1].number
            retained = (
                df.filter(~is_last_commit)
                .alias("stored")
                .join(latest_per_key.alias("newest"), is_superseded, "anti")
            )
            df = retained.union(df.filter(is_last_commit))
        return df.drop("commit")

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the unmerged rows written by the given commits, each with its ``commit`` number."""
        schema = f"{self.schema}, commit INT"
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[self._folder(commit.number) for commit in commits]
        ).select(*self.columns, "commit")

    def replace(
        self,
        df: DataFrame,
        label: str = "load",
        check: MetricsValidator = None,
        **metrics: Column,
    ) -> Metrics:
        """Overwrite the table with ``df`` and return the row ``count`` plus any requested ``metrics``.

        ``check`` receives the metrics before the commit and may raise to leave the table unchanged.
        """
        return self._commit(df, CommitKind.REPLACEMENT, label, check, **metrics)

    def add(self, df: DataFrame, label: str) -> bool:
        """Append ``df``, or upsert it if the table has a key. Return False if ``label`` is already committed.

        Only the given rows are written, so the cost scales with the size of the change, not of the table.
        """
        if self.has(label):
            return False
        self._commit(df, CommitKind.CHANGE, label)
        if self.key:
            self.compact_if_due()
        return True

    def compact_if_due(self) -> None:
        """Compact the live commits once they exceed the threshold. Keyed tables do this automatically."""
        live_commits = self._live_commits()
        if len(live_commits) > UPSERTS_BEFORE_COMPACTION:
            self._commit(self.read(), CommitKind.COMPACTION, live_commits[-1].label)

    def discard_own_versions(self) -> None:
        """Delete superseded versions written by this instance, except the latest, which may still have readers.

        Their labels are deleted too. This is safe for a stream, which replays only its last batch, but not for
        named loads.
        """
        snapshot_numbers = [
            commit.number
            for commit in self._own_commits
            if commit.kind != CommitKind.CHANGE
        ][-2:]
        while (
            len(snapshot_numbers) == 2
            and self._own_commits[0].number < snapshot_numbers[0]
        ):
            expired = self._own_commits.pop(0)
            remove(self.spark, self._marker(expired))
            remove(self.spark, self._folder(expired.number))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for a retention job to delete once they have no readers."""
        live_numbers = [commit.number for commit in self._live_commits()]
        return [
            self._folder(n)
            for n in self._folder_numbers()
            if n not in live_numbers and n < max(live_numbers, default=0)
        ]

    def _live_commits(self) -> list[Commit]:
        return _commits_from_last(CommitKind.COMPACTION, self.commits())

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit={number}"

    def _marker(self, commit: Commit) -> str:
        return f"{self.path}/_commits/{commit.number:08d}-{commit.kind}-{commit.label}"

    def _folder_numbers(self) -> list[int]:
        matches = (
            re.fullmatch("commit=([0-9]+)", name)
            for name in list_entry_names(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _commit(
        self,
        df: DataFrame,
        kind: CommitKind,
        label: str,
        check: MetricsValidator = None,
        **metrics: Column,
    ) -> Metrics:
        if not re.fullmatch("[A-Za-z0-9_.-]+", label):
            raise ValueError(f"{label!r} cannot be part of a file name")
        commit = Commit(max(self._folder_numbers(), default=0) + 1, kind, label)
        observed, observation = measured(
            self.layout.arrange(df.select(*self.columns)), **metrics
        )
        observed.write.partitionBy(*self.layout.partition_by).parquet(
            self._folder(commit.number)
        )
        if check:
            check(observation.get)
        create_marker(self.spark, self._marker(commit))
        self._own_commits.append(commit)
        return observation.get


def _commits_from_last(kind: CommitKind, commits: list[Commit]) -> list[Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.kind == kind),
            default=0,
        ) :
    ]
