"""Parquet tables with atomic appends and upserts.

Plain Parquet has no MERGE, so each write goes to a new numbered folder and is committed only once
Spark writes its `_SUCCESS` marker. Readers load the latest snapshot and subsequent changes. Nothing
is overwritten or deleted; `superseded` lists the folders that a retention job may remove.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from claimscope.operators.duplicates import get_latest_rows
from claimscope.operators.joins import fits_broadcast
from claimscope.sources.files import exists, list_matching_names
from claimscope.sources.scratch import local_table

Transform = Callable[[DataFrame], DataFrame]

# Column holding the number of the commit that wrote each row, available to `fold` functions.
COMMIT_NO = "commit_no"

# Commits after the first page go into subfolders of this size to keep directory listings short.
COMMITS_PER_PAGE = 1000


class Batch(NamedTuple):
    """A micro-batch identifier. A stream gets a new ID if its checkpoint is lost."""

    number: int
    stream_id: str = ""


NO_BATCH = Batch(-1)


class Commit(NamedTuple):
    """Metadata for one write, including the table's latest batch as of that write.

    A change with `level` above 0 compacts and supersedes the changes from commit `first` onward.
    """

    number: int
    kind: str
    batch: Batch
    first: int
    level: int
    folder: str

    @classmethod
    def at(cls, folder: str) -> "Commit":
        """Parse commit metadata from a folder name."""
        number, kind, batch, _attempt_id = folder.rpartition("/")[2].split("_")
        kind, *compaction_info = kind.split("-")
        batch_number, _, stream_id = batch.partition("@")
        first, level = map(int, compaction_info or (number, 0))
        return cls(
            int(number), kind, Batch(int(batch_number), stream_id), first, level, folder
        )


def _page_path(path: str, number: int) -> str:
    page_start = number - number % COMMITS_PER_PAGE
    return f"{path}/from-{page_start:012d}" if page_start else path


def _list_page_starts(spark: SparkSession, path: str) -> list[int]:
    names = list_matching_names(spark, f"{path}/from-[0-9]*")
    return [*(int(name.removeprefix("from-")) for name in reversed(names)), 0]


def _list_page_attempts(spark: SparkSession, page: str) -> list[Commit]:
    names = list_matching_names(spark, page + "/[0-9]*_{change,snapshot}*_*_*")
    return [Commit.at(f"{page}/{name}") for name in reversed(names)]


def _iter_attempts(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Yield every write attempt, committed or not, newest first."""
    for page_start in _list_page_starts(spark, path):
        yield from _list_page_attempts(spark, _page_path(path, page_start))


def _iter_active_commits(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Yield the successful commits that have not been superseded, newest first."""
    superseded_from = math.inf
    for page_start in _list_page_starts(spark, path):
        if page_start >= superseded_from:
            continue
        for commit in _list_page_attempts(spark, _page_path(path, page_start)):
            if commit.number < superseded_from and exists(
                spark, f"{commit.folder}/_SUCCESS"
            ):
                yield commit
                superseded_from = 0 if commit.kind == "snapshot" else commit.first


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """List the active commit folders at `path`; empty if the table is new or not a commit log."""
    return [commit.folder for commit in _iter_active_commits(spark, path)]


def latest_commit_wins(*key: str) -> Transform:
    """Return a `fold` function with upsert semantics: keep the latest committed row per key."""
    return lambda df: get_latest_rows(df, key, [COMMIT_NO])


class CommitLog:
    """A single-writer, merge-on-read table.

    `fold` reduces all rows written for a key to its current row; without it, the table is
    append-only. Once `merge_after` changes accumulate at one level, they are compacted into a
    single change at the next level. Reads therefore open few folders, and updates never rewrite
    the snapshot; only `merge` and `compact` do.

    `key` is a column with the same value in all rows that `fold` combines. If set, reads apply
    `fold` only to changed keys. If the table is `clustered`, each folder is also sorted by that
    column, which enables data skipping for filters on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Transform | None = None,
        *,
        key: str | None = None,
        clustered: bool = False,
        merge_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold = fold
        self.key = key
        self.clustered = clustered
        self.merge_after = merge_after

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return next(_iter_active_commits(self.spark, self.path), None) is None

    def last_batch(self) -> Batch:
        """Return the last appended batch, or `NO_BATCH` if there is none."""
        return next(
            (commit.batch for commit in _iter_active_commits(self.spark, self.path)),
            NO_BATCH,
        )

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current rows. `key_filter` runs before `fold`, so only matching keys shuffle."""
        active_commits = list(_iter_active_commits(self.spark, self.path))
        df = (
            key_filter(self._scan(active_commits))
            if key_filter and active_commits
            else self._scan(active_commits)
        )
        if not self.fold or len(active_commits) < 2:
            return df.drop(COMMIT_NO)
        changes_df = self._scan(active_commits[:-1])
        base_df = self._scan(active_commits[-1:])
        if key_filter or not self.key or not fits_broadcast(changes_df):
            return self.fold(df).drop(COMMIT_NO)
        changed_keys = broadcast(changes_df.select(self.key))
        merged_df = self.fold(
            base_df.join(changed_keys, self.key, "left_semi").unionByName(changes_df)
        )
        unchanged_df = base_df.join(changed_keys, self.key, "left_anti")
        return merged_df.drop(COMMIT_NO).unionByName(unchanged_df.drop(COMMIT_NO))

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Commit `df` (at most one row per key). Replaying the last `batch` is idempotent."""
        last_batch = self.last_batch()
        if batch and (
            batch.number < last_batch.number
            or last_batch.stream_id not in ("", batch.stream_id)
        ):
            raise ValueError(
                f"{self.path} holds batches up to {last_batch}, which {batch} does not follow; "
                "the stream has lost its checkpoint"
            )
        if batch and batch.number == last_batch.number:
            # A replayed batch must still execute, or the streaming state would not be committed.
            df.write.format("noop").mode("append").save()
        else:
            self._commit(df, "change", batch or last_batch)
        self._merge_changes()

    def merge(self, df: DataFrame) -> None:
        """Merge `df` into a new snapshot. Intended for bulk loads; allows multiple rows per key."""
        existing_df = self.read().withColumn(COMMIT_NO, lit(0))
        combined_df = existing_df.unionByName(df.withColumn(COMMIT_NO, lit(1)))
        self.replace(self.fold(combined_df) if self.fold else combined_df)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by committing `df` as a new snapshot."""
        self._commit(df, "snapshot", self.last_batch())

    def compact(self) -> None:
        """Rewrite the table as a single snapshot."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the folders of superseded or abandoned writes, which no new reader will open."""
        active_commits = list(_iter_active_commits(self.spark, self.path))
        older_attempts = (
            c
            for c in _iter_attempts(self.spark, self.path)
            if active_commits and c < active_commits[0]
        )
        return [
            commit.folder for commit in older_attempts if commit not in active_commits
        ]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.schema}, {COMMIT_NO} bigint"
        if not commits:
            return local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _merge_changes(self) -> None:
        while True:
            changes = [
                commit
                for commit in _iter_active_commits(self.spark, self.path)
                if commit.kind == "change"
            ]
            candidates = list(
                takewhile(lambda commit: commit.level == changes[0].level, changes)
            )
            if len(candidates) < self.merge_after:
                return
            df = self._scan(candidates)
            kind = f"change-{candidates[-1].first}-{candidates[0].level + 1}"
            self._commit(self.fold(df) if self.fold else df, kind, candidates[0].batch)

    def _commit(self, df: DataFrame, kind: str, batch: Batch) -> None:
        number = (
            next((commit.number for commit in _iter_attempts(self.spark, self.path)), 0)
            + 1
        )
        if self.clustered:
            # An uncompacted change is too small to justify an extra shuffle.
            df = df if kind == "change" else df.repartitionByRange(self.key)
            df = df.sortWithinPartitions(self.key)
        writer = df.withColumn(COMMIT_NO, lit(number).cast("bigint")).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        folder_name = (
            f"{number:012d}_{kind}_{batch.number}@{batch.stream_id}_{uuid4().hex[:8]}"
        )
        writer.parquet(f"{_page_path(self.path, number)}/{folder_name}")
