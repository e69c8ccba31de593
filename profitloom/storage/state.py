"""Incrementally updated state tables that stay consistent if a batch is interrupted."""

import logging
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from profitloom.storage.files import create_marker, join_path, list_names

log = logging.getLogger(__name__)

Combiner = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """A committed Parquet directory. All of its metadata is encoded in the directory name."""

    sequence: int
    batch: int
    kind: str
    name: str

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        sequence, batch_id, kind, _ = name.split("-")
        return cls(int(sequence), int(batch_id), kind, name)


def _marker_folders(sequence: int) -> tuple[str, str]:
    """Return marker directories, bucketed by 10,000 and 100 so the latest are cheap to find."""
    return f"n{sequence // 10_000:08d}", f"n{sequence // 100:010d}"


def _iter_commits_newest_first(spark: SparkSession, folder: str) -> Iterator[_Commit]:
    """Yield the commits under a marker directory, newest first, listing subdirectories lazily."""
    for name in reversed(list_names(spark, folder)):
        if name.startswith("n"):
            yield from _iter_commits_newest_first(spark, join_path(folder, name))
        else:
            yield _Commit.parse(name)


def _commits_since_snapshot(
    newest_first: Iterable[_Commit], before: int | None = None
) -> list[_Commit]:
    """Return the latest attempt of each batch, back to and including the last full snapshot."""
    active_commits = []
    for commit in newest_first:
        if before is None or commit.batch < before:
            active_commits.append(commit)
            before = commit.batch
            if commit.kind == "full":
                break
    return active_commits


class StateTable:
    """A Parquet table that merges numbered batches of changes with exactly-once semantics.

    ``combine`` merges the rows of a key into one row with the same columns, and must not depend on
    row order. Each batch writes only a delta, which is merged on read with the last full snapshot.
    After ``max_changes`` deltas, the next batch writes a new snapshot. Pass 0 for small tables.

    Data is written to a new directory and becomes visible once its commit marker exists. Committing
    a batch ID again supersedes the earlier attempt, so replays are idempotent. Concurrent writers
    are not supported. Nothing is deleted, as readers may still be active: see `stale_folders`.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Combiner, max_changes: int = 8
    ):
        self._spark = spark
        self._data = join_path(path, "data")
        self._markers = join_path(path, "commits")
        self._combine = combine
        self._max_changes = max_changes

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return next((commit.batch + 1 for commit in self._history()), 0)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch of changes, which must have at most one row per key."""
        prior_commits = self._live(before=batch_id)
        kind = "changes" if 0 < len(prior_commits) <= self._max_changes else "full"
        if kind == "full" and prior_commits:
            changes = self._combine(self._scan(prior_commits).unionByName(changes))
        self._commit(changes, batch_id, kind)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by committing a full snapshot as the next batch."""
        self._commit(df, self.next_batch(), "full")

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> None:
        sequence = next((commit.sequence + 1 for commit in self._history()), 0)
        name = f"{sequence:012d}-{batch_id}-{kind}-{uuid4().hex}"
        df.write.parquet(join_path(self._data, name))
        create_marker(
            self._spark, join_path(self._markers, *_marker_folders(sequence), name)
        )
        log.info("Committed batch %d to %s", batch_id, self._data)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given keys."""
        active_commits = self._live()
        if not active_commits:
            raise FileNotFoundError(f"Nothing has been committed to {self._data}")
        df = self._scan(active_commits)
        if keys is not None:
            df = df.join(keys, keys.columns, "semi")
        return df if len(active_commits) == 1 else self._combine(df)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the unmerged rows of earlier batches (a replay's starting state), or None."""
        prior_commits = self._live(before=batch_id)
        return self._scan(prior_commits) if prior_commits else None

    def stale_folders(self) -> list[str]:
        """Return the directories of superseded commits, for a cleanup job to expire."""
        # List the history only once, or a concurrent commit could be misclassified as stale.
        history = list(self._history())
        stale = {
            commit.name
            for commit in set(history) - set(_commits_since_snapshot(history))
        }
        existing = list_names(self._spark, self._data)
        return [join_path(self._data, name) for name in existing if name in stale]

    def _history(self) -> Iterator[_Commit]:
        return _iter_commits_newest_first(self._spark, self._markers)

    def _live(self, before: int | None = None) -> list[_Commit]:
        return _commits_since_snapshot(self._history(), before)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self._spark.read.parquet(
            *(join_path(self._data, commit.name) for commit in commits)
        )
