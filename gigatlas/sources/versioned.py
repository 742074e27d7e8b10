"""A Parquet table updated through atomic, labelled commits.

Each commit has its own directory and becomes visible only once Spark has marked it complete. An
interrupted job therefore leaves the last complete state readable, and a restarted job can use the
labels to skip commits it has already applied. A run cleans up its own commits once they are
superseded; those of earlier runs are left to the storage retention policy.
"""

import copy
import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gigatlas.operators.lookups import prepare_join_keys
from gigatlas.operators.ranks import top_per_group
from gigatlas.sources import folders
from gigatlas.sources.buckets import BucketLayout
from gigatlas.sources.exports import export_parquet

# A bundle merges all deltas since the snapshot, so readers open a bounded number of directories.
SNAPSHOT = "snapshot"
BUNDLE = "bundle"
DELTA = "delta"
# Deltas are compacted into a new snapshot once they reach this fraction of the current snapshot's
# row count, which limits write amplification to a small multiple of the incoming rows.
COMPACTION_RATIO = 0.25
_COMMIT_FOLDER_PATTERN = re.compile(rf"([0-9]{{8}})_({SNAPSHOT}|{BUNDLE}|{DELTA})_(.+)")

_written_by_this_run: set[str] = set()


class Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:08d}_{self.kind}_{self.label}"


def _list_complete_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the complete commits under ``path``.

    A failed commit is either the last one or shares its number with its replacement, so only those
    are checked for completeness.
    """
    matches = filter(
        None, map(_COMMIT_FOLDER_PATTERN.fullmatch, folders.children(spark, path))
    )
    commits = [Commit(int(match[1]), match[2], match[3]) for match in matches]
    numbers_to_check = {
        a.number for a, b in pairwise([*commits, *commits[-1:]]) if a.number == b.number
    }
    return [
        commit
        for commit in commits
        if commit.number not in numbers_to_check
        or folders.is_complete(spark, f"{path}/{commit.folder}")
    ]


class VersionedTable:
    """A single-writer table made up of the latest snapshot and the deltas committed after it.

    With ``keys``, a delta's rows replace earlier rows with the same key; otherwise they are
    appended. A writer that knows which rows are updates can flag them in a ``replaces`` column, so
    readers only need to merge those. Every ``fold_every`` deltas are compacted into a bundle, or
    into a new snapshot if they are large enough. For frequent lookups, pass the lookup columns as
    ``bucket_by`` to store the table in :mod:`~gigatlas.sources.buckets`.

    A superseded commit leaves an empty directory to record its label. A stream can only retry its
    last batch and doesn't need this record: with ``keep_labels=False`` the directory is deleted too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        fold_every: int = 16,
        keep_labels: bool = True,
        bucket_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._fold_every = fold_every
        self._keep_labels = keep_labels
        self._buckets = (
            BucketLayout(spark, f"{path}_layout", bucket_by) if bucket_by else None
        )
        self._schema: StructType | None = None
        self._commits = _list_complete_commits(spark, path)

    def exists(self) -> bool:
        return bool(self._commits)

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self._commits)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``, unless the label is already committed."""
        if not self.has(label):
            self._free_superseded()
            self._commit(rows, SNAPSHOT, label)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Commit new and updated rows, one per key, unless the label is already committed."""
        if self.has(label):
            return
        if self.exists():
            self._free_superseded()
            self._fold_if_due(f"before-{label}")
        self._commit(rows, DELTA if self.exists() else SNAPSHOT, label)

    def read(self) -> DataFrame:
        """Return the current rows. If there are few updates, unchanged rows are not shuffled."""
        snapshot, *deltas = self._current()
        if not (self._keys and deltas):
            return self.all_versions()
        base_commits = [snapshot]
        changes = self._scan(deltas)
        if "replaces" in changes.columns:
            base_commits = [snapshot, *deltas]
            changes = changes.filter("replaces")
        unchanged = self._matching(base_commits, changes, "left_anti")
        return unchanged.drop("_commit").union(self._latest(changes))

    def lookup(self, lookup_keys: DataFrame, exact: bool = True) -> DataFrame:
        """Return the current rows for the given keys. Bucketed tables shuffle only matching rows.

        With ``exact=False`` the keys aren't shuffled either, but a few extra rows may be returned.
        """
        if self._buckets and not exact:
            matches = self._buckets.candidates(
                self._folders(self._current()), lookup_keys
            )
        else:
            matches = self._matching(self._current(), lookup_keys, "left_semi")
        return self._latest(matches) if self._keys else matches.drop("_commit")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Partition rows by bucket up front, so columns added before the commit aren't shuffled."""
        return self._buckets.arrange(rows) if self._buckets else rows

    def all_versions(self) -> DataFrame:
        """Scan the active commits without deduplicating, so superseded rows may be included."""
        return self._scan(self._current()).drop("_commit")

    def committed(self, label: str) -> DataFrame:
        """Return the rows of the commit with the given label."""
        return self._scan([self._commits[self._position(label)]]).drop("_commit")

    def before(self, label: str) -> "VersionedTable":
        """Return the table as it was just before the given commit, for reading only."""
        previous_version = copy.copy(self)
        previous_version._commits = self._commits[: self._position(label)]
        return previous_version

    def _position(self, label: str) -> int:
        return [commit.label for commit in self._commits].index(label)

    def _current(self) -> list[Commit]:
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self._path}")
        last_index = {commit.kind: i for i, commit in enumerate(self._commits)}
        changes_start = max(last_index[SNAPSHOT] + 1, last_index.get(BUNDLE, 0))
        return [self._commits[last_index[SNAPSHOT]], *self._commits[changes_start:]]

    def _fold_if_due(self, label: str) -> None:
        snapshot, *changes = self._current()
        if sum(commit.kind == DELTA for commit in changes) < self._fold_every:
            return
        if (
            self._scan(changes).count()
            >= COMPACTION_RATIO * self._scan([snapshot]).count()
        ):
            self._commit(self.read(), SNAPSHOT, label)
        else:
            self._commit(self._scan(changes), BUNDLE, label)

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        commit = Commit(
            self._commits[-1].number + 1 if self._commits else 0, kind, label
        )
        versioned_rows = (
            rows if kind == BUNDLE else rows.withColumn("_commit", F.lit(commit.number))
        )
        (commit_dir,) = self._folders([commit])
        if self._buckets:
            self._buckets.write(versioned_rows, commit_dir)
        else:
            self._schema = export_parquet(versioned_rows, commit_dir).schema
        _written_by_this_run.add(commit_dir)
        self._commits.append(commit)

    def _free_superseded(self) -> None:
        """Delete the data of superseded commits written by this run.

        Called before a write, so the state that the write was derived from remains readable.
        """
        for commit in set(self._commits) - set(
            self._current() if self.exists() else ()
        ):
            commit_dir = f"{self._path}/{commit.folder}"
            if commit_dir not in _written_by_this_run:
                continue
            _written_by_this_run.remove(commit_dir)
            if self._keep_labels:
                for name in set(folders.children(self._spark, commit_dir)) - {
                    "_SUCCESS"
                }:
                    folders.delete_path(self._spark, f"{commit_dir}/{name}")
            else:
                folders.delete_path(self._spark, commit_dir)

    def _folders(self, commits: Sequence[Commit]) -> list[str]:
        return [f"{self._path}/{commit.folder}" for commit in commits]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if self._buckets:
            return self._buckets.scan(self._folders(commits))
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        rows = reader.parquet(*self._folders(commits))
        self._schema = self._schema or rows.schema
        return rows

    def _latest(self, versions: DataFrame) -> DataFrame:
        keys = [F.xxhash64(*self._keys), *self._keys]
        return top_per_group(versions, keys, [F.desc("_commit")], 1).drop(
            "_commit", "rank"
        )

    def _matching(
        self, commits: Sequence[Commit], lookup_keys: DataFrame, how: str
    ) -> DataFrame:
        if self._buckets:
            return self._buckets.matching(self._folders(commits), lookup_keys, how)
        join_keys = prepare_join_keys(
            lookup_keys.selectExpr(*(f"{key} AS _{key}" for key in self._keys))
        )
        join_condition = F.expr(" AND ".join(f"{key} <=> _{key}" for key in self._keys))
        return self._scan(commits).join(join_keys, join_condition, how)
