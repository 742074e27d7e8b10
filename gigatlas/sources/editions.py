"""Atomic replacement of stored datasets using versioned snapshots, called editions.

Each edition is written to its own numbered folder and then published with an empty marker file.
Readers use the highest published edition, so an interrupted write has no visible effect, running
queries keep their input files, and readers never revert to an older edition. Cleanup of superseded
editions is left to the storage retention policy.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gigatlas.sources import folders

_EDITION_PATTERN = re.compile(r"edition-([0-9]{8})-([\w.-]+)")
_PUBLISHED_MARKER = "_PUBLISHED"


def _list_editions_newest_first(spark: SparkSession, path: str) -> list[re.Match]:
    return [
        *filter(
            None,
            map(_EDITION_PATTERN.fullmatch, reversed(folders.children(spark, path))),
        )
    ]


def is_published(spark: SparkSession, edition_path: str) -> bool:
    return folders.exists(spark, f"{edition_path}/{_PUBLISHED_MARKER}")


def get_current_edition(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest published edition, or None if none has been published."""
    candidates = (
        f"{path}/{match[0]}" for match in _list_editions_newest_first(spark, path)
    )
    return next(
        (candidate for candidate in candidates if is_published(spark, candidate)), None
    )


def get_edition_name(edition_path: str) -> str:
    return _EDITION_PATTERN.fullmatch(edition_path.rpartition("/")[2])[2]


def begin_edition(spark: SparkSession, path: str, name: str | None = None) -> str:
    """Return the path for a new edition, or the existing path if one already has this name."""
    existing = _list_editions_newest_first(spark, path)
    next_number = int(existing[0][1]) + 1 if existing else 1
    new_folder = f"edition-{next_number:08d}-{name or uuid.uuid4().hex[:12]}"
    if not _EDITION_PATTERN.fullmatch(new_folder):
        raise ValueError(
            f"a name may hold only letters, digits, '.', '-' and '_', not {name!r}"
        )
    return f"{path}/{next((match[0] for match in existing if match[2] == name), new_folder)}"


def publish(spark: SparkSession, edition_path: str) -> None:
    """Publish a completed edition, making it current unless a later one is already published."""
    folders.create_marker(spark, f"{edition_path}/{_PUBLISHED_MARKER}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path of a new edition and publish it if the block exits without an exception."""
    edition_path = begin_edition(spark, path)
    yield edition_path
    publish(spark, edition_path)
