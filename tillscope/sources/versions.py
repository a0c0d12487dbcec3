"""Atomic, versioned overwrites of tables and models.

Each version is written to a new folder and then committed to the journal. Readers see the previous version until
the commit, and its files remain available to reads already in progress.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillscope.sources import filesystem, journal

_ANY_VERSION = "[0-9]*T*-*"

SaveFn = Callable[[str], object]
Publisher = Callable[[SparkSession, str, SaveFn], str]


def publish(spark: SparkSession, path: str, save: SaveFn) -> str:
    """Write a new version under ``path`` using ``save``, commit it, and return its path."""
    with together() as publisher:
        return publisher(spark, path, save)


@contextmanager
def together() -> Iterator[Publisher]:
    """Yield a replacement for `publish` that defers all commits until the block exits without an error.

    If any write fails, no table is replaced. Commits are sequential, one small journal file per table, so a crash
    while committing leaves every table consistent but only some of them updated.
    """
    pending_commits = []

    def stage_version(spark: SparkSession, path: str, save: SaveFn) -> str:
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        save(f"{path}/{version}")
        pending_commits.append((spark, f"{path}/_journal", version))
        return f"{path}/{version}"

    yield stage_version
    for spark, journal_path, version in pending_commits:
        journal.append_entry(spark, journal_path, version)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest published version."""
    version = journal.read_last_entry(spark, f"{path}/_journal")
    if version is None:
        raise FileNotFoundError(f"No model or table has been published at {path}.")
    return f"{path}/{version}"


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains any version, committed or not."""
    return filesystem.count_glob_matches(spark, f"{path}/{_ANY_VERSION}") > 0


def superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List old and uncommitted versions. A retention job may delete them while nothing reads or writes them."""
    current_suffix = get_current_version_path(spark, path).removeprefix(path)
    folders = filesystem.glob_paths(spark, f"{path}/{_ANY_VERSION}")
    return [folder for folder in folders if not folder.endswith(current_suffix)]
