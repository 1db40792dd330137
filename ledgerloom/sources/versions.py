"""Atomic, versioned writes on plain files.

Every write goes to a new numbered directory and becomes visible only once it has a commit marker::

    financial_statements/
        000001-full/        full snapshot
        000002-added/       appended rows with new keys
        000003-added/       no marker: an interrupted write, which readers ignore
        000004-changed/     upserted rows that replace those with the same key
        000005-compacted/   full snapshot rewritten with no data changes

Files are never overwritten, so a failed write leaves the table unchanged, and a DataFrame that was
read earlier keeps seeing the same snapshot. A location supports one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerloom.sources.folders import Folder

FULL = "full"
ADDED = "added"
CHANGED = "changed"
COMPACTED = "compacted"
SNAPSHOT_KINDS = (FULL, COMPACTED)

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_GLOB = f"[0-9]*-{{{FULL},{ADDED},{CHANGED},{COMPACTED}}}*"


@dataclass(frozen=True, order=True)
class Version:
    """A single table write. ``label`` is lineage metadata supplied by the writer."""

    number: int
    kind: str
    label: str
    location: str

    @classmethod
    def at(cls, location: str) -> "Version":
        number, kind, *label_parts = location.rpartition("/")[2].split("-")
        return cls(int(number), kind, "-".join(label_parts), location)


def list_all_versions(spark: SparkSession, location: str) -> list[Version]:
    """List all versions under a location, committed or not, oldest first."""
    return sorted(map(Version.at, Folder(spark, location).find(_VERSION_FOLDER_GLOB)))


def list_committed_versions(spark: SparkSession, location: str) -> list[Version]:
    """List the committed versions under a location, oldest first."""
    markers = Folder(spark, location).find(f"{_VERSION_FOLDER_GLOB}/{_COMMIT_MARKER}")
    return sorted(Version.at(marker.rpartition("/")[0]) for marker in markers)


def list_live_versions(spark: SparkSession, location: str) -> list[Version]:
    """List the committed versions from the latest full or compacted snapshot onward."""
    versions = list_committed_versions(spark, location)
    snapshot_number = max(
        (version.number for version in versions if version.kind in SNAPSHOT_KINDS),
        default=0,
    )
    return [version for version in versions if version.number >= snapshot_number]


def list_superseded_locations(spark: SparkSession, location: str) -> list[str]:
    """List the directories that new readers will not use, for a retention policy to delete."""
    live_versions = list_live_versions(spark, location)
    if not live_versions:
        return []
    all_versions = list_all_versions(spark, location)
    return [
        version.location
        for version in all_versions
        if version < live_versions[-1] and version not in live_versions
    ]


@contextmanager
def new_version(
    spark: SparkSession, location: str, kind: str, label: str = ""
) -> Iterator[str]:
    """Yield the directory for the next version, and commit it if the block succeeds."""
    used_numbers = [version.number for version in list_all_versions(spark, location)]
    dir_name = "-".join(
        filter(None, [f"{max(used_numbers, default=0) + 1:06d}", kind, label])
    )
    yield f"{location}/{dir_name}"
    Folder(spark, f"{location}/{dir_name}").mark(_COMMIT_MARKER)
