"""Versioned storage: each write adds a version, so a failure never corrupts the previous one."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from orderlens.sources.files import HadoopFileSystem, join

_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d+)-(?P<label>.+?)(?P<done>\.done)?")


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedFolder:
    """Manages version subfolders such as ``v000002-full``, each committed by a ``.done`` marker.

    Readers never see a partially written version. Nothing is deleted, as only the storage owner
    knows when an old version is no longer in use. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self.files = HadoopFileSystem(spark, self.location)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(
            self._version(int(entry["number"]), entry["label"])
            for entry in self._entries()
            if entry["done"]
        )

    def latest(self) -> Version | None:
        return max(self.versions(), default=None)

    @contextmanager
    def add(self, label: str = "full") -> Iterator[Version]:
        """Yield a new version with an unused path, and commit it if the block succeeds."""
        last_number = max(
            (int(entry["number"]) for entry in self._entries()), default=0
        )
        version = self._version(last_number + 1, label)
        yield version
        self.files.create(f"{version.path}.done")

    def superseded(self, oldest_retained: Version | None = None) -> list[str]:
        """List data paths older than ``oldest_retained``, which defaults to the latest version.

        Uncommitted data is included. The paths can be deleted once no running job reads them, but
        the ``.done`` markers must be kept.
        """
        cutoff = oldest_retained or self.latest()
        return [
            join(self.location, entry[0])
            for entry in self._entries()
            if cutoff and not entry["done"] and int(entry["number"]) < cutoff.number
        ]

    def mark(self, label: str) -> None:
        """Commit a version that has a label and no data."""
        with self.add(label):
            pass

    def _entries(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_VERSION_NAME_PATTERN.fullmatch, self.files.names(self.location)),
            )
        )

    def _version(self, number: int, label: str) -> Version:
        return Version(number, label, join(self.location, f"v{number:06d}-{label}"))
