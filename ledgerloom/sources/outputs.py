"""Versioned outputs that are replaced atomically on each run.

Spark's overwrite mode deletes the old output before writing the new one, so a failure in between
leaves nothing to read. Instead, each run writes a new version folder and then a commit marker::

    <path>/v000001/part-...        superseded by v000002
    <path>/v000002/part-...        current: the highest version with a _COMPLETE marker
    <path>/v000003/_temporary      an interrupted run, ignored by readers

Nothing is ever deleted; `Output.obsolete_folders` lists the folders a retention job can remove.
Concurrent writers to the same output are not supported.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerloom.sources import filesystem

VERSION_NAME = re.compile(r"v[0-9]{6,}")

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of an output.

    ``label`` identifies what produced it, such as a batch number. ``parts`` lists its data folders,
    relative to the output path; incremental tables reuse folders from older versions.
    """

    folder: str
    label: str | None
    parts: list[str]


class Output:
    """A folder of numbered versions in which readers see the latest committed version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in self._version_names():
            marker = f"{self.path}/{name}/{_COMMIT_MARKER}"
            if filesystem.exists(self.spark, marker):
                metadata = json.loads(filesystem.read_text(self.spark, marker))
                return Version(
                    f"{self.path}/{name}", metadata["label"], metadata["parts"]
                )
        return None

    def folder(self) -> str:
        """Return the folder of the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return version.folder

    def is_at(self, label: str | None) -> bool:
        """Return whether the current version has the given label. None never matches."""
        version = self.current() if label is not None else None
        return version is not None and version.label == label

    def publish(
        self, write: Callable[[str], list[str] | None], label: str | None = None
    ) -> None:
        """Call ``write`` with a new folder path, then commit it as the current version.

        The write is skipped if the current version already has the label, making retries
        idempotent. ``write`` may return the version's parts; by default the new folder is the only
        part.
        """
        if not self.is_at(label):
            self.add_version(write, label)

    def add_version(
        self, write: Callable[[str], list[str] | None], label: str | None
    ) -> None:
        """Write and commit a new version like `publish`, without checking the current label."""
        latest = max((int(name[1:]) for name in self._version_names()), default=0)
        name = f"v{latest + 1:06d}"
        parts = write(f"{self.path}/{name}")
        metadata = json.dumps(
            {"label": label, "parts": [name] if parts is None else parts}
        )
        filesystem.create_text(
            self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}", metadata
        )

    def obsolete_folders(self) -> list[str]:
        """Return the older version folders that the current version does not reference."""
        version = self.current()
        if version is None:
            return []
        in_use = {f"{self.path}/{part.split('/')[0]}" for part in version.parts}
        folders = [f"{self.path}/{name}" for name in self._version_names()]
        older_folders = folders[folders.index(version.folder) + 1 :]
        return sorted(folder for folder in older_folders if folder not in in_use)

    def _version_names(self) -> list[str]:
        """Return all version folder names, committed or not, newest first."""
        names = filter(
            VERSION_NAME.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        return sorted(names, key=lambda name: int(name[1:]), reverse=True)
