"""Atomic table commits using versioned snapshots.

Spark's ``overwrite`` deletes a folder before writing its replacement, so a failure loses both.
Here, data is always written to new folders, and a small versioned JSON file then lists the folders
that make up the table. Readers see either the old version or the new one, never a mixture. Each
table supports a single writer at a time.
"""

import json
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from fleetmotion.filesystem import SharedPath

# Number of previous versions kept readable for in-flight queries.
RETAINED_VERSIONS = 32


@dataclass(frozen=True)
class Snapshot:
    """A table version: its data folders and commit metadata (``notes``)."""

    version: int = 0
    folders: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    def has_load(self, load_no: int) -> bool:
        """Return whether a load is already committed. Load numbers must be consecutive from 0."""
        last_load_no = self.notes.get("load_no", -1)
        if load_no > last_load_no + 1:
            raise ValueError(
                f"load {load_no} cannot be applied before load {last_load_no + 1}"
            )
        return load_no <= last_load_no


class SnapshotLog:
    """The commit log of the table at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, retained: int = RETAINED_VERSIONS
    ):
        self._spark = spark
        self._path = SharedPath(spark, path).qualified
        self._versions = self._shared("_versions")
        self._retained = retained
        self._own_folders: set[str] = set()
        self._own_commits: deque[Snapshot] = deque()

    def locate(self, folder: str) -> str:
        """Return the full path of a folder referenced by a snapshot."""
        return f"{self._path}/{folder}"

    def new_folder(self) -> str:
        """Allocate a unique folder name for the next version's data."""
        folder = f"data-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been committed."""
        latest_path = self._versions.last_match("*.json")
        if latest_path is None:
            return Snapshot()
        if self._own_commits and latest_path.endswith(
            self._version_file(self._own_commits[-1])
        ):
            return self._own_commits[-1]
        return Snapshot(**json.loads(SharedPath(self._spark, latest_path).read_text()))

    def commit(
        self, base: Snapshot, folders: Sequence[str], metadata: dict[str, Any]
    ) -> None:
        """Commit ``folders`` as the version after ``base``. Fail if that version already exists."""
        snapshot = Snapshot(base.version + 1, list(folders), metadata)
        temp_file = self._shared(f"_versions/{uuid.uuid4().hex}.draft")
        temp_file.write_text(json.dumps(vars(snapshot)))
        temp_file.move_to(self.locate(self._version_file(snapshot)))
        self._own_commits.append(snapshot)
        if len(self._own_commits) > self._retained + 1:
            self._expire(self._own_commits.popleft())

    def obsolete_folders(self) -> list[str]:
        """Return the full paths of folders referenced only by versions past retention.

        A run cleans up only the data it wrote, so the table owner must delete these folders.
        Folders not yet referenced by any version are excluded, as a write may be in progress.
        """
        names = sorted(
            name for name in self._versions.child_names() if name.endswith(".json")
        )
        versions = [
            json.loads(self._shared(f"_versions/{name}").read_text()) for name in names
        ]
        min_version = self.current().version - self._retained
        referenced = {folder for version in versions for folder in version["folders"]}
        in_use = {
            f for v in versions if v["version"] >= min_version for f in v["folders"]
        }
        return [
            self.locate(name)
            for name in sorted(referenced - in_use)
            if self._shared(name).exists()
        ]

    def _expire(self, snapshot: Snapshot) -> None:
        """Delete ``snapshot`` and the data only it uses, keeping data written by other runs."""
        in_use = set(self._own_commits[0].folders)
        roots_in_use = {folder.split("/")[0] for folder in in_use}
        for folder in set(snapshot.folders) - in_use:
            root = folder.split("/")[0]
            if root in self._own_folders:
                self._shared(folder if root in roots_in_use else root).remove()
        self._shared(self._version_file(snapshot)).remove()

    def _shared(self, name: str) -> SharedPath:
        return SharedPath(self._spark, self.locate(name))

    @staticmethod
    def _version_file(snapshot: Snapshot) -> str:
        return f"_versions/{snapshot.version:012d}.json"


def find_obsolete_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield ``SnapshotLog.obsolete_folders`` for every table under a job's ``folder``."""
    for name in SharedPath(spark, folder).child_names():
        if name == "_versions":
            yield from SnapshotLog(spark, folder).obsolete_folders()
        elif not name.startswith(("data-", "checkpoint", "mirror")):
            if SharedPath(spark, f"{folder}/{name}").is_folder():
                yield from find_obsolete_folders(spark, f"{folder}/{name}")
