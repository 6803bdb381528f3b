"""Commit log that tracks the completed writes at a location.

Jobs write data to new directories, then add a small versioned JSON file that lists them. Readers use the
highest version. A failure at any point therefore leaves the previous result intact, and overwriting a result
never requires deleting data.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from wearwatch.sources import filesystem

DATA_PREFIX = "version-"


class CommitLog:
    """A snapshot of a location's commit log, taken when opened. Assumes one writer per location at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.version = self._last_version()
        self.entry: dict[str, Any] = {}
        if self.version:
            self.entry = json.loads(
                filesystem.read_text(spark, self._file(self.version))
            )

    def new_folder(self) -> str:
        """Return a unique directory name for a write attempt, relative to the location."""
        return f"{DATA_PREFIX}{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def commit(self, folders: Sequence[str], **facts: Any) -> None:
        """Commit the directories and their metadata as the next version. Fails if another writer committed first."""
        entry = {"folders": list(folders), **facts}
        filesystem.create_text_file(
            self.spark, self._file(self.version + 1), json.dumps(entry, indent=1)
        )
        self.version += 1
        self.entry = entry

    def current_folders(self) -> list[str]:
        """Return the paths of the directories referenced by the latest commit."""
        return [f"{self.location}/{name}" for name in self.entry.get("folders", [])]

    def superseded_folders(self) -> list[str]:
        """Return superseded and orphaned directories, for a retention job to delete once their readers finish.

        Directories for the next commit are excluded because a write may still be in progress.
        """
        if not self.version:
            return []
        next_prefix = f"{DATA_PREFIX}{self.version + 1:08d}"
        unreferenced = set(filesystem.list_names(self.spark, self.location)) - set(
            self.entry["folders"]
        )
        return sorted(
            f"{self.location}/{n}"
            for n in unreferenced
            if n.startswith(DATA_PREFIX) and n < next_prefix
        )

    def holds_only_drafts(self) -> bool:
        """Return whether an existing location contains only uncommitted writes."""
        names = filesystem.list_names(self.spark, self.location)
        return not self.version and all(
            name.startswith((DATA_PREFIX, "_", ".")) for name in names
        )

    def _file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:08d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
