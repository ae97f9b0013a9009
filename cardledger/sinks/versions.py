"""Atomic, versioned output on plain files.

Every write goes to a new numbered subdirectory, which is published by an empty marker file once complete::

    client_dim/version=000001/_PUBLISHED.full
    client_dim/version=000002/                    aborted run: never read
    client_dim/version=000003/_PUBLISHED.full     current

An aborted run therefore leaves the previous output intact, and a job can read the table it is replacing.
Nothing is overwritten or deleted; `superseded` lists the versions that can be expired. Each directory must
have only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile
from threading import Lock

from pyspark.sql import SparkSession

from cardledger.outcome import logger
from cardledger.sinks.folders import Folder

VERSION_COLUMN = "version"
FULL_TAG = "full"
APPEND_TAG = "added"

_MARKER = "_PUBLISHED"
_MARKER_PATH_PATTERN = re.compile(rf"/{VERSION_COLUMN}=(\d+)/{_MARKER}\.([^/]+)$")
_COMPACTION_TAG_PREFIX = "from-"


@dataclass(frozen=True, order=True)
class Version:
    """A published version directory.

    `FULL_TAG` supersedes all earlier versions, a compaction tag supersedes a range of them, and any other
    tag marks an append.
    """

    number: int
    tag: str
    path: str

    @property
    def first_number(self) -> int:
        """The earliest version number that this version covers."""
        if self.tag.startswith(_COMPACTION_TAG_PREFIX):
            return int(self.tag.removeprefix(_COMPACTION_TAG_PREFIX))
        return 0 if self.tag == FULL_TAG else self.number


def make_compaction_tag(first_version: Version) -> str:
    """Return the tag for a compaction that supersedes `first_version` and all later versions."""
    return f"{_COMPACTION_TAG_PREFIX}{first_version.first_number}"


class VersionedFolder:
    """A directory whose contents change only when a new version is published.

    The directory is listed once. After that only the next version numbers are probed, so the cost of a
    micro-batch does not grow with the number of old versions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._live: list[Version] = []
        self._last_started = 0
        self._lock = Lock()

    @contextmanager
    def publish(self, tag: str = FULL_TAG) -> Iterator[str]:
        """Yield a new version path to write to, and publish it if the block exits without an error."""
        previous_versions = self.live()
        version_dir = self._subfolder(self._last_started + 1)
        yield version_dir.path
        version_dir.mark(f"{_MARKER}.{tag}")
        for superseded_version in sorted(set(previous_versions) - set(self.live())):
            logger.info("%s is superseded and may be expired", superseded_version.path)

    def live(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        with self._lock:
            for new_version in self._newly_published():
                self._live = [
                    *(
                        version
                        for version in self._live
                        if version.number < new_version.first_number
                    ),
                    new_version,
                ]
            return list(self._live)

    def current(self) -> str:
        """Return the path of the latest published version."""
        live_versions = self.live()
        if not live_versions:
            raise FileNotFoundError(
                f"nothing has been published in {self._folder.path}"
            )
        return live_versions[-1].path

    def superseded(self) -> list[str]:
        """Return the remaining superseded and aborted version paths. They may contain data that a rerun omitted."""
        live_numbers = {version.number for version in self.live()}
        stale_numbers = (
            number
            for number in self._started()
            if number not in live_numbers and number < max(live_numbers, default=0)
        )
        return [self._subfolder(number).path for number in stale_numbers]

    def _newly_published(self) -> list[Version]:
        if self._live and self._markers(self._name(self._live[-1].number)):
            new_numbers = list(
                takewhile(
                    lambda number: self._subfolder(number).exists(),
                    count(self._live[-1].number + 1),
                )
            )
            self._last_started = max(new_numbers, default=self._live[-1].number)
            return [
                version
                for number in new_numbers
                for version in self._markers(self._name(number))
            ]
        self._live, self._last_started = [], max(self._started(), default=0)
        return self._markers(f"{VERSION_COLUMN}=*") if self._last_started else []

    def _started(self) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in self._folder.find(f"{VERSION_COLUMN}=*")
        )

    def _markers(self, version_glob: str) -> list[Version]:
        matches = map(
            _MARKER_PATH_PATTERN.search,
            self._folder.find(f"{version_glob}/{_MARKER}.*"),
        )
        return sorted(
            Version(int(match[1]), match[2], self._subfolder(int(match[1])).path)
            for match in matches
        )

    def _subfolder(self, number: int) -> Folder:
        return self._folder / self._name(number)

    @staticmethod
    def _name(number: int) -> str:
        return f"{VERSION_COLUMN}={number:06d}"
