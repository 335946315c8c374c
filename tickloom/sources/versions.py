"""A log of numbered commit markers that record which directories make up an output.

Outputs are never modified in place. A writer populates a new directory and then commits a marker,
so readers see either the old version or the new one, and a failed job leaves the old one current.
"""

import json
from typing import NamedTuple

from tickloom.folders import Location


class MicroBatch(NamedTuple):
    """Identifies a micro-batch within a stream. Sinks record it to skip replayed batches."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream}-{self.number:010d}"


class Versions:
    """The commit log of one output. Assumes a single writer at a time."""

    def __init__(self, root: Location) -> None:
        self._folder = root / "_versions"
        self._latest: dict = {"number": 0}

    def latest(self) -> dict:
        """Return the latest version's metadata; its `number` is 0 if nothing has been committed."""
        # Versions are contiguous, so an exponential search finds the latest without listing files.
        version, stride = self._latest["number"], 1
        while stride:
            if self._marker(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._latest["number"]:
            self._latest = json.loads(self._marker(version).read_text())
        return self._latest

    def advance(self, base: dict, **metadata) -> None:
        """Commit the version after `base`. Fails if another writer has already committed it."""
        marker = {**base, **metadata, "number": base["number"] + 1}
        self._marker(marker["number"]).write_text(json.dumps(marker))
        self._latest = marker

    def _marker(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"
