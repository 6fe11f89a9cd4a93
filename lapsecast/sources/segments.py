"""An append-only segment store that uses compaction to keep reads fast as commits accumulate.

Each commit writes a directory (a *segment*), followed by a numbered manifest listing the active segments.
Readers find the latest manifest by probing version numbers and never list the store. Once the segment limit
is reached, a commit also compacts the most recent small segments. This bounds the segment count while rarely
rewriting old, large segments. Nothing is renamed or deleted.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from lapsecast.sources import filesystem
from lapsecast.sources.outputs import find_current_version

# A segment is compacted with the newer segments if it is at most this many times their combined size.
_SIZE_RATIO = 2


class Snapshot(NamedTuple):
    """Store state at version ``number``: segments with their byte sizes, oldest first, and the last commit's metadata."""

    number: int
    segments: Mapping[str, int]
    notes: Mapping[str, Any]

    @property
    def folders(self) -> list[str]:
        return list(self.segments)


class PendingSegment(NamedTuple):
    """An uncommitted segment: its output ``folder`` and the ``absorbed`` segments the caller must compact into it."""

    folder: str
    absorbed: Sequence[str]


@dataclass(frozen=True)
class SegmentLog:
    """Manifest log for the store at ``path``. Each manifest lists at most ``max_segments`` segments."""

    spark: SparkSession
    path: str
    max_segments: int = 16

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the last successful commit. It remains readable during later commits."""
        latest_version = self._last_number()
        if not latest_version and find_current_version(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds versions but no manifests; give the store a folder of its own"
            )
        for version in range(latest_version, 0, -1):
            try:
                manifest = filesystem.read_json(
                    self.spark, self._manifest_path(version)
                )
            except json.JSONDecodeError:
                # The writer was interrupted, so treat this version as uncommitted.
                continue
            segments = {
                f"{self.path}/{name}": size for name, size in manifest["segments"]
            }
            return Snapshot(latest_version, segments, manifest["notes"])
        return Snapshot(latest_version, {}, {})

    @contextmanager
    def deliver(
        self, base_snapshot: Snapshot, **metadata: Any
    ) -> Iterator[PendingSegment]:
        """Commit a new segment on top of ``base_snapshot`` if the block exits without error.

        If two writers commit against the same snapshot, the second fails.
        """
        retained, to_compact = list(base_snapshot.segments.items()), []
        if len(retained) >= self.max_segments:
            to_compact = [retained.pop()]
            while retained and retained[-1][1] <= _SIZE_RATIO * sum(
                size for _, size in to_compact
            ):
                to_compact.insert(0, retained.pop())
        segment_dir = (
            f"{self.path}/v{base_snapshot.number + 1:08}-{uuid.uuid4().hex[:8]}"
        )
        yield PendingSegment(segment_dir, [segment for segment, _ in to_compact])
        segments = [
            *retained,
            (segment_dir, filesystem.total_bytes(self.spark, segment_dir)),
        ]
        manifest = {
            "segments": [
                (segment.rpartition("/")[2], size) for segment, size in segments
            ],
            "notes": metadata,
        }
        filesystem.write_json(
            self.spark, self._manifest_path(base_snapshot.number + 1), manifest
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced segments, newest first. They can be deleted once readers of older snapshots finish."""
        snapshot = self.snapshot()
        names = filesystem.list_names(self.spark, self.path, "v*")
        candidates = [name for name in names if name < f"v{snapshot.number + 1:08}"]
        return [
            segment_dir
            for name in reversed(candidates)
            if (segment_dir := f"{self.path}/{name}") not in snapshot.segments
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08}.json"

    def _last_number(self) -> int:
        """Find the latest manifest version by exponential search, which relies on versions having no gaps."""
        version, step = 0, 1
        while filesystem.exists(self.spark, self._manifest_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * filesystem.exists(
                self.spark, self._manifest_path(version + step)
            )
        return version
