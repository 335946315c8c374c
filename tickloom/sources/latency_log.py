"""NDJSON latency logs, one per broker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tickloom.folders import Location, ManagedFolder
from tickloom.operators.latency_records import filter_valid_records, parse_lines
from tickloom.sources.segment_log import SegmentLog
from tickloom.sources.versions import MicroBatch, Versions


class LatencyLog:
    """Text files under `<root>/<generation>/broker=<name>/`.

    The version log's `edition` field points to the current generation. Clearing or replacing the
    logs starts a new generation and leaves the old files in place.
    """

    def __init__(self, root: Location) -> None:
        self.root = root
        self._versions = Versions(root)

    def folder(self) -> Location:
        """Return the current generation's folder, for tools that read the files directly."""
        return self.root / self._versions.latest().get("edition", "none")

    def lines(self) -> DataFrame:
        """Return the `broker` and `line_text` of every line."""
        # Empty partition values are read back as null. A broker is never null, so restore "".
        return (
            _open_segment_log(self.folder())
            .read()
            .withColumn("broker", coalesce("broker", lit("")))
        )

    def records(self) -> DataFrame:
        """Parse the log lines and return the valid latency records."""
        return filter_valid_records(parse_lines(self.lines()))

    def replace(self, lines: DataFrame) -> None:
        """Replace the entire contents of the logs with `lines`."""
        base_version = self._versions.latest()
        generation_dir = ManagedFolder(self.root, "log")
        _open_segment_log(generation_dir).append(lines, "all")
        self._versions.advance(base_version, edition=generation_dir.name)

    def open_for(self, stream_id: str) -> None:
        """Switch to a stream's generation, which is empty for a new stream and kept on resume."""
        base_version = self._versions.latest()
        if base_version.get("edition") != f"log-{stream_id}":
            self._versions.advance(base_version, edition=f"log-{stream_id}")

    def append(self, lines: DataFrame, batch: MicroBatch) -> None:
        """Append a micro-batch's lines idempotently. Call `open_for` with its stream first."""
        _open_segment_log(self.root / f"log-{batch.stream}").append(lines, batch.name)


def _open_segment_log(generation_dir: Location) -> SegmentLog:
    return SegmentLog(
        generation_dir, "broker string, line_text string", "broker", file_format="text"
    )
