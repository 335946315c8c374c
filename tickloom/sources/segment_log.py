"""An append-only, file-based log with idempotent writes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.folders import STAGING_WRITE_OPTIONS, Location, ManagedFolder
from tickloom.sources.tables import empty_table


class SegmentLog:
    """A log that stores rows in named segments: `<root>/[<divided_by>=<value>/]segment=<name>/`.

    Each segment is written to a staging directory and renamed into place, so readers never see a
    partial segment. Appending under an existing name is a no-op, which makes micro-batch retries
    idempotent. Like streaming checkpoints, this requires atomic directory renames.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType | str,
        divided_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._divided_by = divided_by
        self._format = file_format

    def append(self, df: DataFrame, name: str) -> None:
        """Append `df` as the segment `name`, or complete an interrupted append."""
        if self.holds(name):
            return
        segment = f"segment={name}"
        staging_dir = ManagedFolder(self.root, "_draft")
        writer = (
            df.select(*self.schema.names)
            .write.format(self._format)
            .options(**STAGING_WRITE_OPTIONS)
        )
        if self._divided_by is None:
            writer.save(staging_dir.path)
            staging_dir.move_to(self.root / segment)
            return
        writer.partitionBy(self._divided_by).save(staging_dir.path)
        for partition in staging_dir.names(f"{self._divided_by}="):
            target = self.root / f"{partition}/{segment}"
            if not target.exists():
                (staging_dir / partition).move_to(target)
        staging_dir.discard()

    def holds(self, name: str) -> bool:
        """Return whether the segment is committed.

        Always False for a partitioned log, where `append` checks each partition instead.
        """
        return (self.root / f"segment={name}").exists()

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not self.root.exists() or (
            self._divided_by and not self.root.names(self._divided_by)
        ):
            return empty_table(self.root.spark, self.schema)
        return self._load(self.root.spark.read)

    def stream(self) -> DataFrame:
        """Read all existing and future rows as a stream."""
        self.root.make()
        return self._load(self.root.spark.readStream)

    def _load(self, reader) -> DataFrame:
        storage_schema = StructType(list(self.schema)).add("segment", "string")
        file_reader = (
            reader.format(self._format).schema(storage_schema).option("lineSep", "\n")
        )
        return file_reader.load(self.root.path).select(*self.schema.names)
