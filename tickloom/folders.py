"""Directory and marker file utilities for any file system accessible to the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Output committed by a rename or a marker file does not need Spark's _SUCCESS file.
STAGING_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Location:
    """A path on a Hadoop file system, used for metadata and marker files but never table data."""

    def __init__(
        self, spark: SparkSession, path: str, like: Location | None = None
    ) -> None:
        """Wrap `path`. Pass a location on the same file system as `like` to skip the lookup."""
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._parse = (
            like._parse if like else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._handle = self._parse(self.path)
        self._system = (
            like._system
            if like
            else self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", like=self)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including scheme and host."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def make(self) -> None:
        self._system.mkdirs(self._handle)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the directory entries that start with `prefix`."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in entries if name.startswith(prefix))

    def parquet_rows(self) -> int:
        """Read the row count from this Parquet file's footer."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_class.open(self._system.getConf(), self._handle)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def move_to(self, target: Location) -> None:
        """Move this path with a single rename, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file by renaming a temporary file, so readers never see a partial write."""
        temp_path = f"{self.path.removesuffix(self.name)}_draft-{uuid4().hex}"
        temp_file = Location(self.spark, temp_path, like=self)
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolder(Location):
    """A folder with a generated unique name. These are the only paths the library ever deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}", like=parent
        )

    def discard(self) -> None:
        self._system.delete(self._handle, True)
