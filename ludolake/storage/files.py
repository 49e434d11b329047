"""Basic file operations for tables, on any file system that Spark supports."""

from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def glob(self, pattern: str) -> list["Location"]:
        """List the files and folders under this folder that match ``pattern``."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def any_data_file(self) -> "Location | None":
        """Recursively find any data file that Spark would read, or return None if there is none."""
        if not self.exists():
            return None
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            data_file = (
                (self / name).any_data_file() if entry.isDirectory() else self / name
            )
            if data_file:
                return data_file
        return None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(data)
        finally:
            stream.close()
