"""Small-file I/O and directory listings on any file system the session can access (HDFS, object store, shared disk)."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._path_of(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in every session."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def arrow_location(self) -> str:
        """Return a PyArrow-compatible path or URI, for tasks that read or write files directly."""
        scheme, _, location = self.absolute_path().partition(":")
        return (
            location
            if scheme == "file"
            else f"{'s3' if scheme == 's3a' else scheme}:{location}"
        )

    def make(self) -> None:
        """Create the directory if it doesn't exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self.file_system.exists(self._path_of(self.hadoop_path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the top-level entries, or an empty list if the directory doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def any_name(self) -> str | None:
        """Return the name of an arbitrary top-level entry, or ``None`` if there are no entries."""
        return next((entry.getPath().getName() for entry in self._entries()), None)

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each top-level file."""
        return [entry.getLen() for entry in self._entries() if entry.isFile()]

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self.file_system.open(self._path_of(self.hadoop_path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path_of(self.hadoop_path, f".draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(
            temp_path, self._path_of(self.hadoop_path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _entries(self):
        return (
            self.file_system.listStatus(self.hadoop_path)
            if self.file_system.exists(self.hadoop_path)
            else []
        )


class JsonLog:
    """An append-only log of small JSON records, each stored in a sequentially numbered file.

    The directory is never listed. Readers find the latest record by exponential search over the sequence numbers,
    which stays cheap as the log grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known_length = 0
        self._known_latest: dict | None = None

    def latest(self) -> dict | None:
        """Return the latest record from any writer, or ``None`` if the log is empty."""
        length, step = self._known_length, 1
        while step:
            if self._folder.has(_record_file_name(length + step)):
                length, step = length + step, step * 2
            else:
                step //= 2
        if length > self._known_length:
            self._known_latest, self._known_length = self.read(length), length
        return self._known_latest

    def length(self) -> int:
        """Return the number of records in the log."""
        self.latest()
        return self._known_length

    def read(self, sequence_number: int) -> dict:
        """Read a record by its 1-based sequence number."""
        return json.loads(self._folder.read(_record_file_name(sequence_number)))

    def append(self, record: dict) -> None:
        """Atomically append a record."""
        self.latest()
        text = json.dumps(record, indent=1)
        self._folder.create(self._next_name(), text)
        self._known_latest, self._known_length = (
            json.loads(text),
            self._known_length + 1,
        )

    def _next_name(self) -> str:
        return _record_file_name(self._known_length + 1)


def _record_file_name(sequence_number: int) -> str:
    return f"{sequence_number:08d}.json"
