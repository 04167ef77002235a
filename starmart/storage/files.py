"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def read_start(self, path: str, n_bytes: int) -> bytes | None:
        """Read the first `n_bytes`, decompressed, of a file or of a folder's first non-empty file.

        Return None if the path does not exist or is a folder with only hidden entries.
        """
        location, head = self._path(path), None
        if not self._fs.isFile(location):
            for entry in self._fs.globStatus(self._path(f"{path}/[^._]*")) or ():
                if head := self.read_start(entry.getPath().toString(), n_bytes):
                    break
            return head
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = factory(self._fs.getConf()).getCodec(location)
        stream = self._fs.open(location)
        try:
            return (codec.createInputStream(stream) if codec else stream).readNBytes(
                n_bytes
            )
        finally:
            stream.close()

    def names_in(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        folder = path.rsplit("/", 1)[0]
        temp_path = self._path(f"{folder}/.draft-{uuid.uuid4().hex}")
        target = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target) and self._fs.rename(temp_path, target):
            return True
        self._fs.delete(temp_path, False)
        return False

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        return ManagedFolder(self, parent, prefix)


class ManagedFolder:
    """A folder with a unique random name. These are the only folders this library deletes."""

    def __init__(self, fs: FileSystem, parent: str, prefix: str) -> None:
        self._files = fs
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def child(self, prefix: str) -> str:
        """Return a new, unique path inside the folder."""
        return f"{self.path}/{prefix}-{uuid.uuid4().hex[:12]}"

    def subfolder(self, prefix: str) -> ManagedFolder:
        return ManagedFolder(self._files, self.path, prefix)

    def remove(self) -> None:
        self._files._fs.delete(self._files._path(self.path), True)
