"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import SparkSession


class FileStore:
    """Access to files by path relative to a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing source folder. A job may skip a missing table, but a missing root is an error."""
        files = cls(spark, root)
        if not files.exists(""):
            raise FileNotFoundError(f"There is no folder {files.root}")
        return files

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified URI. Spark's catalog resolves relative paths against its warehouse directory."""
        return self._system.makeQualified(self._locate(name)).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if the target exists."""
        folder, _, _ = name.rpartition("/")
        temp_path = self._locate(f"{folder}/.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.path(name))

    def new_folder(self, prefix: str) -> str:
        """Create an empty, uniquely named folder and track it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        self._own_folders.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a folder created by this instance's `new_folder`, or a path inside one. Other paths are ignored."""
        parts = name.split("/")
        if parts[0] in self._own_folders and ".." not in parts:
            self._system.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


def make_head_reader(spark: SparkSession, byte_count: int) -> Callable[[str], bytes]:
    """Return a function that reads the first `byte_count` bytes at a URI, decompressing based on file extension."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    java_uri = getattr(jvm, "java.net.URI")
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)

    def read_head(uri: str) -> bytes:
        path = hadoop_path(java_uri(uri))
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    byte_count
                )
            )
        finally:
            stream.close()

    return read_head
