"""Small-file access through the Hadoop FileSystem API, supporting any path that Spark can read."""

import copy
import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory on local disk, HDFS or an object store. This class never deletes its contents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system, _ = resolve_hadoop_path(spark, self.path)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists; an empty name checks this directory itself."""
        return self._system.exists(self._hadoop_path(f"{self.path}/{name}"))

    def move(self, name: str, target: str) -> None:
        """Rename ``name``, if it exists, to ``target``, which must not already exist."""
        if self.has(name):
            target_path = self._hadoop_path(target.rstrip("/"))
            self._system.mkdirs(target_path.getParent())
            source_path = self._hadoop_path(f"{self.path}/{name}")
            if self._system.exists(target_path) or not self._system.rename(
                source_path, target_path
            ):
                raise FileExistsError(f"{target} was created by another writer.")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, relative to this directory."""
        return [self._relative(status, pattern) for status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last path that ``find`` would return, or None if nothing matches."""
        matches = self._glob(pattern)
        return self._relative(matches[len(matches) - 1], pattern) if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._hadoop_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(
            self._hadoop_path(f"{self.path}/{temp_name}"), False
        )
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self._system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
            or []
        )

    @staticmethod
    def _relative(status: JavaObject, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
