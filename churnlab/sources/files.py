"""Small metadata files on any Hadoop-compatible file system. This module never deletes files."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry, or the folder itself, exists."""
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in a subfolder, or in the folder itself."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size of the named file or folder in bytes."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file written by ``publish_json``."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a value to a new JSON file."""
        self.publish(name, json.dumps(content).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a file by writing to a temporary path and renaming it."""
        target = self._at(name)
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._system.mkdirs(target.getParent())
        if not self._system.rename(temp_path, target):
            raise OSError(f"could not publish {self.path}/{name}")


class Journal:
    """A single-writer, append-only log of JSON entries indexed from 0.

    The latest entry is the current state. It is found by exponential search without listing the
    folder, so the cost is logarithmic in the number of entries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        def is_unused(index: int) -> bool:
            return not self._folder.exists(self._name(index))

        bound = 1
        while not is_unused(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_unused)

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}.json"

    def entry(self, index: int) -> Any:
        """Return the entry at ``index``."""
        return self._folder.read_json(self._name(index))

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        length = len(self)
        return self.entry(length - 1) if length else None

    def append(self, content: Any) -> None:
        """Atomically append an entry."""
        self._folder.publish_json(self._name(len(self)), content)
