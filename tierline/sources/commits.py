"""Small numbered commit files in a folder of shared storage.

The file with the highest number counts. A file is written under another name
first and then renamed, so a reader sees a whole commit or none. One job at a time
may commit to a folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class CommitConflictError(RuntimeError):
    """Another job committed to the same folder in the meantime."""


class CommitLog:
    """Commits of one folder, read and written through Hadoop's file system API."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.folder = self.path(folder)
        self.files = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.written: list = []

    def path(self, *parts):
        return self.jvm.org.apache.hadoop.fs.Path(*parts)

    def exists(self, path: str) -> bool:
        return self.files.exists(self.path(path))

    def names(self, folder: str) -> list[str]:
        """Names of the files and folders in ``folder``, sorted."""
        return sorted(status.getPath().getName() for status in self.files.listStatus(self.path(folder)))

    def delete(self, folder: str) -> None:
        self.files.delete(self.path(folder), True)

    def last(self) -> tuple[int, dict | None]:
        """Number and content of the last commit; (0, None) before the first."""
        if not self.files.exists(self.folder):
            return 0, None
        names = [n for n in self.names(self.folder.toString()) if n.endswith(".json")]
        if not names:
            return 0, None
        stream = self.files.open(self.path(self.folder, names[-1]))
        try:
            text = self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1].removesuffix(".json")), json.loads(text)

    def add(self, number: int, content: dict) -> None:
        """Publish ``content`` as commit ``number``, which must be new."""
        draft = self.path(self.folder, f"draft-{uuid.uuid4().hex}")
        target = self.path(self.folder, f"{number:012d}.json")
        stream = self.files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if self.files.exists(target) or not self.files.rename(draft, target):
            self.files.delete(draft, False)
            raise CommitConflictError(f"commit {number} of {self.folder.toString()} exists already")
        # The last two stay, for a reader that has just listed the folder.
        self.written.append(target)
        while len(self.written) > 2:
            self.files.delete(self.written.pop(0), False)
