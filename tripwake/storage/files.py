"""Utilities for small files on any file system Spark writes to: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Codec for Parquet holding every message or reading; Spark's default produces much larger files.
COMPACT_CODEC = "zstd"


class ManagedDirectory:
    """A directory handle that tracks the entries created through it and deletes only those."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def absolute(self) -> str:
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries under this directory that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        return sorted(status.getPath().toString() for status in statuses)

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name for an entry the caller is about to write."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self._made.add(name)
        return name

    def release(self, name: str) -> None:
        """Delete an entry if it was created through this instance."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._child(name), True)

    def release_all(self) -> None:
        for name in list(self._made):
            self.release(name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_name = self.new_name("_draft")
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            self.release(temp_name)
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        self._made.remove(temp_name)
        self._made.add(name)


class VersionedDocument:
    """A small JSON document stored as numbered versions, so a crash leaves no partial write."""

    KEPT_VERSIONS = 10

    def __init__(self, spark: SparkSession, path: str):
        self._folder = ManagedDirectory(spark, path)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its content, or `(0, {})` if none exists."""
        names = [name for name in self._folder.names() if name.endswith(".json")]
        if not names:
            return 0, {}
        return int(names[-1].removesuffix(".json")), json.loads(
            self._folder.read_text(names[-1])
        )

    def write(self, version: int, content: dict) -> None:
        """Write a new version; raise FileExistsError if another job wrote it first."""
        self._folder.create_text(self._name(version), json.dumps(content))
        self._folder.release(self._name(version - self.KEPT_VERSIONS))

    def update(self, changes: dict) -> None:
        """Write a new version with `changes` merged into the latest content."""
        version, content = self.latest()
        self.write(version + 1, content | changes)


def get_stable_job_id(spark: SparkSession, state_dir: str) -> str:
    """Return an id, persisted in `state_dir`, that distinguishes this job's steps from others."""
    identity_doc = VersionedDocument(spark, f"{state_dir}/identity")
    if not identity_doc.latest()[0]:
        identity_doc.write(1, {"job": uuid.uuid4().hex[:12]})
    return identity_doc.latest()[1]["job"]
