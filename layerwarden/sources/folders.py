"""Folder utilities for any Hadoop file system, including atomic publishing."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def require_safe_name(name: str) -> str:
    """Reject names that allow path traversal, or that Spark would treat as hidden or as a glob."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must consist of ASCII letters, digits, '_', '.' and '-'"
        )
    return name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def build_table_folder_name(schema: str, table: str) -> str:
    """Build a readable folder name for a table, with a hash suffix for uniqueness."""
    digest = hashlib.sha256(repr((schema, table)).encode()).hexdigest()[:12]
    sanitized_name = re.sub(r"[^A-Za-z0-9_.]", "_", f"{schema}.{table}")[:100]
    return f"table-{sanitized_name}-{digest}"


class OwnedFolder(NamedTuple):
    path: str
    remove: Callable[[], object]
    remove_at_exit: Callable[[], object]


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the paths that match a glob under this folder."""
        matches = self._files.globStatus(self._hadoop_path(self.child(pattern)))
        if not matches:
            return []
        # Fetch all paths as one string, since a Py4J call costs more than listing a file.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self.child(name)), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path(self.child(name)))) as stream:
            return stream.readAllBytes().decode()

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Change the extension of output files, since Spark's writers cannot set a custom one."""
        for name in self.names(f"*{old_suffix}"):
            paths = self.child(name), self.child(
                name.removesuffix(old_suffix) + new_suffix
            )
            if not self._files.rename(*map(self._hadoop_path, paths)):
                raise OSError(f"could not rename {paths[0]}")

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a unique subfolder path with its cleanup callbacks, the only way to delete it."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        jvm_path = self._hadoop_path(path)
        return OwnedFolder(
            path,
            lambda: self._files.delete(jvm_path, True),
            lambda: self._files.deleteOnExit(jvm_path),
        )

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the path of a hidden temporary subfolder and delete it on exit."""
        temp_folder = self.new_child("_draft")
        try:
            yield temp_folder.path
        finally:
            temp_folder.remove()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a temporary path and rename it to the subfolder ``name`` if the block succeeds.

        Publishing is atomic on file systems with atomic directory renames (HDFS, POSIX and
        object stores with a hierarchical namespace).
        """
        target = self._hadoop_path(self.child(require_safe_name(name)))
        with self.temporary() as temp_path:
            yield temp_path
            if self._files.exists(target):
                raise FileExistsError(
                    f"{self.child(name)} was published by another writer"
                )
            if not self._files.rename(self._hadoop_path(temp_path), target):
                raise OSError(f"could not publish {self.child(name)}")
