"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On object stores, rename is a copy that may overwrite its target, but file creation is atomic and can be exclusive.
_OBJECT_STORES = ("s3", "s3a", "gs")
# Paths generated by this process for its own writes. No other path is ever deleted.
_MADE: set[str] = set()


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._entry(name))

    def children(self, name: str = "") -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )

    def has_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._entry(pattern)))

    def measure(self, name: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of `name`."""
        summary = self._fs.getContentSummary(self._entry(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a file if it does not exist. Only one concurrent writer succeeds; the others get False."""
        scheme = self._fs.getUri().getScheme()
        temp_name = self.new_name(f"{name}.draft")
        try:
            self._write(name if scheme in _OBJECT_STORES else temp_name, text)
            if scheme == "file":
                # A local rename would overwrite a concurrent writer's file. A hard link fails if the target exists.
                os.link(
                    *(
                        self._fs.makeQualified(self._entry(entry)).toUri().getPath()
                        for entry in (temp_name, name)
                    )
                )
            elif scheme not in _OBJECT_STORES:
                self.rename(temp_name, name)
        except (OSError, Py4JJavaError):
            if not self.exists(name):
                raise
            return False
        finally:
            self.remove_if_own(temp_name)
        return True

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"could not rename {self.path_of(name)} to {new_name}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register its path as owned by this process."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _MADE.add(self.path_of(name))
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete an entry only if its name was generated by `new_name` in this process."""
        if self.path_of(name) not in _MADE:
            return False
        self._fs.delete(self._entry(name), True)
        _MADE.discard(self.path_of(name))
        return True

    def _write(self, name: str, text: str) -> None:
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
