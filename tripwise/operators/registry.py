"""Numbered model versions in a folder, one of them in service."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import SparkSession


class ModelRegistry:
    """Model versions below ``root``; the highest one put into service is current.

    A version is saved first, as ``versions/<number>``. Creating the empty file
    ``in_service/<number>`` then makes it current in one step, so scoring never
    sees half a model: a job that stops in between leaves the earlier version
    in service, and the next job gets a new number. Of two jobs that promote
    the same number only one succeeds. Nothing is ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, folder: str) -> list[int]:
        path = self.path(os.path.join(self.root, folder))
        return sorted(int(f.getPath().getName()) for f in self.files.listStatus(path)) if self.files.exists(path) else []

    def folder(self, version: int) -> str:
        return os.path.join(self.root, "versions", str(version))

    def served(self) -> list[int]:
        """All versions that are or have been in service, oldest first."""
        return self._numbers("in_service")

    def current(self) -> int | None:
        return max(self.served(), default=None)

    def save(self, write: Callable[[str], None]) -> int:
        """Store a new version by ``write(folder)``, without putting it into service; returns its number."""
        version = max(self._numbers("versions") + self.served(), default=0) + 1
        if not self.files.mkdirs(self.path(self.folder(version))):
            raise OSError(f"cannot create {self.folder(version)}")
        write(self.folder(version))
        return version

    def promote(self, version: int) -> None:
        """Put a saved version into service, from then on the current one."""
        if version <= (self.current() or 0):
            raise ValueError(f"version {version} is not newer than the current one")
        if not self.files.createNewFile(self.path(os.path.join(self.root, "in_service", str(version)))):
            raise FileExistsError(f"another job has put version {version} into service")
