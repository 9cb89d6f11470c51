"""List files with Spark and open single ones inside tasks, wherever the cluster keeps them."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession


def listed_files(spark: SparkSession, paths, pattern: str) -> DataFrame:
    """The ``path`` of each file below ``paths`` whose name matches the glob ``pattern``; contents are not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(paths).select("path")


def opened(path: str) -> NativeFile:
    """A seekable stream of the file at ``path``, as ``listed_files`` names it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem().open_input_file(re.sub("^(file:)?/+", "/", path))
    store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(name)
