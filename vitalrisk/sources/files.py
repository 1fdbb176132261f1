"""Read and write small JSON files on any file system that the cluster is configured for."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """File count, size in bytes and modification time of a path, used to detect new data."""

    files: int
    size: int
    modified: int


class Folder:
    """A folder accessed through the Hadoop FileSystem API, so paths resolve as they do for tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        fs, path = self._resolve(name)
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        fs, path = self._resolve("")
        return fs.getFileStatus(path).isFile()

    def extent(self) -> PathStats:
        fs, path = self._resolve("")
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        return PathStats(
            summary.getFileCount(), summary.getLength(), status.getModificationTime()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as required by the catalog."""
        fs, path = self._resolve("")
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve("")
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def write_json(
        self, name: str, document: object, indent: int | None = None
    ) -> None:
        """Write a JSON document to a single file, overwriting any existing file."""
        content = json.dumps(document, indent=indent).encode()
        fs, path = self._resolve(name)
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        fs, path = self._resolve(name)
        if not fs.exists(path):
            raise FileNotFoundError(f"{self.path} has no {name}")
        stream = fs.open(path)
        try:
            document = json.loads(bytes(stream.readAllBytes()))
        except ValueError as error:
            raise ValueError(f"{self.path}/{name} is not valid JSON") from error
        finally:
            stream.close()
        if not isinstance(document, dict):
            raise ValueError(f"{self.path}/{name} is not a JSON object")
        return document

    def _resolve(self, name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
