"""Directory listing and small metadata file I/O on the cluster's file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class Folder:
    """A path on a Hadoop-compatible file system. No method deletes or overwrites existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, child: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    def partition(self, column: str, value: str) -> Folder:
        """Return the ``column=value`` partition directory, escaping the value as Spark does."""
        return (
            self
            / f"{column}={_ESCAPED_IN_FOLDER_NAMES.sub(lambda match: quote(match[0], safe=''), value)}"
        )

    @property
    def partition_value(self) -> str:
        """The unescaped value of a ``column=value`` partition directory."""
        return unquote(self.name.partition("=")[2])

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the cluster's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def glob(self, pattern: str) -> list[Folder]:
        """Return the paths under this directory that match ``pattern``, sorted lexicographically."""
        fs, path = (self / pattern)._resolve()
        if not (statuses := fs.globStatus(path)):
            return []
        # Concatenate the paths in the JVM, since fetching each one separately takes several Py4J calls.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [Folder(self.spark, match) for match in sorted(joined_paths.split("\0"))]

    def last_match(self, pattern: str) -> Folder | None:
        """Return the last :meth:`glob` match, if any, without fetching the others from the JVM."""
        fs, path = (self / pattern)._resolve()
        matches = fs.globStatus(path)
        return Folder(self.spark, matches[-1].getPath().toString()) if matches else None

    def parquet_bytes(self) -> int:
        """Return the total size in bytes of the Parquet files directly in this directory."""
        fs, path = (self / "*.parquet")._resolve()
        return sum(status.getLen() for status in fs.globStatus(path) or ())

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        fs, path = self._resolve()
        _, temp_path = (self.parent / f".draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(
                f"Another job has written {self.path} in the meantime."
            )

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManifestLog:
    """A log of versioned JSON manifests, the latest of which lists the current data files.

    Data is written to new directories before its manifest is committed, so readers never see a partial write.
    Commits use optimistic concurrency control: one based on a stale manifest is rejected.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def latest(self) -> dict[str, Any] | None:
        manifest = self.folder.last_match("*.json")
        return json.loads(manifest.read_text()) if manifest else None

    def add(
        self, content: dict[str, Any], base_manifest: dict[str, Any] | None
    ) -> None:
        version = base_manifest["number"] + 1 if base_manifest else 1
        (self.folder / f"{version:010d}.json").create_text(
            json.dumps({"number": version, **content}, indent=1)
        )
