"""File listing and small text file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"


def verbatim(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def path_of(uri: str) -> str:
    """Normalize a file URI from a scan to the path format used by :func:`list_file_metadata`."""
    return re.sub(r"\A(\w+):///", r"\1:/", unquote(uri))


def read_binary_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the given files and folders as one row per file, including its binary ``content``."""
    return spark.read.format("binaryFile").load(list(map(verbatim, paths)))


def list_file_metadata(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return each file's identifying metadata (``FILE_LISTING_SCHEMA``) without opening any files."""
    return read_binary_files(spark, paths).select("path", "modificationTime", "length")


def arrow_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path, for use in Python tasks."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the reader's working directory and default file system."""
        return self._files.makeQualified(self._path).toString()

    def ensure_exists(self) -> None:
        self._files.mkdirs(self._path)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._new_path(self._path, name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name}")
