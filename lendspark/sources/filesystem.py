"""File utilities built on the Hadoop FileSystem API, so they work with any storage the cluster can access."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def version(self, path: str) -> tuple[str, int, int]:
        """Return a file's path, size and modification time, for detecting when it is replaced."""
        status = self._files.getFileStatus(self._path(path))
        return path, status.getLen(), status.getModificationTime()

    def first_data_file(self, pattern: str) -> str | None:
        """Return one file that Spark would read for a path or glob, or None if its directories have no data files."""

        def find_first_file(statuses: Iterable[Any]) -> str | None:
            for status in statuses:
                if status.isFile():
                    return status.getPath().toString()
                children = self._files.listStatus(status.getPath())
                if file_path := find_first_file(
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                ):
                    return file_path
            return None

        matches = self._files.globStatus(self._path(pattern))
        if not matches:
            raise FileNotFoundError(f"nothing lies at {pattern}")
        return find_first_file(matches)

    def address(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the local file system path, or None if the path is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_atomically(self, path: str, content: str | bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory that the caller created in this run."""
        self._files.delete(self._path(path), True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under a path, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )
    return f"{digest % 2**64:016x}"
