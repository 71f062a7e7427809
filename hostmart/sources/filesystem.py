"""Single-path operations on any file system that the session can read."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`. Intended for metadata; data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(self._settings)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        """Create a small text file atomically. Raise FileExistsError if it already exists."""
        staging_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, f"{folder}/{name}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise FileExistsError if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy_in(self, source: str, target: str) -> None:
        """Copy a small file or directory from any file system to this one."""
        src_path = self._path(source)
        self._hadoop.FileUtil.copy(
            src_path.getFileSystem(self._settings),
            src_path,
            self._files,
            self._path(target),
            False,
            self._settings,
        )

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        folder = self.qualify(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path(folder))
        self._files.deleteOnExit(self._path(folder))
        return folder
