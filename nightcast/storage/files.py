"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

import re
import uuid

from pyspark.sql import SparkSession

# Folders created by this process. Only these may be deleted.
_own_paths: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def child(self, name: str) -> "Folder":
        """Return the subfolder ``name``."""
        return Folder(self.spark, f"{self.path}/{name}")

    def temporary_child(self) -> "Folder":
        """Create a randomly named subfolder. Only that subfolder is deleted when the application exits."""
        folder = self.child(f"nightcast-{uuid.uuid4().hex}")
        file_system, path = self._resolve(folder.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        folder.claim()
        return folder

    def claim(self) -> None:
        """Register this folder as created by the current run, which allows the run to delete it."""
        _own_paths.add(self.path)

    def claimed_within(self) -> list["Folder"]:
        """Return the descendant folders that this run has created and not yet deleted."""
        return [
            Folder(self.spark, path)
            for path in sorted(_own_paths.copy())
            if path.startswith(f"{self.path}/")
        ]

    def remove(self) -> None:
        """Recursively delete this folder, which must have been created by the current run."""
        if self.path not in _own_paths:
            raise PermissionError(f"{self.path} was not made by this run")
        file_system, path = self._resolve(self.path)
        file_system.delete(path, True)
        _own_paths.discard(self.path)

    def contains(self, name: str) -> bool:
        """Return whether the file or subfolder ``name`` exists in this folder."""
        file_system, path = self._resolve(f"{self.path}/{name}")
        return file_system.exists(path)

    def size_of(self, name: str) -> int:
        """Return the size in bytes of the file or subfolder ``name``, or 0 if it does not exist."""
        file_system, path = self._resolve(f"{self.path}/{name}")
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        file_system, path = self._resolve(f"{escape_glob(self.path)}/{pattern}")
        depth = pattern.count("/") + 1
        matches = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.globStatus(path)
        )
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
        joined_paths = (
            self.spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\n")
            if matches
            else ""
        )
        return sorted(
            "/".join(full_path.split("/")[-depth:])
            for full_path in joined_paths.splitlines()
        )

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it exists."""
        file_system, path = self._resolve(f"{self.path}/{name}")
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        file_system, path = self._resolve(f"{self.path}/{name}")
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self, location: str) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
