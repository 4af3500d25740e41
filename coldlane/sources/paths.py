"""File listing and marker file utilities for any file system that Spark can access."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path. Provides no delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._jvm = spark._jvm

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme, for use in other sessions."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern; empty if the path does not exist."""
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = (
            self._files.listStatus(self._path, glob_filter) if self.exists() else []
        )
        return [entry.getPath().getName() for entry in entries]

    def find_hidden(self, pattern: str, subfolders: bool) -> list[str]:
        """List the names of hidden entries matching `pattern`, recursively if `subfolders` is set.

        Spark skips names that start with a dot or an underscore, and anything in such a directory.
        """
        matches = self.names(f"[_.]{pattern}") if self.is_file() else []
        visible_glob, hidden_globs = self.location, []
        while hidden_globs or self._glob(f"{visible_glob}/*"):
            for prefix in (
                f"{visible_glob}/[_.]",
                *(f"{glob}/" for glob in hidden_globs),
            ):
                matches += [
                    entry.getPath().getName() for entry in self._glob(prefix + pattern)
                ]
            if not subfolders:
                break
            child_globs = [
                f"{visible_glob}/[_.]*",
                *(f"{glob}/*" for glob in hidden_globs),
            ]
            hidden_globs = [glob for glob in child_globs if self._glob(f"{glob}/*")]
            visible_glob = f"{visible_glob}/[!_.]*"
        return matches

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._files.globStatus(self._jvm.org.apache.hadoop.fs.Path(pattern)) or []
        )

    def write(self, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(text.encode())

    def read(self) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def rename(self, target: "SharedPath") -> None:
        """Move the file or directory to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.location} to {target.location}")

    def require_only(self, prefix: str = "", suffix: str = "") -> None:
        """Raise `FileExistsError` unless every non-hidden entry has this prefix and suffix."""
        for name in self.names("[!_.]*"):
            if not (name.startswith(prefix) and name.endswith(suffix)):
                raise FileExistsError(
                    f"{self.location} holds {name}, which this job did not write"
                )
