"""File system operations that PySpark does not expose. They work on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._scala = spark._jvm.scala
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the directory's entry names. A file yields its own name, and a missing path an empty list."""
        if not self._files.exists(self._path):
            return []
        # Join the paths in the JVM and transfer one string to avoid a Py4J round trip per name.
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        listing = self._scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self.create()
        self._files.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete the directory immediately, but only if this application created it with ``create_temporary``."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def move_into(self, parent: "Folder") -> None:
        """Move the directory and its contents into ``parent``, creating ``parent`` if needed. Never overwrites."""
        parent.create()
        target = self._hadoop.fs.Path(parent._path, self._path.getName())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Cannot move {self._path.toString()} to {target.toString()}")
