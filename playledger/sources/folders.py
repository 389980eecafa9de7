"""Directory operations on any file system available through the cluster's Hadoop configuration."""

import json
import re
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path on shared storage. ``folder / "name"`` returns a child path, as in ``pathlib``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        child._path = self._hadoop_path(child.path)
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as it appears in file listings."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return True for a directory, and False for a file or a missing path."""
        return self._fs.isDirectory(self._path)

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._fs.exists((self / name)._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def last_name(self, prefix: str) -> str | None:
        """Return the last name in sort order that starts with ``prefix``. Faster than ``names`` on large listings."""
        matches = self._fs.globStatus((self / f"{prefix}*")._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> dict:
        """Read a small JSON file from this directory."""
        with closing(self._fs.open((self / name)._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, document: dict) -> None:
        """Write a small JSON file to this directory. Fails if the file already exists."""
        with closing(self._fs.create((self / name)._path, False)) as stream:
            stream.write(json.dumps(document, indent=1).encode())

    def rename_to(self, target: "Folder") -> None:
        """Rename this directory or file to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if self._fs.exists(target._path) or not self._fs.rename(
            self._path, target._path
        ):
            raise FileExistsError(
                f"cannot publish {target.path}; is another writer running?"
            )

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by the running job."""
        self._fs.delete(self._path, True)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        if self._fs.exists(self._path):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
