"""Path operations for any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.uri!r})"

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified URI, including the scheme."""
        return Folder(self.spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        with closing(self._files.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        temp_file = self / f"_draft-{uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self / name)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging subfolder for one write, and delete anything left in it on exit."""
        stage = self / f"staging-{uuid4().hex}"
        try:
            yield stage
        finally:
            self._files.delete(stage._path, True)

    def until_exit(self, prefix: str) -> Folder:
        """Create a temporary subfolder that is deleted when the Spark application exits."""
        temp_folder = self.qualified() / f"{prefix}-{uuid4().hex}"
        temp_folder.make()
        self._files.deleteOnExit(temp_folder._path)
        return temp_folder
