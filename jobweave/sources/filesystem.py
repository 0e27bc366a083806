"""File operations that the DataFrame API does not provide, for any file system that Spark supports."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through Hadoop's FileSystem API, supporting local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        return (
            self.path
            if self._path.isAbsolute()
            else self._files.makeQualified(self._path).toString()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries. Raise FileNotFoundError if the directory is missing."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        return not any(self._visible_names())

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_name = f".{uuid4().hex}.draft"
        stream = self._files.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise FileExistsError if the destination already exists."""
        src_path, dst_path = (
            self._new_path(self._path, entry_name) for entry_name in (name, new_name)
        )
        if self.holds(new_name) or not self._files.rename(src_path, dst_path):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _visible_names(self) -> Iterator[str]:
        if not self._files.exists(self._path):
            raise FileNotFoundError(self.path)
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


class OwnedFolder(Folder):
    """A uniquely named directory for the current run to write to. Only owned directories can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        self._parent = Folder(spark, parent)
        super().__init__(spark, f"{parent}/{self.name}")

    def move_to(self, name: str) -> None:
        """Rename this directory within its parent. Raise FileExistsError if the destination already exists."""
        self._parent.rename(self.name, name)
        self.name, self.path = name, f"{self._parent.path}/{name}"
        self._path = self._new_path(self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


class TemporaryFolder(OwnedFolder):
    """A temporary directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "intermediate")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._path)
