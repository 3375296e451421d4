"""Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in name order, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._to_path(self._location, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> Callable[[], object]:
        """Atomically write a new small file and return a callback that deletes it."""
        temp_path = self._to_path(self._location, f"_{uuid4().hex}")
        final_path = self._to_path(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
        return lambda: self._files.delete(final_path, False)


class ManagedFolder(Folder):
    """A folder with a unique random name. The library can only delete folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def move(self, child: str, dest: Folder) -> None:
        """Move a child entry to ``dest``, which must not already exist."""
        if not self._files.rename(
            self._to_path(self._location, child), self._to_path(dest.path)
        ):
            raise OSError(f"{self.path}/{child} could not be moved to {dest.path}")

    def delete(self, child: str = "") -> None:
        """Delete the folder or a child. Deleting the last visible child also deletes the folder."""
        self._files.delete(self._to_path(f"{self.path}/{child}"), True)
        if child and self.last_name("[^_.]*") is None:
            self.delete()

    def delete_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._location)
