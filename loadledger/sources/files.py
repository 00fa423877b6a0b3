"""File system operations that Spark's readers and writers don't provide."""

from collections.abc import Callable, Collection
from functools import lru_cache
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@lru_cache(maxsize=32)
def _get_file_system(
    spark: SparkSession, scheme: str, host: str
) -> tuple[Callable, JavaObject]:
    """Return Hadoop's Path class and a FileSystem; cached, as a lookup copies the session config."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    root = path_class(f"{scheme}://{host}/" if scheme else "/")
    return path_class, root.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


class StoragePath:
    """A path on any Hadoop file system that the session is configured for."""

    def __init__(self, spark: SparkSession, location: str):
        path_class, self._fs = _get_file_system(spark, *urlsplit(location)[:2])
        self._spark = spark
        self._location = location
        self._path = path_class(location)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def child(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._location}/{name}")

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it doesn't exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "StoragePath") -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"can't move {self._location} to {target._location}")

    def _data_names(self) -> list[str]:
        return [name for name in self.child_names() if not name.startswith(("_", "."))]

    def last_data_files(self) -> list[str]:
        """Return the path of the lexicographically last data file in each leaf directory."""
        names = self._data_names()
        if names and self.child(names[-1]).is_file():
            return [f"{self._location}/{names[-1]}"]
        return [file for name in names for file in self.child(name).last_data_files()]

    def move_data_into(self, target: "StoragePath", but: Collection[str] = ()) -> None:
        """Move this directory's data files and subdirectories into ``target`` without overwriting.

        Files listed in ``but`` are skipped; their directories must already exist in ``target``.
        """
        for name in self._data_names():
            source = self.child(name)
            destination = target.child(name)
            if source._location in but:
                continue
            if not destination.exists():
                source.move_to(destination)
            elif not source.is_file():
                source.move_data_into(destination, but)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def remove_folder(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
