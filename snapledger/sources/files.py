"""Hadoop file system operations that Spark's readers and writers don't provide."""

from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A rename on the local file system overwrites its target, so the existence check and rename run under a lock.
_RENAME_LOCK = Lock()


class HadoopPath:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "HadoopPath":
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of everything under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "HadoopPath") -> None:
        """Atomically rename a file or directory, raising `FileExistsError` rather than overwriting ``target``."""
        try:
            with _RENAME_LOCK:
                renamed = not target.exists() and self._fs.rename(
                    self._path, target._path
                )
        except Py4JJavaError:
            if not target.exists():
                raise
            renamed = False
        if not renamed:
            raise FileExistsError(str(target))


class TemporaryFolder(HadoopPath):
    """A uniquely named directory, deleted when its ``with`` block exits or otherwise at application shutdown."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/snapledger-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
