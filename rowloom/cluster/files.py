"""File system operations not covered by Spark's readers and writers, for any Hadoop URI."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any Hadoop-compatible file system the session is configured for."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def sibling(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.uri.rpartition('/')[0]}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def first_data_file(self, prefix: str = "") -> HadoopPath | None:
        """Return the first non-empty file found whose name starts with `prefix`, or None.

        Searches this path or glob recursively, skipping the hidden paths that Spark ignores.
        """
        for match in self._fs.globStatus(self._path) or []:
            root = match.getPath().toString()
            files = self._fs.listFiles(match.getPath(), True)
            while files.hasNext():
                status = files.next()
                uri = status.getPath().toString()
                is_hidden = any(
                    part.startswith(("_", "."))
                    for part in uri.removeprefix(root).split("/")
                )
                if (
                    not is_hidden
                    and uri.rpartition("/")[2].startswith(prefix)
                    and status.getLen() > 0
                ):
                    return HadoopPath(self._spark, uri)
        return None

    def total_bytes(self) -> int:
        matches = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def read_bytes(self, max_bytes: int = 2**31 - 9) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename to `target`. Fails if it exists, since Hadoop would otherwise move into it or overwrite it."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created during this run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)
