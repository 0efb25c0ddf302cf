"""Small-file I/O and folder listing on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(self._path(location))
        self.location: str = self._root.toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching ``pattern``, sorted by name."""
        matches = self._system.globStatus(self._path(self._root, pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.location}/")
            for match in matches
        ]

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(self._root, name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self._root, f"{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            temp_path, self._path(self._root, name)
        ):
            raise (FileExistsError if self.exists(name) else OSError)(
                f"{self.location}/{name}"
            )
