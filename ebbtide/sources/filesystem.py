"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession

from ebbtide.errors import MissingInputError

_GLOB_CHARACTERS = "*?[]{}"


class FileSystem:
    """Wrapper around the Hadoop FileSystem for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        if any(character in location for character in _GLOB_CHARACTERS):
            raise ValueError(
                f"Spark reads {location} as a pattern; avoid {_GLOB_CHARACTERS}"
            )
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._conf = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._files = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint of the path's size and modification time, for change detection."""
        size = self._files.getContentSummary(self._path(path)).getLength()
        return f"{size}@{self._files.getFileStatus(self._path(path)).getModificationTime()}"

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, overwriting any existing file."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._conf
        )
        file_context.rename(self._path(source), self._path(target), options)

    def discard(self, temp_dir: str) -> None:
        """Recursively delete a temporary directory that the caller has just created."""
        self._files.delete(self._path(temp_dir), True)


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``MissingInputError`` if it does not exist."""
    if not FileSystem(spark, path).exists(path):
        raise MissingInputError(f"{path} is missing")
    return path
