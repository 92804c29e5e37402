"""Small-file and folder operations on any Hadoop-compatible file system."""

from collections.abc import Callable
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` API. All names are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path for ``name``."""
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder exists. Defaults to the root."""
        return self._files.exists(self._locate(name))

    def size(self, name: str = "") -> int:
        """Return the size of a file or folder in bytes. Defaults to the root."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def subfolders(self, name: str = "") -> list[str]:
        """List the names of a folder's immediate subfolders, excluding hidden ones."""
        entries = self._files.listStatus(self._locate(name))
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._locate(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def create_folder(self, name: str = "") -> None:
        """Create a folder if it does not exist. Defaults to the root."""
        self._files.mkdirs(self._locate(name))

    def create_folder_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create a folder, if absent, by calling ``write_fn`` on a hidden path and renaming it."""
        if self.exists(name):
            return
        temp_name = generate_unique_name("_draft")
        write_fn(self.path(temp_name))
        if not self._files.rename(self._locate(temp_name), self._locate(name)):
            raise OSError(f"{self.path(name)} could not be created.")

    def create_temporary_folder(
        self, prefix: str, scope: ExitStack | None = None
    ) -> str:
        """Create a temporary folder and return its path.

        The folder is deleted when ``scope`` closes, or on application exit if no scope is given.
        """
        name = generate_unique_name(prefix)
        self.create_folder(name)
        if scope is None:
            self._files.deleteOnExit(self._locate(name))
        else:
            scope.callback(self._files.delete, self._locate(name), True)
        return self.path(name)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


def generate_unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid4().hex}"
