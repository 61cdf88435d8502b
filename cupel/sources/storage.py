"""Small-file I/O and directory listings on any file system that Spark can access."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_LOCATION = "_location"


class Storage:
    """A wrapper around the Hadoop file system for ``location``. For metadata, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def from_uri(self, uri: str) -> str:
        """Convert a percent-encoded URI returned by Spark to an absolute path."""
        return self.absolute(unquote(uri))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path for ``path``, or None on a remote file system."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller just created."""
        self._files.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the file and directory names that match a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the absolute paths that match a glob, in ascending order."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError rather than overwrite a file."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def note_location(self, directory: str) -> None:
        """Record the directory's absolute path in a marker file, unless one already exists."""
        if not self.exists(f"{directory}/{_LOCATION}"):
            self.create_text(f"{directory}/{_LOCATION}", self.absolute(directory))

    def was_moved(self, directory: str) -> bool:
        """Return whether the directory's path differs from the one in its marker file."""
        marker_path = f"{directory}/{_LOCATION}"
        if self.is_file(directory) or not self.exists(marker_path):
            return False
        return self.read_text(marker_path) != self.absolute(directory)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []
