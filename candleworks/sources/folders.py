"""Directory listing and small-file I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


def object_location(root: str, prefix: str, key: str) -> str:
    """Join a bucket or folder with a prefix and a key, ignoring their leading and trailing slashes."""
    parts = [part.strip("/") for part in (prefix, key)]
    return "/".join([root.rstrip("/"), *filter(None, parts)])


class Folder:
    """Hadoop FileSystem wrapper for a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._to_path(self._path, name)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the folder is on HDFS or an object store."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this folder."""
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._entry(pattern)) or []
        )
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching every match from the JVM."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def hand_over(self, name: str, destination: "Folder") -> None:
        """Move an entry to another folder on the same file system."""
        self._files.mkdirs(destination._path)
        if not self._files.rename(self._entry(name), destination._entry(name)):
            raise OSError(
                f"could not move {name} from {self.location} to {destination.location}"
            )

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted when the application exits. Raise if the path already exists."""
        path = self._entry(name)
        if self._files.exists(path):
            raise FileExistsError(f"{self.location}/{name}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return f"{self.location}/{name}"
