"""File utilities for any file system Spark is configured to access (HDFS, object store, local)."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_PARALLEL_REQUESTS = 32


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API. All names are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._system.exists(self._resolve(name))

    def folders(self, name: str) -> list[str]:
        """List the immediate subfolders of ``name`` in sorted order."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._resolve(name))
        return sorted(
            f"{name}/{status.getPath().getName()}"
            for status in statuses
            if status.isDirectory()
        )

    def change_suffix(self, pattern: str, old_suffix: str, new_suffix: str) -> None:
        """Rename the files matching the glob ``pattern`` from ``old_suffix`` to ``new_suffix``, in parallel."""

        def rename(status) -> None:
            source = status.getPath()
            if not self._system.rename(
                source,
                self._new_path(source.toString().removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"{source.toString()} could not be renamed.")

        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            list(
                pool.map(
                    rename,
                    self._system.globStatus(self._resolve(pattern + old_suffix)) or (),
                )
            )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._resolve(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._resolve(name)):
            raise FileExistsError(self.path(name))

    def remove(self, name: str) -> None:
        """Delete a folder recursively. Intended only for folders that the caller has just created."""
        self._system.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._new_path(self.path(name))
