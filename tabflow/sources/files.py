"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 2**20


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is only accessible through Hadoop."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def first_bytes(self, path: str, num_bytes: int) -> bytes:
        """Read the first bytes of any one data file at or under ``path``, skipping hidden, marker and empty files."""
        statuses = self._system.listFiles(self._path(path), True)
        while statuses.hasNext():
            status = statuses.next()
            if status.getLen() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                with closing(self._system.open(status.getPath())) as stream:
                    return bytes(stream.readNBytes(num_bytes))
        raise FileNotFoundError(f"There is no data file at {path}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate the part files, in order, into a new file at ``target``.

        Uses native concat where supported (e.g. HDFS), which relinks blocks without reading them. Otherwise, the
        bytes are copied through a fixed-size buffer.
        """
        target_path = self._path(target)
        supports_concat = self._system.hasPathCapability(
            target_path, "fs.capability.paths.concat"
        )
        with closing(self._system.create(target_path, False)) as output_stream:
            for part in [] if supports_concat else parts:
                with closing(self._system.open(self._path(part))) as input_stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, COPY_BUFFER_BYTES, False
                    )
        if supports_concat:
            non_empty_parts = [
                part
                for part in map(self._path, parts)
                if self._system.getFileStatus(part).getLen()
            ]
            self._system.concat(target_path, self._array(self._path, non_empty_parts))

    def replace_file(self, source: str, target: str) -> None:
        """Overwrite ``target`` with ``source`` in a single rename, so readers see either the old or the new file."""
        target_path = self._path(target)
        if self._system.isDirectory(target_path):
            raise IsADirectoryError(f"{target} is a folder, not a file")
        rename_options = getattr(self._hadoop.fs, "Options$Rename")
        file_context = self._hadoop.fs.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(
            self._path(source),
            target_path,
            self._array(rename_options, [rename_options.OVERWRITE]),
        )

    def scratch_folder(self, inside: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        scratch_dir = self._path(inside, f"scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(scratch_dir)
        self._system.deleteOnExit(scratch_dir)
        return scratch_dir.toString()

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Yield a hidden staging directory next to the given path, on the same file system, and delete it on exit."""
        staging_dir = self._path(
            self._path(beside).getParent(), f"_staging-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(staging_dir)
        try:
            yield staging_dir.toString()
        finally:
            self._system.delete(staging_dir, True)

    def _array(self, element_class, items: Sequence):
        java_array = self._gateway.new_array(element_class, len(items))
        for i, item in enumerate(items):
            java_array[i] = item
        return java_array
