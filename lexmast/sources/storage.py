"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class StoragePath:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        return self._path.toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The PyArrow-compatible URI, for tasks that open files directly."""
        return re.sub("^s3[an]:", "s3:", self.uri)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def remove_on_exit(self) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path)

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def validate_output_path(
    spark: SparkSession, output_path: str | None, *input_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting the output path would delete one of the inputs."""
    for path in input_paths if output_path else ():
        if f"{StoragePath(spark, path).uri}/".startswith(
            StoragePath(spark, output_path).uri.rstrip("/") + "/"
        ):
            raise ValueError(f"the output {output_path} would replace {path}")
