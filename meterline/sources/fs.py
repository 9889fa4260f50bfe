"""Small file-system steps on any Hadoop-supported store (local, HDFS, object
stores), used for atomic commits and partition listings."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_STATUS = re.compile(r"FileStatus\{path=([^;}]+); isDirectory=(true|false)(?:; length=(\d+))?")

# What this process has made, and may therefore remove.
_MADE: set[str] = set()


class FileSystem:
    """Thin access to the Hadoop FileSystem of a path through the session."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._path_class(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def is_folder(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self._path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> bool:
        """Move ``src`` to ``dst`` atomically; False if ``dst`` exists.

        Uses ``FileContext.rename`` without the overwrite option: unlike
        ``FileSystem.rename``, which moves a folder *into* an existing
        folder of the target's name, it fails when the target exists, so two
        writers committing the same folder cannot both succeed."""
        jvm = self._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        no_options = self._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(self._path(src), self._path(dst), no_options)
            return True
        except Exception as exc:
            if "FileAlreadyExistsException" in str(exc) or "already exists" in str(exc):
                return False
            raise

    def sizes(self, pattern: str) -> dict[str, int]:
        """The paths matching a glob pattern with their bytes (0 for folders), in one call."""
        statuses = self._fs.globStatus(self._path(pattern))
        if statuses is None or not len(statuses):
            return {}
        text = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
        found = {m[1]: int(m[3] or 0) for m in _STATUS.finditer(text)}
        if len(found) != len(statuses):
            raise OSError(f"unreadable file statuses for {pattern}")
        return found

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern."""
        return list(self.sizes(pattern))

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, p: str, text: str) -> None:
        """Write a new file; an existing one is an error."""
        stream = self._fs.create(self._path(p), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def made(self, p: str) -> None:
        """Note that this process made ``p``, which lets it remove it."""
        _MADE.add(p)

    def delete(self, p: str) -> bool:
        """Remove a file or folder if this process made it or the folder around it."""
        if p not in _MADE and not any(p.startswith(f"{folder}/") for folder in _MADE):
            return False
        _MADE.discard(p)
        return bool(self._fs.delete(self._path(p), True))
