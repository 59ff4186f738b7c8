"""File operations used by the jobs, for any file system that Spark supports."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's non-hidden entry names, sorted, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def modified_at(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def hidden_entries(self, folder: str) -> list[str]:
        """Recursively list hidden paths that Spark skips, except ``_SUCCESS`` and ``*.crc``."""
        paths, pattern = [], re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        while self._fs.globStatus(self._path(f"{pattern}/*")):
            hidden_statuses = self._fs.globStatus(self._path(f"{pattern}/[_.]*"))
            paths += [status.getPath().toString() for status in hidden_statuses]
            pattern += "/[^_.]*"
        return [path for path in paths if not path.endswith(("/_SUCCESS", ".crc"))]

    def make_private(self, folder: str) -> None:
        """Restrict access to a folder to its owner (mode 700)."""
        permission_cls = getattr(
            self._jvm, "org.apache.hadoop.fs.permission.FsPermission"
        )
        self._fs.setPermission(self._path(folder), permission_cls("700"))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target`` without overwriting an existing target."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, folder: str, name: str, content: bytes) -> None:
        """Atomically create a small file. Fails if it already exists."""
        temp_path = f"{folder}/_{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, f"{folder}/{name}")
