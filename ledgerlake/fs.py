"""Filesystem operations through Hadoop's FileSystem layer.

Local paths and object-store URIs share one code path. Renames are atomic on
HDFS and local disks; on object stores they are copies, which the callers
document where it matters.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFs:
    """Thin helper over ``org.apache.hadoop.fs.FileSystem`` for one session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._fs(source).rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def qualified(self, path: str) -> str:
        """The full URI of a path, to compare places written in different ways."""
        return self._fs(path).makeQualified(self._path(path)).toString().rstrip("/")

    def replace_folder(self, incoming: str, path: str) -> None:
        """Move the complete folder ``incoming``, made by the caller, into the place of ``path``.

        The old folder is moved aside first and goes once the new one is in place; if that
        fails, it is moved back.
        """
        if self.exists(path):
            replaced = f"{incoming}.replaced"
            self.rename(path, replaced)
            try:
                self.rename(incoming, path)
            except Exception:
                self.rename(replaced, path)
                raise
            self.delete_own(replaced)
        else:
            parent = path.rstrip("/").rpartition("/")[0]
            if parent:
                self.mkdirs(parent)
            self.rename(incoming, path)

    def delete_own(self, path: str) -> None:
        """Delete a folder that the calling job created in this same run."""
        self._fs(path).delete(self._path(path), True)

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(status.getPath().getName() for status in self._fs(path).listStatus(self._path(path)))

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
